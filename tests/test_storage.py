"""Tests for versioned outputs, upserts and scratch tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from chartspark.plans.clinical.laboratory import lab_result_trends
from chartspark.sources import outputs
from chartspark.sources.outputs import Output
from chartspark.sources.scratch import materialize, scratch_step, get_shared_folder
from tests.support.compare import assert_same_rows, collect_sorted_column
from tests.support.tables import LARGE_SCALE_CONF, settings


def test_failed_publish_preserves_previous_table_and_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("someone else's file")
    table = Output(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()

    table.publish(spark.range(2))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.publish(
            spark.range(9).select(raise_error("stopped").cast("long").alias("id"))
        )
    assert collect_sorted_column(table.read(), "id") == [0, 1]

    table.publish(spark.range(5, 6))
    assert collect_sorted_column(table.read(), "id") == [5]
    assert unrelated_file.exists()


def test_crash_between_renames_loses_no_version(spark, output, monkeypatch):
    table = Output.under(spark, output, "table")
    original_move = outputs.move
    table.publish(spark.range(1))

    def fail_on_final_rename(session, source, target):
        assert "_versions" in target, "stopped by the test"
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(AssertionError, match="stopped"):
        patch.setattr(outputs, "move", fail_on_final_rename)
        table.publish(spark.range(2))
    assert table.read().count() == 2
    table.publish(spark.range(3))
    assert spark.read.parquet(table.folder).count() == 3


def test_scratch_step_cleans_up_only_its_own_tables_in_checkpoint_dir(spark, tmp_path):
    def list_scratch_labels() -> list[str]:
        return sorted(
            marker.parent.name.split("-")[0]
            for marker in Path(tmp_path).rglob("_SUCCESS")
        )

    allow_core_overrides = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_overrides), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        materialize(spark.range(1), "kept")
        with scratch_step(spark):
            materialize(spark.range(1), "passing")
            assert list_scratch_labels() == ["kept", "passing"]
        assert list_scratch_labels() == ["kept"]


def test_result_is_recomputed_identically_after_shuffle_file_loss(spark, odd):
    with settings(spark, LARGE_SCALE_CONF):
        trends_df = lab_result_trends(spark, odd)
        expected = trends_df.toArrow()
        # Drop map outputs as Spark does on executor loss; local mode has only one executor.
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_same_rows(trends_df, expected)


def test_cluster_never_falls_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
