"""Tests that shard assignment is balanced and stable, and needs no Python UDF or shuffle."""

import re
from collections import Counter
from hashlib import sha256
from pathlib import Path
from statistics import mean

import pytest
from pyspark.sql.functions import expr, lit

from chartspark.cli import main
from chartspark.llm.queries import JOBS
from chartspark.llm.sharding import assign_shards, fill_slots, write_shards
from tests.llm.corpus import documents
from tests.support.compare import assert_same_rows, get_executed_plan


def reference_lookup_table(shards: list[int], table_size: int) -> list[int]:
    """Build a Maglev lookup table: shards claim their most preferred free slot in round-robin order."""
    table = [None] * table_size
    for turn in range(table_size):
        shard = shards[turn % len(shards)]
        digest = sha256(b"%d" % shard).hexdigest()
        offset, skip = (
            int(digest[:16], 16),
            int(digest[16:32], 16) % (table_size - 1) + 1,
        )
        preferences = [
            (offset + rank * skip) % table_size for rank in range(table_size)
        ]
        table[next(slot for slot in preferences if table[slot] is None)] = shard
    return table


@pytest.mark.parametrize(("shards", "slots"), [(1, 2), (7, 7), (10, 101), (64, 65_537)])
def test_slot_counts_per_shard_differ_by_at_most_one(shards, slots):
    slot_counts = Counter(fill_slots(range(shards), slots))
    assert (len(slot_counts), slot_counts.total()) == (shards, slots)
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_removing_shard_reassigns_few_slots_of_other_shards():
    before = fill_slots(range(50))
    after = fill_slots(set(range(50)) - {17})
    assert mean(old not in (new, 17) for old, new in zip(before, after)) < 0.01


@pytest.mark.parametrize(
    ("shards", "slots"), [(3, 100), (0, 7), (8, 7), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, slots):
    with pytest.raises(ValueError):
        fill_slots(range(shards), slots)


def test_assigns_shards_by_broadcast_join_on_slot(spark):
    sharded_df = assign_shards(
        spark.range(2000).toDF("doc_id"), [3, 5, 8], table_size=101
    )
    plan = get_executed_plan(sharded_df)
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"Python|Arrow|ExistingRDD|Exchange hash", plan)
    shard_by_slot = reference_lookup_table([3, 5, 8], 101)
    slot_col = expr("pmod(xxhash64(string(doc_id)), 101)")
    assert all(
        shard_by_slot[slot] == shard
        for slot, shard in sharded_df.select(slot_col, "shard").collect()
    )


def test_edge_case_rows_round_trip_and_rerun_retains_previous_version(spark, tmp_path):
    rows = [
        (None, "a"),
        (None, "b"),
        (1, None),
        (2, ""),
        (3, "x" * 2_000_000),
        *[(4, "c")] * 2,
    ]
    docs_df = documents(spark, rows)
    sharded_df = assign_shards(docs_df.withColumn("shard", lit("old")), 4)
    written_df = write_shards(sharded_df, f"{tmp_path}/shards")
    assert_same_rows(written_df.drop("shard"), docs_df)
    assert written_df.select("doc_id", "shard").distinct().count() == 5
    write_shards(sharded_df.where("doc_id = 4"), f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards").count() == 2
    assert spark.read.parquet(f"{tmp_path}/_versions/shards/v000001").count() == len(
        rows
    )
    assert write_shards(
        assign_shards(documents(spark, []), 4), f"{tmp_path}/none"
    ).isEmpty()


def test_cli_writes_one_file_per_shard(spark, samples, output):
    options = [f"--source={samples}/sf0.01", f"--output={output}", "--shards=5"]
    main(["shard_documents", *options], spark, JOBS)
    written_df = spark.read.parquet(f"{output}/shards")
    source_df = spark.read.parquet(str(samples / "sf0.01" / "documents.parquet"))
    assert_same_rows(written_df.drop("shard", "output_version"), source_df)
    assert len(list(Path(output, "shards").glob("*/shard=*/*.parquet"))) == 5
