"""Tests that skew-aware operators match plain Spark results and balance rows across tasks."""

from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
    spark_partition_id,
)

from chartspark.operators.id_sets import MAX_LISTED_IDS_CONF, IdSet
from chartspark.operators.intervals import aggregate_containing_intervals
from chartspark.operators.ordering import (
    OrderedGroups,
    top_n_per_group,
    apply_ordered_steps,
    number_rows,
)
from chartspark.operators.skew import (
    HOT_KEY_ROWS_CONF,
    find_hot_buckets,
    join_aggregate,
    paired_join,
    salted_join,
)
from chartspark.sources.scratch import materialize
from tests.support.compare import (
    assert_same_rows,
    collect_sorted_column,
    get_executed_plan,
)
from tests.support.tables import LARGE_SCALE_CONF, count_rows_shuffled, settings

ROW_COUNT = 6_000


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: about 50% of rows have key 1, 20% a null key; most values are null."""
    rng = Random(5)
    keys = rng.choices([1, None, *range(2, 302)], [500, 200, *[1] * 300], k=ROW_COUNT)
    values = [rng.randrange(10**6) if rng.random() < 0.002 else None for _ in keys]
    df = spark.createDataFrame(
        list(zip(range(ROW_COUNT), keys, values)), "id long, key long, v long"
    )
    return materialize(df, "rows")


@pytest.fixture(autouse=True)
def only_the_two_large_keys_are_hot(spark):
    with settings(spark, {**LARGE_SCALE_CONF, HOT_KEY_ROWS_CONF: "50"}):
        yield


def largest_task_share(df: DataFrame) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_hot_key_salt_count_scales_with_row_count(rows):
    assert sorted(find_hot_buckets(rows, ["key"]).values()) == [32, 64]
    assert find_hot_buckets(rows, ["id"]) == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_reduces_skew(spark, rows, how):
    right_df = spark.range(400).select(
        expr("id div 2").alias("key"), col("id").alias("found")
    )
    salted_df = salted_join(rows, right_df, ["key"], how, spread_by="id")
    plain_df = rows.join(right_df, "key", how)
    assert_same_rows(salted_df, plain_df)
    assert largest_task_share(salted_df) < 0.25 < 0.5 < largest_task_share(plain_df)


def test_join_aggregate_allows_aqe_skew_join_optimization(spark, rows):
    counts_df = rows.groupBy("key").count()
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, low_threshold_conf):
        joined_df = join_aggregate(rows, counts_df, ["key"])
        assert_same_rows(joined_df, rows.join(counts_df, "key", "left"))
        assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "whole table"])
def test_split_groups_match_plain_windows_and_reduce_skew(rows, keys):
    def add_window_columns(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        df = groups.look_back(groups.number(df, "position"), "last", col("v"))
        df = groups.highest_before(df, "highest", col("v")).withColumn(
            "least", col("v")
        )
        return groups.accumulate(df, {"v": F.sum, "least": F.min})

    split_df = apply_ordered_steps(rows, keys, ["id"], add_window_columns)
    assert_same_rows(split_df, add_window_columns(rows, OrderedGroups(keys, ["id"])))
    assert largest_task_share(split_df) < 0.45


def test_row_numbers_respect_mixed_sort_directions_and_null_ordering(rows):
    order_by = [desc("v"), asc("id")]
    expected_df = rows.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_same_rows(number_rows(rows, ["key"], order_by, "n"), expected_df)
    for limit in (3, 1_100):
        assert_same_rows(
            top_n_per_group(rows, ["key"], order_by, limit),
            expected_df.where(f"n <= {limit}"),
        )


def test_top_n_applies_partial_group_limit_before_shuffle(rows):
    plan = get_executed_plan(top_n_per_group(rows, ["key"], ["id"], 3))
    assert "row_number(), 3, Partial" in plan


def test_paired_join_distributes_hot_key_output_across_tasks(spark):
    def make_skewed_df(size: int, id_column: str) -> DataFrame:
        return spark.range(size + 9).selectExpr(
            f"greatest(id - {size}, 0) AS key", f"id AS {id_column}"
        )

    for request_count, person_count in ((30, 30), (1, 900), (900, 1)):
        left_df = make_skewed_df(request_count, "request")
        right_df = make_skewed_df(person_count, "person")
        paired_df = paired_join(left_df, right_df, ["key"])
        plain_df = left_df.join(right_df, "key")
        assert_same_rows(paired_df, plain_df)
        assert largest_task_share(paired_df) < 0.35 < 0.9 < largest_task_share(plain_df)


def test_small_id_set_is_pushed_down_as_in_filter(spark, rows):
    with settings(spark, {MAX_LISTED_IDS_CONF: "3"}):
        filtered_df = IdSet.of(spark.range(5, 10, 2)).keep(rows, "id")
        assert IdSet.of(spark.range(0)).keep(rows, "id").isEmpty()
    assert collect_sorted_column(filtered_df, "id") == [5, 7, 9]
    assert "In(id, [5,7,9])" in get_executed_plan(filtered_df)


def test_large_id_set_is_pushed_down_as_ranges_excluding_wide_gaps(spark, rows):
    ids = IdSet.of(spark.range(5, 300, 2).union(spark.range(5000, 5100)))
    assert collect_sorted_column(ids.keep(rows, "id"), "id") == [
        *range(5, 300, 2),
        *range(5000, 5100),
    ]
    assert rows.where(ids.near("id")).count() < 400
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        assert "GreaterThanOrEqual(id,5000)" in get_executed_plan(ids.keep(rows, "id"))


def test_evenly_spaced_ids_produce_single_range_predicate(spark):
    ids = IdSet.of(spark.range(0, ROW_COUNT, 4))
    assert str(ids.near("id")).count("BETWEEN") == 1


@pytest.mark.parametrize(
    "key", ["id - 3000", "int(id)", "xxhash64(id)", "concat('R/', id)"]
)
def test_id_set_filters_unmatched_rows_before_shuffle(spark, rows, key):
    df = rows.selectExpr("id AS place", f"IF(id = 0, NULL, {key}) AS key")
    keys_df = df.where("place % 20 = 0").select("key")
    filtered_df = IdSet.of(keys_df.union(keys_df)).keep(df, "key")
    assert collect_sorted_column(filtered_df, "place") == list(range(20, ROW_COUNT, 20))
    assert count_rows_shuffled(spark, filtered_df.collect) < ROW_COUNT / 2


@pytest.mark.parametrize("listed", ["1", "9"])
def test_id_set_supports_string_ids_with_special_characters(spark, listed):
    string_ids = [
        "a') OR true --",
        "${spark.master}",
        "back\\slash",
        "é",
        None,
        "other",
    ]
    df = spark.range(1).select(posexplode(lit(string_ids)).alias("place", "text"))
    with settings(spark, {MAX_LISTED_IDS_CONF: listed}):
        filtered_df = IdSet.of(df.where("place < 5").select("text")).keep(df, "text")
    assert collect_sorted_column(filtered_df, "place") == [0, 1, 2, 3]


def test_aggregate_containing_intervals_matches_brute_force(spark):
    rng = Random(6)
    starts = rng.choices(range(1, 90), k=150)
    intervals = [(a, a + rng.randrange(-1, 30), n, n) for n, a in enumerate(starts)]
    spans = [(a, b) for a in range(1, 130) for b in (a, a + rng.randrange(25))]
    result_df = aggregate_containing_intervals(
        spark.createDataFrame(spans, "first long, last long"),
        spark.createDataFrame(
            intervals, "first long, last long, total long, least long"
        ),
        {"total": F.sum, "least": F.min},
    )
    values_by_span = {
        (a, b): [n for i, j, n, _ in intervals if i <= a and b <= j] for a, b in spans
    }
    assert sorted(result_df.collect()) == [
        (*s, sum(n), min(n)) for s, n in sorted(values_by_span.items()) if n
    ]
