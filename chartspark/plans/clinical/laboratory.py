"""Reports on laboratory and imaging orders and their results."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    trunc,
    try_divide,
)

from chartspark.functions.clinical import is_abnormal_result, is_kind, is_not_deleted
from chartspark.operators.exams import (
    ORDER_ITEM_KEYS,
    rename_to_order_key,
    build_imaging_reports,
    filter_active_lab_orders,
)
from chartspark.operators.ordering import look_back
from chartspark.operators.skew import join_aggregate
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.schemas import AMOUNT
from chartspark.sources.scratch import materialize

_CENTRAL_RANGE_QUANTILES = {"p025": 0.025, "p500": 0.5, "p975": 0.975}

# A KLL sketch of this size has a rank error of about 0.07%.
_SKETCH_SIZE = 4096


def abnormal_lab_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Count ordered, resulted and abnormal tests per item and month, with the abnormal rate."""
    hospital = Hospital.at(spark, source)
    tests = (
        filter_active_lab_orders(hospital["exam_orders"])
        .where(isnotnull("transaction_date"))
        .groupBy(*ORDER_ITEM_KEYS)
        .agg(trunc(F.min("transaction_date"), "month").alias("order_month"))
    )
    abnormal_flags = (
        rename_to_order_key(hospital["lab_results"])
        .groupBy(*ORDER_ITEM_KEYS)
        .agg(bool_or(is_abnormal_result(hospital.codes)).alias("is_abnormal"))
    )
    counts = (
        tests.join(abnormal_flags, ORDER_ITEM_KEYS, "left")
        .groupBy("item_id", "order_month")
        .agg(
            count("*").alias("test_count"),
            count("is_abnormal").alias("resulted_count"),
            count_if("is_abnormal").alias("abnormal_count"),
        )
    )
    return counts.join(hospital["item_master"], "item_id", "left").select(
        "item_id",
        "order_month",
        "item_name",
        "test_count",
        "resulted_count",
        "abnormal_count",
        try_divide("abnormal_count", "resulted_count").alias("abnormal_rate"),
    )


def lab_result_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each numeric result with the patient's previous result for the same component."""
    hospital = Hospital.at(spark, source)
    partition_cols = ["mrn", "item_id", "fraction_name"]
    sort_cols = ["transaction_date", "transaction_id", "metric_result_value"]
    orders = filter_active_lab_orders(hospital["exam_orders"]).select(
        *ORDER_ITEM_KEYS, "mrn", sort_cols[0]
    )
    results = rename_to_order_key(hospital["lab_results"]).select(
        *ORDER_ITEM_KEYS, "fraction_name", sort_cols[-1]
    )
    joined = (
        orders.dropna().distinct().join(results.dropna().distinct(), ORDER_ITEM_KEYS)
    )
    measurements = materialize(joined, "measurements")

    reading = struct(col("metric_result_value").alias("value"), "transaction_date")
    return look_back(
        measurements, partition_cols, sort_cols, "previous", reading
    ).select(
        *partition_cols,
        *sort_cols,
        col("previous.value").alias("previous_value"),
        (col("metric_result_value") - col("previous.value")).alias("value_change"),
        datediff("transaction_date", "previous.transaction_date").alias("days_since"),
    )


def approx_lab_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each component's median and central 95% interval, for reference range review.

    Values are scaled to integer hundredths and aggregated with mergeable KLL sketches. This avoids
    sorting a frequent component in a single partition, and every estimate is an observed value.
    """
    value = col("metric_result_value")

    def estimate_quantile(rank: float) -> Column:
        hundredths = kll_sketch_get_quantile_bigint("sketch", lit(rank))
        return (hundredths.cast("decimal(18,0)") / 100).cast(AMOUNT)

    return (
        Hospital.at(spark, source)["lab_results"]
        .dropna(subset=["item_id", "fraction_name", "metric_result_value"])
        .groupBy("item_id", "fraction_name")
        .agg(
            count("*").alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            kll_sketch_agg_bigint((value * 100).cast("long"), _SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .withColumns(
            {
                name: estimate_quantile(rank)
                for name, rank in _CENTRAL_RANGE_QUANTILES.items()
            }
        )
        .drop("sketch")
    )


def pending_exam_orders(
    spark: SparkSession, source: Source, as_of: str = "2026-09-30"
) -> DataFrame:
    """Return laboratory and imaging order items with no result, and the days since ordering."""
    hospital = Hospital.at(spark, source)
    join_keys = [*ORDER_ITEM_KEYS, "kind"]
    lab = rename_to_order_key(hospital["lab_results"]).select(
        *ORDER_ITEM_KEYS, lit("lab").alias("kind")
    )
    imaging = build_imaging_reports(
        hospital["detail_lines"], hospital["imaging_headers"]
    ).select(*join_keys)
    expects_result = is_kind("lab", "imaging") & is_not_deleted() & isnotnull("item_id")
    orders = hospital["exam_orders"].where(expects_result)
    return (
        join_aggregate(orders, lab.union(imaging).distinct(), join_keys, "left_anti")
        .groupBy("kind", *ORDER_ITEM_KEYS, "visit_id")
        .agg(F.min("transaction_date").alias("ordered_on"))
        .join(hospital.held_visits(), "visit_id", "left_semi")
        .select(
            "kind",
            *ORDER_ITEM_KEYS,
            "visit_id",
            "ordered_on",
            datediff(lit(date.fromisoformat(as_of)), "ordered_on").alias(
                "days_waiting"
            ),
        )
    )
