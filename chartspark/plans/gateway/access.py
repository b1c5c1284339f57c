"""Privacy audit of which patients' documents the gateway disclosed, how often and when."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from chartspark.operators.intervals import aggregate_containing_intervals
from chartspark.operators.ordering import look_back
from chartspark.operators.skew import join_aggregate
from chartspark.plans.extract.requests import resolve_requested_pages
from chartspark.plans.history.batch import validate_requests, select_requested_visits
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.scratch import materialize

_ACCESS_AGGREGATES = {"calls": F.sum, "first_access_at": F.min, "last_access_at": F.max}
_COUNT_COLUMNS = [
    "history_calls",
    "extract_calls",
    "visits_disclosed",
    "documents_sent",
]


def patient_access_report(spark: SparkSession, source: Source) -> DataFrame:
    """For each MRN in visits, count the history and extract requests that returned its documents.

    A request counts once per patient in history_calls or extract_calls, and once per visit in
    documents_sent. visits_disclosed counts distinct visits, and the timestamps are those of the
    first and last such request. Patients with no disclosures have zero counts and null timestamps.
    """
    hospital = Hospital.at(spark, source)
    history_access, history_calls = _compute_history_disclosures(hospital)
    extract_access, extract_calls = _compute_extract_disclosures(hospital)
    visit_metrics = _aggregate_access_metrics(
        history_access.unionByName(extract_access), "mrn", "visit_id"
    )
    patient_metrics = visit_metrics.groupBy("mrn").agg(
        count("*").alias("visits_disclosed"),
        F.sum("calls").alias("documents_sent"),
        F.min("first_access_at").alias("first_access_at"),
        F.max("last_access_at").alias("last_access_at"),
    )
    report = hospital["visits"].select("mrn").dropna().distinct()
    for metrics in (history_calls, extract_calls, patient_metrics):
        report = report.join(metrics, "mrn", "left")
    return report.fillna(0, _COUNT_COLUMNS)


def _compute_history_disclosures(hospital: Hospital) -> tuple[DataFrame, DataFrame]:
    """Return visit access metrics and request counts per patient for history requests.

    Requests with identical arguments are resolved only once.
    """
    valid_requests = validate_requests(hospital["api_requests"]).where(
        isnull("error_code")
    )
    query_metrics = _aggregate_access_metrics(
        _with_access_metrics(valid_requests), "question"
    )
    selected_visits = select_requested_visits(hospital, valid_requests).select(
        "question", "mrn", "visit_id"
    )
    patient_queries = join_aggregate(
        selected_visits.drop("visit_id").distinct(),
        query_metrics,
        ["question"],
        "inner",
    )
    request_counts = patient_queries.groupBy("mrn").agg(
        F.sum("calls").alias("history_calls")
    )
    return (
        join_aggregate(selected_visits, query_metrics, ["question"], "inner").drop(
            "question"
        ),
        request_counts,
    )


def _compute_extract_disclosures(hospital: Hospital) -> tuple[DataFrame, DataFrame]:
    """Return visit access metrics and request counts per patient for extract requests.

    Pages are intervals of visit positions and are never exploded. A page that contains k of a
    patient's visits also contains the k - 1 gaps between them, so subtracting gaps from visits
    counts the page once per patient.
    """
    pages, visits = resolve_requested_pages(hospital)
    held_visits = visits.where("is_held AND mrn IS NOT NULL").select(
        "mrn", "visit_id", "position"
    )
    interval_ends = held_visits.withColumnRenamed("position", "last")
    gaps = look_back(interval_ends, ["mrn"], ["last"], "first", col("last")).dropna()
    intervals = materialize(
        interval_ends.withColumn("first", col("last")).unionByName(gaps), "spans"
    )
    interval_metrics = aggregate_containing_intervals(
        intervals, _with_access_metrics(pages), _ACCESS_AGGREGATES
    )
    accessed_intervals = materialize(
        intervals.join(interval_metrics, ["first", "last"]), "used"
    )
    is_visit = col("first") == col("last")
    net_calls = F.sum(when(is_visit, col("calls")).otherwise(-col("calls"))).alias(
        "extract_calls"
    )
    return accessed_intervals.where(is_visit).drop(
        "first", "last"
    ), accessed_intervals.groupBy("mrn").agg(net_calls)


def _with_access_metrics(requests: DataFrame) -> DataFrame:
    received_at = col("received_at")
    return requests.withColumns(
        dict(zip(_ACCESS_AGGREGATES, (lit(1), received_at, received_at)))
    )


def _aggregate_access_metrics(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in _ACCESS_AGGREGATES.items())
    )
