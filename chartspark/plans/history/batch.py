"""Process a table of history requests in one job, with the same results as single requests.

Joining requests to all of a person's visits would cause a row explosion on hot keys, only to keep
the latest few visits per request. Instead, each person's visits are ranked once, newest first.
A request's date range and visit limit then map to a range of positions, and only the visits in
that range are joined to it. Requests with identical arguments are deduplicated into one query
(the ``question`` column), which is resolved once and joined back to its requests at the end.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    nullif,
    sequence,
    sha2,
    struct,
    to_json,
    trim,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from chartspark.functions.clock import strict_date
from chartspark.functions.lists import count_items, collect_sorted_list
from chartspark.functions.requests import targets_endpoint, history_error
from chartspark.operators.documents import document_schema
from chartspark.operators.name_index import find_persons_by_name
from chartspark.operators.ordering import number_rows
from chartspark.operators.person_index import lookup_person_visits
from chartspark.operators.selection import newest_first
from chartspark.operators.skew import (
    HotKeys,
    find_hot_buckets,
    join_aggregate,
    paired_join,
    tiled_join,
)
from chartspark.plans.history.documents import (
    build_selected_documents,
    assign_document_numbers,
    materialize_selection,
)
from chartspark.profiles import HISTORY
from chartspark.session import run_concurrently
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.layouts import Layout
from chartspark.sources.outputs import Output
from chartspark.sources.schemas import BOOLEAN, ID, TEXT, columns
from chartspark.sources.scratch import materialize

ANSWER_SCHEMA = StructType(
    [
        *columns(request_id=ID, doc_no=ID, success=BOOLEAN, error_code=TEXT),
        *document_schema(HISTORY),
    ]
)

_ARGUMENT_COLUMNS = ("person_key", "pattern", "date_from", "date_to", "last_n")

# Position ranges are exploded in chunks of this size to spread long ranges across tasks.
_POSITIONS_PER_CHUNK = 50_000


def patient_history_batch(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process every history request in api_requests and write the responses to ``answers``."""
    hospital = Hospital.at(spark, source)
    responses = answer_history_requests(hospital, hospital["api_requests"])
    return Output.under(spark, output, "answers").publish(responses)


def answer_history_requests(
    hospital: Hospital, requests: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Return one row per request and document, with doc_no starting at 1.

    A request that is invalid or matches no visits gets one row with doc_no 0 and no document.
    Names, visits and their charts are read from ``layout`` where it stores them.
    """
    validated_requests = validate_requests(requests)
    valid_requests = validated_requests.where(isnull("error_code"))
    selected_visits = select_requested_visits(hospital, valid_requests, layout)
    (request_visits, hot_keys), documents = run_concurrently(
        hospital.spark,
        lambda: _join_requests_to_visits(valid_requests, selected_visits),
        lambda: build_selected_documents(hospital, selected_visits, HISTORY, layout),
    )
    document_responses = hot_keys.join(
        request_visits, documents, ["visit_id"], "inner", "request_id"
    )
    matched_queries = selected_visits.select("question").distinct()
    unmatched_requests = join_aggregate(
        validated_requests, matched_queries, ["question"], "left_anti"
    )
    empty_responses = unmatched_requests.select(
        "request_id", "error_code", lit(0).alias("doc_no")
    )
    responses = document_responses.unionByName(
        empty_responses, allowMissingColumns=True
    )
    return responses.withColumn("success", isnull("error_code")).select(
        *ANSWER_SCHEMA.names
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return history requests, each with an ``error_code`` or an argument hash in ``question``."""
    mrn = col("mrn")
    validated_requests = requests.where(targets_endpoint("history/get")).select(
        "request_id",
        "received_at",
        history_error().alias("error_code"),
        mrn.cast("string").alias("person_key"),
        when(mrn.isNull(), lower(trim("patient_name"))).alias("pattern"),
        strict_date(col("date_from")).alias("date_from"),
        strict_date(col("date_to")).alias("date_to"),
        nullif("last_n_visits", lit(0)).alias("last_n"),
    )
    query_hash = unhex(sha2(to_json(struct(*_ARGUMENT_COLUMNS)), 224))
    return validated_requests.withColumn(
        "question", when(isnull("error_code"), query_hash)
    )


def select_requested_visits(
    hospital: Hospital, valid_requests: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Select and materialize the visits for each distinct query, with its request count in ``calls``.

    Expects the valid rows returned by ``validate_requests``.
    """
    layout = layout or Layout(hospital)
    distinct_queries = valid_requests.groupBy("question", *_ARGUMENT_COLUMNS).agg(
        count("*").alias("calls")
    )
    name_matches, queries, _ = run_concurrently(
        hospital.spark,
        lambda: find_persons_by_name(layout, valid_requests.dropna(subset="pattern")),
        lambda: materialize(distinct_queries, "questions"),
        lambda: hospital.open_all("registrations", "visits"),
    )
    person_queries = materialize(
        _resolve_requested_persons(queries, name_matches), "asked"
    )
    visits = materialize(lookup_person_visits(layout, person_queries), "visits")
    return materialize_selection(
        _select_visits_by_position(person_queries, visits), "calls"
    )


def summarize_answers(responses: DataFrame) -> DataFrame:
    """Return one row per request with its ordered visit IDs and total section count."""
    return responses.groupBy("request_id", "success", "error_code").agg(
        array_compact(collect_sorted_list("visit_id", "doc_no")).alias("visit_ids"),
        F.sum(count_items("sections.section_type")).alias("section_count"),
    )


def _join_requests_to_visits(
    valid_requests: DataFrame, selected_visits: DataFrame
) -> tuple[DataFrame, HotKeys]:
    """Join each request to its query's numbered visits, and also return the hot visit keys.

    A selected visit yields one output row per request, so skew on both keys can be measured from
    the materialized selection without running the join. A query has at least as many output rows
    as selected visits, so the same hot buckets serve both the numbering and the join.
    """
    hot_query_buckets, hot_visit_buckets = (
        find_hot_buckets(selected_visits, [key], "calls")
        for key in ("question", "visit_id")
    )
    request_keys = valid_requests.select("request_id", "question")
    numbered_visits = assign_document_numbers(selected_visits, hot_query_buckets)
    return tiled_join(
        request_keys, numbered_visits, ["question"], hot_query_buckets
    ), HotKeys(["visit_id"], hot_visit_buckets)


def _resolve_requested_persons(
    queries: DataFrame, name_matches: DataFrame
) -> DataFrame:
    """Return one row per query and matching person."""
    name_queries = queries.where(isnotnull("pattern")).drop("person_key")
    resolved_by_name = paired_join(name_queries, name_matches, ["pattern"])
    return (
        queries.where(isnotnull("person_key"))
        .unionByName(resolved_by_name)
        .drop("pattern")
    )


def _select_visits_by_position(
    person_queries: DataFrame, visits: DataFrame
) -> DataFrame:
    # One entry per visit date, so the array size is bounded by the number of calendar days.
    daily_counts = (
        visits.groupBy("person_key", "visit_date")
        .count()
        .groupBy("person_key")
        .agg(collect_list(struct("visit_date", "count")).alias("calendar"))
    )
    hot_keys = HotKeys.of(
        person_queries[["person_key"]].union(visits[["person_key"]]), ["person_key"]
    )
    ranked_visits = number_rows(
        visits, ["person_key"], newest_first(), "position", hot_keys.buckets
    )
    queries_with_counts = hot_keys.join(
        person_queries, daily_counts, ["person_key"], "inner", "question"
    )
    requested_positions = _explode_positions(
        _compute_position_ranges(queries_with_counts)
    )
    return hot_keys.join(
        requested_positions,
        ranked_visits,
        ["person_key", "position"],
        "inner",
        "question",
    )


def _compute_position_ranges(person_queries: DataFrame) -> DataFrame:
    """Compute the start position (``first``) and visit count (``wanted``) per query and person."""
    date_from = col("date_from")
    date_to = col("date_to")

    def is_in_date_range(day: Column) -> Column:
        return (date_from.isNull() | (day >= date_from)) & (
            date_to.isNull() | (day <= date_to)
        )

    def count_visits(predicate: Callable[[Column], Column]) -> Column:
        matching_days = F.filter(
            "calendar", lambda entry: predicate(entry["visit_date"])
        )
        return aggregate(
            matching_days["count"], lit(0).cast("long"), lambda acc, x: acc + x
        )

    return person_queries.select(
        "question",
        "calls",
        "person_key",
        (count_visits(lambda day: day > date_to) + 1).alias("first"),
        least(count_visits(is_in_date_range), "last_n").alias("wanted"),
    )


def _explode_positions(ranges: DataFrame) -> DataFrame:
    last_position = col("first") + col("wanted") - 1
    chunk_starts = when(
        col("wanted") > 0, sequence("first", last_position, lit(_POSITIONS_PER_CHUNK))
    )
    chunk_positions = sequence(
        "start", least(last_position, col("start") + (_POSITIONS_PER_CHUNK - 1))
    )
    num_partitions = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        ranges.withColumn("start", explode(chunk_starts))
        .repartition(num_partitions, "question", "person_key", "start")
        .select(
            "question",
            "calls",
            "person_key",
            explode(chunk_positions).alias("position"),
        )
    )
