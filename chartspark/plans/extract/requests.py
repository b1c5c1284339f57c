"""Process a table of extract requests in one job, with the same results as individual requests.

Pages overlap, and a page without a limit includes every later visit, so joining requests to their
visits is avoided. Instead, visits are numbered once and each request maps to a range of positions.
Its metrics are differences of running totals, and its documents are a range of one shared table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    struct,
    when,
)

from chartspark.functions.clinical import is_valid_visit
from chartspark.functions.lists import count_items
from chartspark.functions.requests import extract_error
from chartspark.operators.charts import SELECTION_KEYS, load_charts
from chartspark.operators.documents import build_documents
from chartspark.operators.ordering import compute_running_totals
from chartspark.operators.skew import salted_join
from chartspark.plans.extract.documents import INITIAL_CURSOR
from chartspark.profiles import EXTRACT
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.outputs import Output, resolve_output_folder
from chartspark.sources.scratch import materialize

_SIZE_COLUMNS = ("document_count", "section_count", "text_length")


def extract_request_batch(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute the next cursor and page size metrics for every extract request in api_requests.

    Writes the responses to ``answers`` and each referenced document once to ``documents``. Use
    ``answered_page`` to read one request's documents. A limit below 1 yields an error-only row.
    """
    hospital = Hospital.at(spark, source)
    output = resolve_output_folder(spark, output)
    pages, visits = resolve_requested_pages(hospital)
    min_position, max_position = (
        pages.where("last >= first").agg(F.min("first"), F.max("last")).first()
    )
    visits_in_range = visits.where(
        col("position").between(min_position or 0, max_position or 0)
    )
    charts = load_charts(hospital, visits_in_range.where("is_held"))
    documents = Output.under(spark, output, "documents").publish(
        build_documents(charts, EXTRACT)
    )

    rejected = (
        hospital.requests("extract/get").select("request_id", extract_error()).dropna()
    )
    responses = rejected.toDF("request_id", "error_code").unionByName(
        _measured(pages, _compute_cumulative_sizes(visits_in_range, documents)),
        allowMissingColumns=True,
    )
    success = isnull("error_code").alias("success")
    result = responses.select("request_id", success, *responses.columns[1:])
    return Output.under(spark, output, "answers").publish(result).drop("cursor")


def answered_page(spark: SparkSession, answers: str, request_id: int) -> DataFrame:
    """Read one request's documents, sorted by visit_id, from ``extract_request_batch`` output."""
    responses = Output.under(spark, answers, "answers").read()
    response = responses.where(col("request_id") == request_id).first()
    if response is None:
        raise ValueError(f"no extract call {request_id} was answered in {answers}")
    is_on_page = (col("visit_id") > response.cursor) & (
        col("visit_id") <= response.next_cursor
    )
    return (
        Output.under(spark, answers, "documents")
        .read()
        .where(is_on_page)
        .orderBy("visit_id")
    )


def resolve_requested_pages(hospital: Hospital) -> tuple[DataFrame, DataFrame]:
    """Return the valid requests with their ``first`` and ``last`` positions, and the visits.

    Each visit has a 1-based ``position`` in id order and an ``is_held`` validity flag. An empty
    page has ``last < first``.
    """
    cursor = coalesce("last_visit_id", lit(INITIAL_CURSOR))
    requests = hospital.requests("extract/get").where(extract_error().isNull())
    requests = requests.select(
        "request_id", "received_at", "page_limit", cursor.alias("cursor")
    )
    is_valid = coalesce(is_valid_visit(hospital.codes), lit(False)).alias("is_held")
    visits = hospital["visits"].select(
        *SELECTION_KEYS, is_valid, lit(1).alias("position")
    )
    # Cursors sort after any visit with the same id, so their running total is the page offset.
    cursors = requests.select(
        col("cursor").alias("visit_id"), lit(0).alias("position")
    ).distinct()
    merged = visits.unionByName(cursors, allowMissingColumns=True)
    sort_cols = ["visit_id", asc_nulls_last("is_held")]
    numbered = materialize(
        compute_running_totals(merged, sort_cols, "position"), "positions"
    )

    cursor_offsets = numbered.where(isnull("is_held")).select("visit_id", "position")
    requests_with_offset = salted_join(
        requests,
        cursor_offsets.toDF("cursor", "passed"),
        ["cursor"],
        "inner",
        spread_by="request_id",
    )
    last_position = least(col("passed") + col("page_limit"), lit(visits.count()))
    pages = requests_with_offset.withColumns(
        {"first": col("passed") + 1, "last": last_position}
    )
    return materialize(pages, "pages"), numbered.where(isnotnull("is_held"))


def _compute_cumulative_sizes(visits: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute inclusive running totals by position, keeping each visit's sizes in ``own``."""
    zero = lit(0).cast("long")
    text_length = aggregate(
        "sections.section_text", zero, lambda acc, text: acc + length(text)
    )
    sizes = documents.select("visit_id", lit(1), count_items("sections"), text_length)
    joined = visits.join(
        sizes.toDF("visit_id", *_SIZE_COLUMNS), "visit_id", "left"
    ).fillna(0, list(_SIZE_COLUMNS))
    visit_sizes = joined.select(
        "position", "visit_id", struct(*_SIZE_COLUMNS).alias("own"), *_SIZE_COLUMNS
    )
    return materialize(
        compute_running_totals(
            materialize(visit_sizes, "sizes"), ["position"], *_SIZE_COLUMNS
        ),
        "totals",
    )


def _measured(pages: DataFrame, totals: DataFrame) -> DataFrame:
    totals_by_position = totals.select("position", struct("*"))
    for position_col, totals_col in (("first", "start"), ("last", "end")):
        boundary_totals = totals_by_position.toDF(position_col, totals_col)
        pages = salted_join(
            pages, boundary_totals, [position_col], "left", spread_by="request_id"
        )
    start = col("start")
    end = col("end")
    has_visits = col("last") >= col("first")
    sizes = {
        name: end[name] - start[name] + start["own"][name] for name in _SIZE_COLUMNS
    }
    return pages.select(
        "request_id",
        "cursor",
        when(has_visits, end["visit_id"]).otherwise(col("cursor")).alias("next_cursor"),
        (col("last") - col("first") + 1).alias("visit_count"),
        *(
            when(has_visits, size).otherwise(0).alias(name)
            for name, size in sizes.items()
        ),
    )
