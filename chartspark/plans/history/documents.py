"""Build and number the documents for the visits selected by history requests."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from chartspark.operators.charts import (
    SELECTION_KEYS,
    VISITS,
    load_charts_from_layout,
    load_charts,
)
from chartspark.operators.documents import build_documents
from chartspark.operators.ordering import number_rows
from chartspark.operators.selection import history_order
from chartspark.profiles import Profile
from chartspark.sources.hospital import Hospital
from chartspark.sources.layouts import Layout
from chartspark.sources.scratch import materialize


def materialize_selection(selected_visits: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize the query-to-visit mapping, which is reused to filter every chart table."""
    return materialize(
        selected_visits.select(
            "question", "visit_date", *SELECTION_KEYS, *extra_columns
        ),
        "picks",
    )


def assign_document_numbers(
    selected_visits: DataFrame, hot_buckets: Collection[int] | None = None
) -> DataFrame:
    """Assign each visit a ``doc_no`` within its query, using precomputed ``hot_buckets`` if given."""
    numbered_visits = number_rows(
        selected_visits, ["question"], history_order(), "doc_no", hot_buckets
    )
    return numbered_visits.select("question", "doc_no", "visit_id")


def build_selected_documents(
    hospital: Hospital,
    selected_visits: DataFrame,
    profile: Profile,
    layout: Layout | None = None,
) -> DataFrame:
    """Build one document per distinct visit, regardless of how many queries selected it."""
    if layout is None:
        return build_documents(load_charts(hospital, selected_visits), profile)
    visits = materialize(layout.rows_of(VISITS, selected_visits), "visits")
    return build_documents(load_charts_from_layout(layout, visits), profile)
