"""Simulate cursor-based polling of the extract: page responses and missed visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window

from chartspark.operators.documents import build_documents
from chartspark.operators.ordering import OrderedGroups, apply_ordered_steps
from chartspark.operators.replies import serialize_replies
from chartspark.operators.selection import paginate_visits
from chartspark.operators.skew import join_aggregate
from chartspark.plans.extract.documents import (
    INITIAL_CURSOR,
    load_extract_charts,
    filter_extractable_visits,
)
from chartspark.profiles import EXTRACT
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.outputs import Output
from chartspark.sources.scratch import materialize


def extract_page_replies(
    spark: SparkSession, source: Source, output: str | None = None, limit: int = 100
) -> DataFrame:
    """Write every page of the extract as the JSON array that a polling client receives.

    A page with only cancelled visits has a null reply but still advances the cursor. The output
    table is ``page_replies``.
    """
    hospital = Hospital.at(spark, source)
    visit_ids = hospital["visits"].select("visit_id")
    visit_pages = materialize(
        paginate_visits(visit_ids, INITIAL_CURSOR, limit), "pages"
    )
    pages = visit_pages.groupBy("page_no").agg(F.max("visit_id").alias("next_cursor"))
    documents = build_documents(load_extract_charts(hospital), EXTRACT).join(
        visit_pages, "visit_id"
    )
    replies = serialize_replies(pages, documents, "page_no", ["visit_id"], EXTRACT)
    return Output.under(spark, output, "page_replies").publish(replies)


def visits_missed_by_cursor(
    spark: SparkSession, source: Source, every: str = "1 hour"
) -> DataFrame:
    """Find late-arriving visits that a client polling at the given interval never receives.

    A visit is missed if it was recorded after the cursor had advanced past its id. missed_at is
    the time of the first poll after it was recorded, and cursor is that poll's starting cursor.
    """
    hospital = Hospital.at(spark, source)
    visits = hospital["visits"].withColumn(
        "missed_at", window("recorded_at", every)["end"]
    )
    polls = visits.groupBy("missed_at").agg(F.max("visit_id").alias("highest"))

    def add_cursor(df: DataFrame, ordered_polls: OrderedGroups) -> DataFrame:
        return ordered_polls.highest_before(df, "cursor", col("highest"))

    cursors = apply_ordered_steps(polls, [], ["missed_at"], add_cursor)
    return (
        join_aggregate(
            filter_extractable_visits(visits, hospital), cursors, ["missed_at"], "inner"
        )
        .where(col("visit_id") < col("cursor"))
        .select("visit_id", "mrn", "recorded_at", "missed_at", "cursor")
    )
