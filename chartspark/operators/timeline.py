"""As-of joins by calendar day, to find the events nearest to a date on a patient's timeline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, col, desc, isnotnull, isnull, last, struct, when

from chartspark.operators.ordering import top_n_per_group


def with_nearest_events(
    df: DataFrame, events: DataFrame, key: str, date_column: str, *, forward: bool
) -> DataFrame:
    """Add the two events with the same ``key`` that are nearest to each row's ``date_column``.

    ``events`` has ``key``, then the event date, then any other columns, which also break ties:
    smallest first going forward, greatest first going backward. Same-day events are included. Adds
    the struct columns ``nearest`` and ``second_nearest``, null where there is no such event.

    Rows are never joined directly to events. Both are first reduced to at most two per key and day,
    so the sorted window partition is bounded by the number of days, however skewed the key is.
    """
    event_date_column, *detail_columns = (
        name for name in events.columns if name != key
    )
    event = struct(event_date_column, *detail_columns).alias("event")
    events_and_probes = (
        events.select(key, col(event_date_column).alias(date_column), event)
        .unionByName(df.select(key, date_column), allowMissingColumns=True)
        .where(isnotnull(key) & isnotnull(date_column))
        .withColumn("is_question", isnull("event"))
    )
    nearest_first, farthest_first = (asc, desc) if forward else (desc, asc)
    timeline = top_n_per_group(
        events_and_probes,
        [key, date_column, "is_question"],
        [nearest_first("event")],
        2,
    )

    preceding_window = (
        Window.partitionBy(key)
        .orderBy(farthest_first(date_column), "is_question", farthest_first("event"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    event_pair = struct(col("event").alias("nearest"), "second_nearest")
    nearest_events = (
        timeline.withColumn(
            "second_nearest", last("event", ignorenulls=True).over(preceding_window)
        )
        .withColumn("pair", when(~col("is_question"), event_pair))
        .withColumn("pair", last("pair", ignorenulls=True).over(preceding_window))
        .where(col("is_question") & (col("rank") == 1))
        .select(key, date_column, "pair.*")
    )
    return df.join(nearest_events, [key, date_column], "left")
