"""Apply inserts, updates and deletes to a keyed table in bulk, with sequential semantics.

No loop over the changes is needed. Whether a key exists depends only on the last insert or delete
before a change, since even a failed insert leaves it present and a failed delete leaves it
absent. That determines which changes apply, and a key's values come from the last applied change.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from chartspark.functions.requests import missing_key_error
from chartspark.operators.ordering import OrderedGroups, apply_ordered_steps
from chartspark.operators.skew import join_aggregate


def replay_changes(
    table: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Compute the outcome of each change when the changes are applied in ``order``.

    ``changes`` has the keys, the order columns, an ``action`` (insert, update or delete) and the
    table columns that it sets. The result adds ``outcome`` (applied, rejected, duplicate_key or
    not_found), the ``reason`` for a rejection, and ``before`` and ``after`` structs of the updated
    columns, which are null when the key does not exist.
    """
    new_values = struct(*_get_update_columns(table, changes, keys))
    action = col("action")
    action_error = when(
        action.isNull() | ~action.isin("insert", "update", "delete"), "unknown_action"
    )
    validated_df = changes.withColumn(
        "reason", coalesce(missing_key_error(*keys), action_error)
    )
    existing_df = table.select(*keys, new_values.alias("stored"))
    valid_df = validated_df.where(isnull("reason")).join(
        existing_df, list(keys), "left"
    )

    def compute_outcomes(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        is_insert = action == "insert"
        df = groups.look_back(df, "present", when(action != "update", is_insert))
        is_applied = is_insert != coalesce("present", isnotnull("stored"))
        written = when(action != "delete", new_values)
        df = groups.look_back(
            df, "last", when(is_applied, struct(written.alias("written")))
        )
        before = when(isnull("last"), col("stored")).otherwise(col("last.written"))
        failure_outcome = when(is_insert, "duplicate_key").otherwise("not_found")
        return df.withColumns(
            {
                "outcome": when(is_applied, "applied").otherwise(failure_outcome),
                "before": before,
                "after": when(is_applied, written).otherwise(before),
            }
        ).drop("stored", "present", "last")

    rejected_df = validated_df.where(isnotnull("reason")).withColumn(
        "outcome", lit("rejected")
    )
    return apply_ordered_steps(valid_df, keys, order, compute_outcomes).unionByName(
        rejected_df, allowMissingColumns=True
    )


def apply_outcomes(
    table: DataFrame, outcomes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge the output of ``replay_changes`` into the table.

    Each row gains the ``order`` columns of its last applied change. Columns that the changes do
    not set are preserved by an update and are null after an insert.
    """
    last_change = max_by(struct(*order, "after"), struct(*order))
    net_changes_df = (
        outcomes.where(col("outcome") == "applied")
        .groupBy(*keys)
        .agg(
            last_change.alias("last"),
            bool_or(col("action") != "update").alias("replaced"),
        )
        .select(*keys, "last.*", "replaced")
    )
    update_columns = _get_update_columns(table, outcomes, keys)
    is_unchanged = isnull("replaced")
    merged_values = {
        c: when(is_unchanged, col(c)).otherwise(col("after")[c]) for c in update_columns
    }
    retained_df = (
        join_aggregate(table, net_changes_df, keys)
        .where(is_unchanged | ~col("replaced"))
        .withColumns(merged_values)
        .select(*table.columns, *order)
    )
    inserted_df = net_changes_df.where(col("replaced") & isnotnull("after")).select(
        *keys, "after.*", *order
    )
    return retained_df.unionByName(inserted_df, allowMissingColumns=True)


def _get_update_columns(
    table: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> list[str]:
    return [
        name for name in table.columns if name in changes.columns and name not in keys
    ]
