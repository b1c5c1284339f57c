"""Nest child rows under their parent rows as arrays of structs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct

from chartspark.functions.lists import or_empty, collect_sorted_list


def collect_children(children: DataFrame, key: str, name: str) -> DataFrame:
    """Group by ``key`` and collect the other columns into a struct array sorted field by field."""
    child_struct = struct(*(column for column in children.columns if column != key))
    return (
        children.where(isnotnull(key))
        .groupBy(key)
        .agg(collect_sorted_list(child_struct).alias(name))
    )


def nest_children(parents: DataFrame, key: str, **children: DataFrame) -> DataFrame:
    """Add one array column per named child table, empty for parents with no matching children.

    Each child table is aggregated before it is joined, which avoids join fan-out.
    """
    for name, child_df in children.items():
        parents = parents.join(collect_children(child_df, key, name), key, "left")
    return parents.withColumns({name: or_empty(name) for name in children})
