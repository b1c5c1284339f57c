"""Array helpers, including list aggregation whose order is deterministic across shuffles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)


def collect_sorted_list(item: Column | str, *order_by: Column | str) -> Column:
    """Collect a group's items sorted by ``order_by`` (ascending, nulls first), then by value.

    Without ``order_by``, null items are dropped.
    """
    if not order_by:
        return sort_array(collect_list(item))
    item = col(item) if isinstance(item, str) else item
    return sort_array(collect_list(struct(*order_by, item.alias("item")))).getField(
        "item"
    )


def or_empty(items: Column | str) -> Column:
    """Replace null with an empty array, for example after a left join."""
    return coalesce(items, array())


def count_items(items: Column | str) -> Column:
    """Return the array size, or 0 for null."""
    return coalesce(array_size(items), lit(0)).cast("long")
