"""Helpers for joining laboratory and imaging results to their orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from chartspark.functions.clinical import is_kind, is_not_deleted

# An order lists several items, and each item has its own results.
ORDER_ITEM_KEYS = ["transaction_id", "item_id"]


def filter_active_lab_orders(orders: DataFrame) -> DataFrame:
    """Return the non-deleted laboratory orders that have an item_id to join results on."""
    return orders.where(is_kind("lab") & is_not_deleted() & isnotnull("item_id"))


def rename_to_order_key(results: DataFrame) -> DataFrame:
    """Rename the transaction key of lab results or imaging headers to match the orders table."""
    return results.withColumnRenamed("charge_transaction_id", "transaction_id")


def build_imaging_reports(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add the order's transaction_id to imaging lines, deduplicating headers to avoid fan-out."""
    distinct_headers = (
        rename_to_order_key(headers)
        .withColumnRenamed("result_id", "parent_id")
        .distinct()
    )
    return lines.where(is_kind("imaging")).join(distinct_headers, "parent_id")
