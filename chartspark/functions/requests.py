"""Validation rules for gateway requests, as column expressions that return error codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    isnull,
    lit,
    lower,
    trim,
    try_element_at,
    when,
)

from chartspark.codes import Codes
from chartspark.functions.clock import strict_date
from chartspark.functions.lists import count_items
from chartspark.functions.text import is_null_or_empty, strip_white_space

UNKNOWN_ENDPOINT = "unknown_endpoint"
SETTING_WRITE_ENDPOINTS = ("settings/insert", "settings/update", "settings/delete")


def targets_endpoint(*endpoints: str) -> Column:
    """Match requests to any of the given endpoints."""
    return col("endpoint").isin(*endpoints)


def request_error(codes: Codes) -> Column:
    """Return the first validation error for the request's endpoint, or null if it is valid."""
    return (
        when(targets_endpoint("history/get"), history_error())
        .when(targets_endpoint("extract/get"), extract_error())
        .when(targets_endpoint("catalog/list"), catalog_error(codes))
        .when(targets_endpoint("registration/get"), registration_error())
        .when(targets_endpoint("settings/list"), setting_list_error())
        .when(
            targets_endpoint("settings/get", *SETTING_WRITE_ENDPOINTS),
            setting_key_error(),
        )
        .otherwise(UNKNOWN_ENDPOINT)
    )


def status_code(error: Column) -> Column:
    return when(error.isNull(), 200).when(error == UNKNOWN_ENDPOINT, 404).otherwise(400)


def history_error() -> Column:
    return (
        when(isnull("mrn") & is_null_or_empty(trim("patient_name")), "missing_identity")
        .when(col("mrn") <= 0, "bad_mrn")
        .when(_is_invalid_date("date_from"), "bad_date_from")
        .when(_is_invalid_date("date_to"), "bad_date_to")
        .when(col("last_n_visits") < 0, "bad_last_n")
    )


def extract_error() -> Column:
    return when(col("page_limit") <= 0, "bad_limit")


def catalog_error(codes: Codes) -> Column:
    is_missing = is_null_or_empty(strip_white_space("item_type"))
    is_unknown = item_type_code(codes).isNull()
    return when(is_missing, "missing_item_type").when(is_unknown, "invalid_item_type")


def item_type_code(codes: Codes) -> Column:
    """Look up the requested item type's code, ignoring case and padding; null if unknown."""
    code_map = create_map(
        *(lit(text) for pair in codes.item_types.items() for text in pair)
    )
    return try_element_at(code_map, lower(strip_white_space("item_type")))


def registration_error() -> Column:
    return when(coalesce("registration_id", lit(0)) == 0, "missing_registration_id")


def setting_list_error() -> Column:
    no_facility = is_null_or_empty(strip_white_space("healthcare_id"))
    no_codes = count_items("parameter_codes") == 0
    return when(no_facility, "missing_healthcare_id").when(
        no_codes, "missing_parameter_codes"
    )


def setting_key_error() -> Column:
    return missing_key_error("healthcare_id", "parameter_code")


def missing_key_error(*keys: str) -> Column:
    """Return ``missing_<key>`` for the first key column that is null or empty."""
    return coalesce(
        *(
            when(is_null_or_empty(col(key).cast("string")), f"missing_{key}")
            for key in keys
        )
    )


def _is_invalid_date(column: str) -> Column:
    text = col(column)
    return (text != "") & strict_date(text).isNull()
