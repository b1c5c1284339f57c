"""Catalog, settings and registration lookups.

Each lookup has two forms. The single-request form raises ``ValueError`` on an invalid argument.
The batch form processes all matching requests in api_requests and sets ``error_code`` on invalid
ones instead.
"""

from collections.abc import Sequence
from string import whitespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from chartspark.functions import requests as rules
from chartspark.functions.clinical import is_not_deleted
from chartspark.functions.lists import or_empty, collect_sorted_list
from chartspark.operators.nesting import collect_children, nest_children
from chartspark.operators.skew import join_aggregate, salted_join
from chartspark.sources.hospital import Hospital, Source

SETTING_KEY = ["healthcare_id", "parameter_code"]

_CONSULT_FIELDS = (
    "visit_id",
    "visit_date",
    "gc_visit_status",
    "business_partner_name",
    "customer_type",
)


def catalog_items(spark: SparkSession, source: Source, item_type: str) -> DataFrame:
    """Return the non-deleted catalog items of the given type, such as ``obat``."""
    hospital = Hospital.at(spark, source)
    type_codes = hospital.codes.item_types
    type_name = (item_type or "").strip(whitespace).lower()
    if type_name not in type_codes:
        raise ValueError(
            f"item type must be one of {', '.join(type_codes)}, not {item_type!r}"
        )
    return hospital["item_master"].where(
        (col("gc_item_type") == type_codes[type_name]) & is_not_deleted()
    )


def list_catalog_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return the non-deleted items of the requested type for each catalog request."""
    hospital = Hospital.at(spark, source)
    requests = hospital.requests("catalog/list").select(
        "request_id",
        rules.catalog_error(hospital.codes).alias("error_code"),
        rules.item_type_code(hospital.codes).alias("gc_item_type"),
    )
    items = (
        hospital["item_master"]
        .where(is_not_deleted())
        .select("gc_item_type", "item_id", "item_name")
    )
    items_by_type = collect_children(items, "gc_item_type", "catalog_items")
    return _join_answers(requests, items_by_type, ["gc_item_type"]).select(
        *requests.columns, _list_if_valid("catalog_items")
    )


def facility_settings(
    spark: SparkSession,
    source: Source,
    healthcare_id: str,
    parameter_codes: Sequence[str],
) -> DataFrame:
    """Return a facility's settings for one parameter code or a list of codes."""
    codes = [parameter_codes] if isinstance(parameter_codes, str) else parameter_codes
    if not (healthcare_id or "").strip(whitespace) or not parameter_codes:
        raise ValueError("a healthcare_id and at least one parameter code are needed")
    is_requested = (col("healthcare_id") == healthcare_id) & col("parameter_code").isin(
        *codes
    )
    return Hospital.at(spark, source)["setting_parameters"].where(is_requested)


def list_settings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the requested facility settings for each list request, sorted by parameter code."""
    hospital = Hospital.at(spark, source)
    requested_keys = hospital.requests("settings/list").select(
        "request_id",
        rules.setting_list_error().alias("error_code"),
        "healthcare_id",
        explode_outer(array_distinct("parameter_codes")).alias("parameter_code"),
    )
    setting = struct("parameter_code", "parameter_value").alias("setting")
    return (
        _join_answers(
            requested_keys,
            hospital["setting_parameters"].select(*SETTING_KEY, setting),
            SETTING_KEY,
        )
        .groupBy("request_id", "error_code")
        .agg(collect_sorted_list("setting").alias("settings"))
        .select("request_id", "error_code", _list_if_valid("settings"))
    )


def get_settings(spark: SparkSession, source: Source) -> DataFrame:
    """Look up one setting per request; is_found distinguishes a null value from a missing key."""
    hospital = Hospital.at(spark, source)
    requests = hospital.requests("settings/get").select(
        "request_id", *SETTING_KEY, rules.setting_key_error().alias("error_code")
    )
    valid_settings = hospital["setting_parameters"].where(
        rules.setting_key_error().isNull()
    )
    return _join_answers(
        requests, valid_settings.withColumn("stored", lit(True)), SETTING_KEY
    ).select(
        *requests.columns, isnotnull("stored").alias("is_found"), "parameter_value"
    )


def registration(
    spark: SparkSession, source: Source, registration_id: int
) -> DataFrame:
    """Return one registration with its full visit rows nested, or no rows if the ID is unknown."""
    if not registration_id:
        raise ValueError("a registration_id is needed")
    hospital = Hospital.at(spark, source)
    is_requested = col("registration_id") == registration_id
    registrations, visits = (
        hospital[name].where(is_requested) for name in ("registrations", "visits")
    )
    return nest_children(registrations, "registration_id", consult_visits=visits)


def registration_with_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the registration and its visits, including cancelled ones, for each request."""
    hospital = Hospital.at(spark, source)
    join_keys = ["registration_id"]
    requests = hospital.requests("registration/get").select(
        "request_id", *join_keys, rules.registration_error().alias("error_code")
    )
    requested_ids = requests.where(isnull("error_code")).select(*join_keys).distinct()
    registrations = hospital["registrations"].join(
        requested_ids, join_keys, "left_semi"
    )
    details = struct(*registrations.drop(*join_keys).columns).alias("registration")
    visits = join_aggregate(hospital["visits"], requested_ids, join_keys, "left_semi")
    visit_lists = collect_children(
        visits.select(*join_keys, *_CONSULT_FIELDS), *join_keys, "consult_visits"
    )
    responses = registrations.select(*join_keys, details).join(
        visit_lists, join_keys, "full"
    )
    return _join_answers(requests, responses, join_keys).select(
        *requests.columns, "registration", _list_if_valid("consult_visits")
    )


def _join_answers(
    requests: DataFrame, responses: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join responses to requests with salting, as polling clients can heavily skew one key."""
    return salted_join(requests, responses, join_keys, "left", spread_by="request_id")


def _list_if_valid(column_name: str) -> Column:
    return when(isnull("error_code"), or_empty(column_name)).alias(column_name)
