"""Apply the write requests in api_requests to the settings table.

Each job leaves the source table unchanged and writes two tables under ``output``: the updated
``settings``, and the ``outcomes`` of all requests, with the reason for each rejection. The number
of rows affected is logged and stored alongside the new table. A job starts from the settings last
written under its ``output``, if any, so runs that share an output folder are cumulative.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from chartspark.functions.requests import SETTING_WRITE_ENDPOINTS
from chartspark.operators.keyed_changes import apply_outcomes, replay_changes
from chartspark.plans.gateway.lookups import SETTING_KEY
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.outputs import Output, resolve_output_folder
from chartspark.sources.schemas import get_schema

CALL_ORDER = ["received_at", "request_id"]


@dataclass(frozen=True)
class SettingsChangeResult:
    """The updated table, where request_id identifies each row's last change, and request outcomes."""

    table: DataFrame
    outcomes: DataFrame
    rows_affected: int


def insert_settings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Insert new settings, rejecting existing keys; the first request for a key wins."""
    return apply_settings_changes(spark, source, output, ["settings/insert"]).table


def update_settings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Update existing settings; the last request for a key wins."""
    return apply_settings_changes(spark, source, output, ["settings/update"]).table


def delete_settings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete settings by key."""
    return apply_settings_changes(
        spark, source, output, ["settings/delete"]
    ).table.drop("request_id")


def merge_setting_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay inserts, updates and deletes in arrival order and return each request's outcome."""
    return apply_settings_changes(spark, source, output).outcomes.select(
        "request_id",
        "endpoint",
        *SETTING_KEY,
        "outcome",
        (col("outcome") == "applied").cast("int").alias("rows_affected"),
        col("before.parameter_value").alias("value_before"),
        col("after.parameter_value").alias("value_after"),
    )


def change_one_setting(
    spark: SparkSession,
    source: Source,
    output: str,
    action: str,
    healthcare_id: str,
    parameter_code: str,
    parameter_value: str | None = None,
) -> DataFrame:
    """Insert, update or delete one setting and return the outcome."""
    if f"settings/{action}" not in SETTING_WRITE_ENDPOINTS:
        raise ValueError(f"action must be insert, update or delete, not {action!r}")
    request = {
        "request_id": 0,
        "received_at": datetime.now().isoformat(),
        "endpoint": f"settings/{action}",
        "healthcare_id": healthcare_id,
        "parameter_code": parameter_code,
        "parameter_value": parameter_value,
    }
    fields = (
        lit(request.get(name)).alias(name) for name in get_schema("api_requests").names
    )
    hospital = Hospital.at(spark, source).with_tables(
        api_requests=spark.range(1).select(*fields)
    )
    return merge_setting_changes(spark, hospital, output)


def apply_settings_changes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    endpoints: Sequence[str] = SETTING_WRITE_ENDPOINTS,
) -> SettingsChangeResult:
    """Apply the requests for the given endpoints; each changed key counts as one row affected."""
    hospital = Hospital.at(spark, source)
    output = resolve_output_folder(spark, output)
    target = Output.under(spark, output, "settings")
    if target.current():
        hospital = hospital.with_tables(setting_parameters=target.read())
    settings = hospital["setting_parameters"]
    changes = requests_to_changes(hospital.requests(*endpoints))
    replayed = replay_changes(settings, changes, SETTING_KEY, CALL_ORDER)
    outcomes = Output.under(spark, output, "outcomes").publish(replayed)

    merged = apply_outcomes(settings, outcomes, SETTING_KEY, CALL_ORDER)
    table = target.publish(merged.drop("received_at"))
    rows_affected = (
        outcomes.where(col("outcome") == "applied")
        .select(*SETTING_KEY)
        .distinct()
        .count()
    )
    target.report(rows_affected=rows_affected)
    return SettingsChangeResult(table, outcomes, rows_affected)


def requests_to_changes(requests: DataFrame) -> DataFrame:
    """Convert insert, update and delete requests to the schema ``replay_changes`` expects."""
    action = substring_index("endpoint", "/", -1).alias("action")
    return requests.select(
        *CALL_ORDER, "endpoint", action, *SETTING_KEY, "parameter_value"
    )
