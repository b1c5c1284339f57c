"""Validate API requests against the gateway's rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from chartspark.functions.requests import request_error, status_code
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.outputs import Output


def validate_api_requests(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return each request's status code and first error, and write invalid ones to ``rejected``."""
    hospital = Hospital.at(spark, source)
    validated_requests = (
        hospital["api_requests"]
        .withColumn("error_code", request_error(hospital.codes))
        .withColumn("status_code", status_code(col("error_code")))
    )
    Output.under(spark, output, "rejected").publish(
        validated_requests.where(isnotnull("error_code"))
    )
    return validated_requests.select(
        "request_id", "endpoint", "status_code", "error_code"
    )
