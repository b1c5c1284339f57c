"""Round-trip tests for files, JSON and JDBC."""

import json
from pathlib import Path
from uuid import uuid4

import pytest

from chartspark import Hospital

# Synthetic values that expose quoting, escaping and encoding bugs in readers and writers.
EDGE_CASE_TEXTS = [
    *(None, "", " ", '"', '""', '","', "\\", '\\"', "\\N", "null", "#", ",", "\t"),
    *("\n", "\r", "\r\n", "a\r\nb\n\nc\r", " a ", "é😀\ufeff", "a\x00b", "x" * 70_000),
]


def test_rejects_json_with_missing_key_columns(spark, tmp_path):
    valid_line = '{"visit_id": 2, "recorded_at": "2026-01-01T00:00:00"}'
    (tmp_path / "visits.json").write_text(valid_line + '\n{"VisitID": 1, "MRN": 5}\n')
    with pytest.raises(
        ValueError, match="visits lacks the columns visit_id, recorded_at"
    ):
        Hospital(spark, str(tmp_path), "json").held_visits()


def test_supplied_tables_are_cast_to_declared_schema(spark):
    input_df = spark.sql(
        "SELECT '5' AS charge_transaction_id, 1 AS result_id, 0 AS extra"
    )
    headers_df = Hospital(spark, tables={"imaging_headers": input_df})[
        "imaging_headers"
    ]
    assert headers_df.dtypes == [
        ("result_id", "bigint"),
        ("charge_transaction_id", "bigint"),
    ]
    assert headers_df.collect() == [(1, 5)]


@pytest.fixture(scope="module")
def database(spark, odd) -> str:
    """Load the edge-case exam orders into embedded Derby and return the JDBC URL.

    Derby runs inside Spark's JVM and opens no port.
    """
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:test{uuid4().hex}"
    writer = Hospital(spark, odd)["exam_orders"].write
    writer.option("createTableColumnTypes", "kind VARCHAR(20)").jdbc(
        f"{url};create=true", "orders"
    )
    return url
