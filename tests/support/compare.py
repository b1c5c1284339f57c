"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import json
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from chartspark.sources.schemas import RELATION_SCHEMAS


def run_sql(
    sql: str, folder: str | Path, where: dict[str, str] | None = None
) -> pa.Table:
    """Run SQL over a folder of Parquet tables; ``where`` maps table names to row filters."""
    with duckdb.connect() as connection:
        for name in RELATION_SCHEMAS:
            view_sql = f"FROM '{folder}/{name}.parquet' WHERE {(where or {}).get(name, 'true')}"
            connection.execute(f"CREATE VIEW {name} AS {view_sql}")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that the schema and rows, including duplicates, match the SQL result in any order."""
    expected = run_sql(sql, folder)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == schema.simpleString()
    assert_same_rows(df, expected)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_counts, expected_counts = (
        Counter(map(_to_hashable, collect_records(table)))
        for table in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"{len(extra)} surplus and {len(missing)} missing of {expected_counts.total()} rows\n"
        f"surplus: {sorted(map(repr, extra))[:2]}\nmissing: {sorted(map(repr, missing))[:2]}"
    )


def collect_records(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Return a column's values in ascending order, nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan if the query has been executed."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_job_report(output: str, table: str) -> dict:
    """Read the metrics report that the latest job run wrote alongside a table."""
    (report_path,) = Path(output, table).glob("*/_report.json")
    return json.loads(report_path.read_text())


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return round(value, 8) if isinstance(value, float) else value
