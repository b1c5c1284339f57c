"""Read and write tables as Parquet, JSON Lines or CSV, using options that round-trip losslessly."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, isnull, when

from chartspark.sources.schemas import (
    NON_NULLABLE_COLUMNS,
    TEXT,
    columns,
    conform_to_schema,
    get_schema,
)

FORMATS = ("parquet", "json", "csv")

# Spark's default format truncates timestamps to milliseconds.
FULL_TIMESTAMPS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
OMIT_NULLS = {"ignoreNullFields": "true"}
# Compresses text-heavy Parquet tables much better than Spark's default codec.
TEXT_CODEC = "zstd"

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved. Null is
# written as an empty field, and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def validate_format(file_format: str, allowed: Sequence[str] = FORMATS) -> None:
    if file_format not in allowed:
        raise ValueError(
            f"unknown format {file_format!r}; expected one of {', '.join(allowed)}"
        )


def reader_options(file_format: str) -> dict[str, str]:
    """Return reader options that fail the job on any value that does not match its type."""
    validate_format(file_format)
    if file_format != "csv":
        return {"mode": "FAILFAST"}
    return {
        **_CSV_OPTIONS,
        "mode": "FAILFAST",
        "multiLine": "true",
        "enforceSchema": "false",
        # Spark reads any string equal to nullValue (by default, the empty string) as null. A
        # sentinel that no export contains avoids this, and empty fields still read as null.
        "nullValue": uuid4().hex,
    }


def read_relation(
    spark: SparkSession, relation: str, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a source relation with its declared schema.

    Multiline CSV files are not splittable, so export large tables as multiple files.
    """
    schema = get_schema(relation)
    reader = spark.read.options(**reader_options(file_format)).format(file_format)
    if file_format == "parquet":
        return conform_to_schema(reader.load(location), relation)
    if file_format == "json":
        return _require_non_null_columns(reader.schema(schema).load(location), relation)

    # CSV columns may be in any order. Detect both the order and the line ending from the header.
    first_line = spark.read.text(location, lineSep="\n").first()
    if first_line and first_line.value.endswith("\r"):
        reader = reader.option("lineSep", "\r\n")
    header = reader.load(location).columns
    column_types = {
        name: schema[name].dataType if name in schema.names else TEXT for name in header
    }
    return conform_to_schema(
        reader.schema(columns(**column_types)).load(location), relation
    )


def write_files(
    df: DataFrame,
    location: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> None:
    """Write to a directory that must not already exist, adding a ``_SUCCESS`` marker when done."""
    options = {
        **FULL_TIMESTAMPS,
        **OMIT_NULLS,
        **(_CSV_OPTIONS if file_format == "csv" else {}),
        **({"compression": codec} if codec else {}),
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    df.write.format(file_format).options(**options).partitionBy(*partition_by).save(
        location
    )


def _require_non_null_columns(df: DataFrame, relation: str) -> DataFrame:
    """Reject nulls in non-nullable columns. JSON omits nulls, so only these reveal missing or misspelled keys."""
    null_columns = concat_ws(
        ", ", *(when(isnull(name), name) for name in NON_NULLABLE_COLUMNS[relation])
    )
    (missing_columns,) = df.agg(F.max(null_columns)).first()
    if missing_columns:
        raise ValueError(
            f"{relation} lacks the columns {missing_columns} in some of its rows"
        )
    return df
