"""Read and maintain the append-only outputs of the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from chartspark.sources.appends import FILE_BYTES, append_tables
from chartspark.sources.layouts import purge_runs, find_unused_runs

_SUMMARY_SCHEMA = (
    "table string, files_before long, batches long, folders long, files long, bytes long, "
    "unused_parts array<string>"
)


def compact_output(
    spark: SparkSession, folder: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact small batches into files of about ``file_bytes`` and return a summary per table.

    ``folder`` is the output of a stream that appends documents, responses, alerts or log lines. The
    stream may keep running. The rows are unchanged even if compaction is interrupted, and batch
    replays stay idempotent. Nothing is deleted: unused_parts lists the folders no longer read.
    """
    if file_bytes < 1:
        raise ValueError(f"file_bytes must be positive, not {file_bytes}")
    summaries = []
    for table in append_tables(spark, folder, file_bytes):
        files_before = table.summary()["files"]
        table.compact()
        summaries.append(
            (
                table.folder,
                files_before,
                *table.summary().values(),
                table.unused_parts(),
            )
        )
    if not summaries:
        raise ValueError(f"there is no append-only table in {folder}")
    return spark.createDataFrame(summaries, _SUMMARY_SCHEMA)


def read_new_batches(
    spark: SparkSession, folder: str, after_batch: int = -1
) -> DataFrame:
    """Incrementally read the rows appended after ``after_batch``, each with its batch_no.

    A consumer that passes the highest batch_no it has seen gets every row exactly once, including
    visits that arrive out of ID order. Compaction between reads does not affect the result, and
    folders that hold only earlier batches are skipped.
    """
    tables = append_tables(spark, folder)
    if len(tables) != 1:
        raise ValueError(
            f"there are {len(tables)} append-only tables in {folder}, not one"
        )
    return tables[0].read_after(after_batch)


def purge_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Purge rows of modified or deleted source files from a stream's layout and return the counts.

    Lookups skip these stale rows from the stream's next batch on, but they remain in storage. After
    the purge they exist only in the folders returned by ``list_unused_folders``, so expiring those
    erases them from the layout. Lookup results are unaffected, even if this job is interrupted or
    the stream runs concurrently.
    """
    purged_counts = purge_runs(spark, f"{folder}/layout")
    if not purged_counts:
        raise ValueError(f"there is no layout in {folder}")
    return spark.createDataFrame(
        list(purged_counts.items()), "lookup string, rows_purged long"
    )


def list_unused_folders(spark: SparkSession, folder: str) -> DataFrame:
    """List the table and layout folders that are safe to expire while the stream is stopped.

    They still contain patient data, including rows that have since been deleted from the source.
    """
    unused_parts = [
        part for table in append_tables(spark, folder) for part in table.unused_parts()
    ]
    unused_folders = unused_parts + find_unused_runs(spark, f"{folder}/layout")
    return spark.createDataFrame(zip(unused_folders), "folder string")
