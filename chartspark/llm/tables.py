"""Helpers for reading corpus tables and materializing intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, max_by, pmod, struct, xxhash64

from chartspark.operators.components import connected_components
from chartspark.operators.skew import join_aggregate
from chartspark.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize rows to shared scratch storage and immediately clean up their shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def deduplicate_by_id(rows: DataFrame, id_column: str, *order_by: str) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values per id, plus all rows with a null id.

    Duplicates are rare, so the id column is checked first to avoid shuffling full rows.
    """
    has_id = col(id_column).isNotNull()
    if (
        not rows.where(has_id)
        .groupBy(id_column)
        .count()
        .where(col("count") > 1)
        .count()
    ):
        return rows
    max_row = max_by(struct("*"), struct(*order_by)).alias("row")
    deduplicated = rows.where(has_id).groupBy(id_column).agg(max_row).select("row.*")
    return deduplicated.union(rows.where(~has_id))


def hash_uniform() -> Column:
    """Return a deterministic pseudorandom value in [0, 1) for each document."""
    return pmod(xxhash64("doc_id", "text"), lit(1 << 52)) / (1 << 52)


def sample_texts(documents: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` distinct texts, filtering at scan time to keep the shuffle small."""
    sampled = documents.where(hash_uniform() < 2 * size / max(1, documents.count()))
    return (
        sampled.select("text").dropna().distinct().orderBy(xxhash64("text")).limit(size)
    )


def smallest_connected(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (a, b) with its ``component``, the lowest connected node."""
    labels = connected_components(edges)
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    joined = join_aggregate(labels, min_nodes, ["component"], "inner")
    return store(
        joined.select("node", col("smallest").alias("component")), "components"
    )


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    updated = documents.withColumn("text", text)
    if "n_chars" not in documents.columns:
        return updated
    return updated.withColumn(
        "n_chars", length("text").cast(updated.schema["n_chars"].dataType)
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing_columns = {column.lower() for column in rows.columns}
    while name in existing_columns:
        name += "_"
    return name
