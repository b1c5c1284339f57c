"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. A corpus of T tokens has fewer
than sqrt(2T) distinct lengths, so all subsequent queries run against a small table.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    when,
)

from chartspark.llm.batches import text_function
from chartspark.llm.tables import store
from chartspark.llm.tokens import make_token_encoder

_LENGTHS_PER_BLOCK = 256


def length_histogram(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return one row per document ``length`` in tokens, with its document count ``n_docs``.

    ``docs_at_least`` and ``tokens_at_least`` sum over documents of this length or longer, and
    ``total_docs`` and ``total_tokens`` over all documents. ``truncated_tokens`` is the token count
    after truncating every document to this length, and ``quantile`` is the fraction of documents
    of this length or shorter. ``shorter_length`` is the previous row's length, or -1 for the first.

    Duplicate rows are counted. Null and empty texts have length 0, only the ``text`` column is
    read, and an empty input returns no rows.
    """
    spark = documents.sparkSession
    encode = make_token_encoder(spark, tokenizer)
    count_tokens = text_function(
        spark, lambda texts: list(map(len, encode(texts))), "long"
    )
    lengths = documents.select(count_tokens("text").alias("length"))
    return build_histogram(lengths.withColumn("n_docs", lit(1)))


def build_histogram(counts: DataFrame) -> DataFrame:
    """Build a histogram from ``length`` and ``n_docs`` rows, such as a union of histograms."""
    counts = store(
        counts.groupBy("length").agg(F.sum("n_docs").alias("n_docs")), "lengths"
    )
    bucketed = counts.withColumns(
        {
            "block": floor(col("length") / _LENGTHS_PER_BLOCK),
            "n_tokens": col("length") * col("n_docs"),
        }
    )
    length_window = Window.partitionBy("block").orderBy("length")
    suffix_window = length_window.rowsBetween(0, Window.unboundedFollowing)
    cumulative = bucketed.join(_block_sums(bucketed), "block").select(
        "length",
        "n_docs",
        "n_tokens",
        (col("later_docs") + F.sum("n_docs").over(suffix_window)).alias(
            "docs_at_least"
        ),
        (col("later_tokens") + F.sum("n_tokens").over(suffix_window)).alias(
            "tokens_at_least"
        ),
        "total_docs",
        "total_tokens",
        coalesce(lag("length").over(length_window), "earlier_length").alias(
            "shorter_length"
        ),
    )
    return cumulative.withColumns(
        {
            "truncated_tokens": _tokens_after_truncation(col("length")),
            "quantile": _cumulative_docs() / col("total_docs"),
        }
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the tokens kept, tokens lost and documents truncated at each ``context_limit``."""
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit cannot be negative")
    limit = col("context_limit")
    length = col("length")
    limits_array = lit(list(limits)).cast("array<long>")
    exploded = histogram.withColumn("context_limit", explode(limits_array))
    is_last = col("docs_at_least") == col("n_docs")
    matched = exploded.where(
        (col("shorter_length") <= limit) & ((limit < length) | is_last)
    )
    kept_tokens = _tokens_after_truncation(least(limit, length))
    return matched.select(
        limit,
        kept_tokens.alias("kept_tokens"),
        (col("total_tokens") - kept_tokens).alias("lost_tokens"),
        when(limit < length, col("docs_at_least")).otherwise(0).alias("docs_cut"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the nearest-rank ``length`` quantile for each probability (``share``) in [0, 1]."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("a share must lie between 0 and 1")
    decimals = lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(16, 15)>"
    )
    rank = greatest(lit(1), ceil(col("share") * col("total_docs")))
    contains_rank = rank.between(
        _cumulative_docs() - col("n_docs") + 1, _cumulative_docs()
    )
    quantiles = histogram.withColumn("share", explode(decimals)).where(contains_rank)
    return quantiles.select(col("share").cast("double"), "length")


def _block_sums(bucketed: DataFrame) -> DataFrame:
    """Per block, return sums over later blocks, grand totals and the previous max length."""
    blocks = bucketed.groupBy("block").agg(
        F.sum("n_docs").alias("docs"),
        F.sum("n_tokens").alias("tokens"),
        F.max("length").alias("longest"),
    )
    block_window = Window.orderBy("block")
    suffix_window = block_window.rowsBetween(0, Window.unboundedFollowing)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return blocks.select(
        "block",
        *(
            (F.sum(c).over(suffix_window) - col(c)).alias(f"later_{c}")
            for c in ("docs", "tokens")
        ),
        *(F.sum(c).over(full_window).alias(f"total_{c}") for c in ("docs", "tokens")),
        lag("longest", default=-1).over(block_window).alias("earlier_length"),
    )


def _tokens_after_truncation(limit: Column) -> Column:
    return col("total_tokens") - col("tokens_at_least") + limit * col("docs_at_least")


def _cumulative_docs() -> Column:
    return col("total_docs") - col("docs_at_least") + col("n_docs")
