"""Keyword search over a persisted index that is updated incrementally from a change feed."""

from pyspark.sql import DataFrame, SparkSession

from chartspark.operators.relevance import extract_keywords
from chartspark.plans.extract.documents import read_extract
from chartspark.plans.search.word_index import WordIndex, compare_indexes
from chartspark.sources.outputs import Output


def build_search_index(spark: SparkSession, extract: str, output: str) -> DataFrame:
    """Build an inverted index of a stored extract and return each document's token count."""
    return WordIndex.build(read_extract(spark, extract), output).documents()


def update_search_index(spark: SparkSession, changes: str, output: str) -> DataFrame:
    """Apply the output of compare_extracts to the index in ``output`` and return a per-token diff.

    The update reads only the changes. It is idempotent, and an interruption leaves the old index
    intact. The diff scans both indexes in full, but is evaluated lazily.
    """
    old_index = WordIndex.open(spark, output)
    return compare_indexes(
        old_index, old_index.apply(Output.under(spark, changes, "changes").read())
    )


def search_index(
    spark: SparkSession, index: str, keywords: str, top: int = 100
) -> DataFrame:
    """Return the same results as search_visit_documents, reading only the index."""
    return WordIndex.open(spark, index).search(extract_keywords(keywords), top)
