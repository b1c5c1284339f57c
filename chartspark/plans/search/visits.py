"""Keyword search and free-text retrieval over the text of the extracted documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from chartspark.functions.text import words
from chartspark.operators.documents import build_documents
from chartspark.operators.relevance import (
    WordCounts,
    rank_visits_by_keywords,
    extract_keywords,
    count_term_frequencies,
)
from chartspark.operators.sections import candidate_sections
from chartspark.plans.extract.documents import load_extract_charts
from chartspark.plans.search.index import SearchIndex
from chartspark.profiles import EXTRACT
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.outputs import VersionedFolder

# Indonesian queries for: shortness of breath with swollen legs; fever with painful urination;
# one-sided weakness with slurred speech.
EXAMPLE_QUESTIONS = (
    "pasien sesak napas dengan kaki bengkak dan cepat lelah",
    "demam menggigil disertai nyeri saat kencing",
    "lemah separuh badan dan bicara pelo",
)


def search_visit_documents(
    spark: SparkSession,
    source: Source,
    keywords: str = "sesak demam menggigil",
    top: int = 100,
) -> DataFrame:
    """Return the top documents for the keywords by BM25. Only counts are shuffled, not text."""
    query_terms = extract_keywords(keywords)
    charts = load_extract_charts(Hospital.at(spark, source))
    matched_tokens = F.filter("tokens", lambda token: token.isin(query_terms))
    term_counts = count_term_frequencies(
        candidate_sections(charts, EXTRACT), words("section_text"), matched_tokens
    )
    extract_counts = term_counts.join(charts.visits, "visit_id", "left_semi")
    return rank_visits_by_keywords(
        WordCounts.of(extract_counts, charts.visits.count()), charts.visits, top
    )


def retrieve_visits_by_meaning(
    spark: SparkSession,
    source: Source,
    questions: Sequence[str] | DataFrame = EXAMPLE_QUESTIONS,
    top: int = 20,
    index: str | None = None,
    rebuild_index: bool = False,
    feedback_visits: int = 50,
    related_words: int = 12,
) -> DataFrame:
    """Retrieve the most relevant documents for each free-text question, using query expansion.

    Questions are strings in any script, or a DataFrame of ``question_no`` and ``question``. Each
    is expanded with the ``related_words`` most distinctive terms from its top ``feedback_visits``
    first-pass hits, so documents with different wording can match. Each output row is an extracted
    document, with question_words and related_words columns that explain the match.

    The index is built once under the ``index`` folder. Later calls read only the index, not the
    source, until ``rebuild_index`` refreshes it.
    """
    if not isinstance(questions, DataFrame):
        if not questions:
            raise ValueError("at least one question is needed")
        exploded = spark.range(1).select(posexplode(lit(list(questions))))
        questions = exploded.select(col("pos") + 1, "col").toDF(
            "question_no", "question"
        )
    versions = VersionedFolder.under(spark, index, "search_index")
    if rebuild_index or not versions.current():
        charts = load_extract_charts(Hospital.at(spark, source))
        SearchIndex.build(build_documents(charts, EXTRACT), versions)
    return SearchIndex.load(versions).answer(
        questions, top, feedback_visits, related_words
    )
