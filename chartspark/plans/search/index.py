"""A persisted search index of the extract, with batch retrieval using pseudo-relevance feedback.

A first pass finds visits that match a question's words and phrases. Terms that distinguish those
visits, such as a diagnosis or co-occurring symptoms, then expand the query for a second pass.
Related terms are therefore learned from the hospital's own records, in their own language.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    log,
    size,
    zip_with,
)

from chartspark.functions.text import split_words_with_adjacency, split_unicode_words
from chartspark.operators.id_sets import IdSet
from chartspark.operators.ordering import top_n_per_group
from chartspark.operators.postings import build_postings, build_visit_texts
from chartspark.operators.relevance import (
    rank_visits,
    build_vocabulary,
    with_term_strength,
)
from chartspark.operators.skew import paired_join
from chartspark.sources.files import TEXT_CODEC
from chartspark.sources.folders import read_text, write_text
from chartspark.sources.outputs import VersionedFolder
from chartspark.sources.scratch import materialize

# Weight of the top expansion term relative to an original query term.
_RELATED_WEIGHT = 0.75


@dataclass(frozen=True, eq=False)
class SearchIndex:
    """Three index tables, each sorted by its key so that queries can skip irrelevant data.

    Postings are sorted within each segment, which avoids a shuffle.
    """

    documents: DataFrame
    postings: DataFrame
    vocabulary: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, versions: VersionedFolder) -> None:
        """Write the documents and an inverted index of their unigrams and bigrams."""
        spark = versions.spark
        folder = versions.next_version()
        documents = materialize(documents, "documents")
        documents.orderBy("visit_id").write.parquet(
            f"{folder}/documents", compression=TEXT_CODEC
        )
        postings = build_postings(
            build_visit_texts(documents), split_words_with_adjacency("text")
        )
        postings.write.parquet(f"{folder}/postings", compression=TEXT_CODEC)
        postings = spark.read.parquet(f"{folder}/postings")
        visit_count = documents.count()
        build_vocabulary(postings, visit_count).orderBy("word").write.parquet(
            f"{folder}/vocabulary"
        )
        (total_tokens,) = (
            postings.where(~col("word").contains(" ")).agg(F.sum("frequency")).first()
        )
        write_text(
            spark,
            f"{folder}/_mean_length",
            repr(total_tokens / visit_count if total_tokens else 1.0),
        )
        write_text(spark, f"{folder}/_SUCCESS", "")

    @classmethod
    def load(cls, versions: VersionedFolder) -> "SearchIndex":
        spark = versions.spark
        folder = versions.require_current()
        table_names = "documents", "postings", "vocabulary"
        documents, postings, vocabulary = (
            spark.read.parquet(f"{folder}/{name}") for name in table_names
        )
        # Older indexes store a precomputed strength column.
        if "strength" not in postings.columns:
            postings = with_term_strength(
                postings, float(read_text(spark, f"{folder}/_mean_length"))
            )
        return cls(documents, postings, vocabulary)

    def answer(
        self, questions: DataFrame, top: int, feedback_visits: int, related_words: int
    ) -> DataFrame:
        """Return the ``top`` documents for each ``question``, keyed by a unique ``question_no``.

        Each query is expanded with the ``related_words`` most distinctive terms from its top
        ``feedback_visits`` first-pass hits. A question that matches no document returns no rows.
        """
        terms = array_distinct(_with_skip_bigrams("tokens")).alias("terms")
        tokenized = questions.withColumn("tokens", split_unicode_words("question"))
        queries = materialize(
            tokenized.select("question_no", "question", terms), "questions"
        )
        query_terms = queries.selectExpr(
            "question_no", "explode(terms) AS word", "1D AS boost"
        )
        expansion_terms = self._telling_words(
            self._search(query_terms, feedback_visits), related_words
        )
        hits = self._search(
            materialize(query_terms.union(expansion_terms), "terms"), top
        )
        return (
            hits.join(queries, "question_no")
            .join(_prefilter_by_keys(hits, self.documents, "visit_id"), "visit_id")
            .select(
                "question_no",
                "question",
                "hit_rank",
                F.round("score", 6).alias("score"),
                array_intersect("matched_words", "terms").alias("question_words"),
                array_except("matched_words", "terms").alias("related_words"),
                *self.documents.columns,
            )
        )

    def _search(self, terms: DataFrame, top: int) -> DataFrame:
        indexed_terms = terms.join(
            _prefilter_by_keys(terms, self.vocabulary, "word"), "word"
        )
        weight = F.max(col("boost") * col("rarity")).alias("weight")
        weights = materialize(
            indexed_terms.groupBy("question_no", "word").agg(weight), "weights"
        )
        matches = paired_join(
            _prefilter_by_keys(weights, self.postings, "word"), weights, ["word"]
        )
        return materialize(rank_visits(matches, top), "hits")

    def _telling_words(self, hits: DataFrame, num_terms: int) -> DataFrame:
        """Select each question's expansion terms by KL divergence of its hits from the corpus."""
        question_window = Window.partitionBy("question_no")
        document_terms = array_distinct(
            split_unicode_words(array_join("sections.section_text", " "))
        )
        feedback_shares = materialize(
            hits.withColumn("hit_count", count("*").over(question_window))
            .join(_prefilter_by_keys(hits, self.documents, "visit_id"), "visit_id")
            .withColumn("word", explode(document_terms))
            .groupBy("question_no", "word")
            .agg((count("*") / F.max("hit_count")).alias("inside")),
            "feedback",
        )
        candidates = (
            feedback_shares.join(
                _prefilter_by_keys(feedback_shares, self.vocabulary, "word"), "word"
            )
            .withColumn("offer", col("inside") * log(col("inside") / col("share")))
            .where(col("offer") > 0)
        )
        top_terms = top_n_per_group(
            candidates, ["question_no"], [desc("offer"), "word"], num_terms
        )
        boost = _RELATED_WEIGHT * col("offer") / F.max("offer").over(question_window)
        return top_terms.select("question_no", "word", boost)


def _prefilter_by_keys(keys_df: DataFrame, table: DataFrame, key_col: str) -> DataFrame:
    return table.where(IdSet.of(keys_df.select(key_col)).near(key_col))


def _with_skip_bigrams(tokens_col: str) -> Column:
    """Return unigrams, bigrams and skip-bigrams, as a query may insert a word within a phrase."""

    def build_bigrams(offset: int) -> Column:
        shifted = F.slice(tokens_col, offset + 1, size(tokens_col))
        return zip_with(
            tokens_col, shifted, lambda first, second: concat(first, lit(" "), second)
        )

    return array_compact(concat(tokens_col, build_bigrams(1), build_bigrams(2)))
