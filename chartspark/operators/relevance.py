"""Rank visits by text relevance.

Scores are BM25, as in Robertson and Zaragoza, "The Probabilistic Relevance Framework: BM25 and
Beyond", 2009.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    size,
    sort_array,
    when,
)

from chartspark.operators.ordering import top_n_per_group
from chartspark.sources.scratch import materialize

_BM25_K1 = 1.2
_BM25_B = 0.75


@dataclass(frozen=True, eq=False)
class WordCounts:
    """Term frequencies and document lengths per visit."""

    counts: DataFrame
    lengths: DataFrame
    visit_count: int
    mean_length: float

    @classmethod
    def of(cls, term_frequencies: DataFrame, visit_count: int) -> "WordCounts":
        """Materialize the output of ``count_term_frequencies`` and compute length statistics.

        ``visit_count`` includes visits without text, which have no rows in ``term_frequencies``.
        """
        term_frequencies = materialize(term_frequencies, "word-counts")
        lengths_df = (
            term_frequencies.where(isnull("word"))
            .drop("word")
            .toDF("visit_id", "token_count")
        )
        (total_tokens,) = lengths_df.agg(F.sum("token_count")).first()
        mean_length = total_tokens / visit_count if total_tokens else 1.0
        return cls(
            term_frequencies.where(isnotnull("word")),
            lengths_df,
            visit_count,
            mean_length,
        )

    def vocabulary(self) -> DataFrame:
        """Return each word with its IDF (``rarity``) and the ``share`` of visits containing it."""
        return build_vocabulary(self.counts, self.visit_count)

    def postings(self) -> DataFrame:
        """Return each visit's words with their TF weight (``strength``); TF * IDF is the score."""
        return with_term_strength(
            self.counts.join(self.lengths, "visit_id"), self.mean_length
        )


def build_vocabulary(counts: DataFrame, visit_count: int) -> DataFrame:
    """Compute each word's IDF (``rarity``) and visit ``share`` from one row per word and visit."""
    doc_frequency = count("*")
    idf = log(1 + (visit_count - doc_frequency + 0.5) / (doc_frequency + 0.5))
    share = doc_frequency / visit_count
    return counts.groupBy("word").agg(idf.alias("rarity"), share.alias("share"))


def with_term_strength(counts: DataFrame, mean_length: float) -> DataFrame:
    """Compute the BM25 TF weight (``strength``) from ``frequency`` and ``token_count``."""
    frequency = col("frequency")
    length_norm = 1 - _BM25_B + _BM25_B * col("token_count") / mean_length
    tf_weight = (_BM25_K1 + 1) * frequency / (frequency + _BM25_K1 * length_norm)
    return counts.select("word", "visit_id", "token_count", tf_weight.alias("strength"))


def count_term_frequencies(
    sections: DataFrame, tokens: Column, terms: Column
) -> DataFrame:
    """Count each word in ``terms`` per visit; ``terms`` is an array derived from ``tokens``.

    The row with a null word holds the visit's token count, which avoids a separate pass.
    """
    increment = when(isnull("word"), col("length")).otherwise(1)
    return (
        sections.withColumn("tokens", tokens)
        .select("visit_id", size("tokens").alias("length"), terms.alias("wanted"))
        .withColumn("word", explode(array_append("wanted", None)))
        .groupBy("visit_id", "word")
        .agg(F.sum(increment).alias("frequency"))
    )


def extract_keywords(text: str) -> list[str]:
    if not (keywords := re.findall("[A-Za-z0-9]+", text)):
        raise ValueError(f"there is no word to search for in {text!r}")
    return [word.lower() for word in keywords]


def rank_visits_by_keywords(
    counts: WordCounts, visits: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` visits with their mrn; ``counts`` must cover only the keywords."""
    weights_df = counts.vocabulary().withColumns(
        {"question_no": lit(1), "weight": col("rarity")}
    )
    # Both broadcasts are small: one row per keyword and ``top_n`` rows, respectively.
    top_visits_df = rank_visits(
        counts.postings().join(broadcast(weights_df), "word"), top_n
    )
    hits_df = visits.select("visit_id", "mrn").join(
        broadcast(top_visits_df), "visit_id"
    )
    return hits_df.select("visit_id", "hit_rank", "mrn", "token_count", "score")


def rank_visits(matches: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` visits per question_no from postings with a query term ``weight``.

    The output has question_no, visit_id, token_count, matched_words, score and hit_rank. Ranking
    uses the score rounded to six decimals, so floating-point summation order cannot affect it.
    """
    scores_df = matches.groupBy("question_no", "visit_id", "token_count").agg(
        sort_array(collect_list("word")).alias("matched_words"),
        F.sum(col("weight") * col("strength")).alias("score"),
    )
    sort_order = [F.round("score", 6).desc(), "visit_id"]
    return top_n_per_group(scores_df, ["question_no"], sort_order, top_n, "hit_rank")
