"""Find the exact top naive Bayes label for each case without scoring every label.

A frequent word co-occurs with nearly every label, so joining on all words approaches a cross join
of cases and labels. As in MaxScore (Turtle and Flood, 1995), a few seed labels are scored first to
set a threshold. The most frequent words are non-essential and generate no candidates, as long as
their combined maximum gains cannot reach it. Upper bounds are computed per tier of similarly sized
labels (Ding and Suel, 2011), which prunes the many rare labels at once. Only the remaining
candidates are fully scored.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, struct, when

from chartspark.operators.ordering import top_n_per_group
from chartspark.operators.skew import HotKeys, paired_join
from chartspark.sources.scratch import materialize

_POSTING_LIST_KEYS = ["word", "tier"]
# Training example counts of labels in the same tier differ by at most this factor.
_TIER_RATIO = 4
_SEED_CANDIDATE_COUNT = 4
# Scores are rounded to nine decimals, so an upper bound this close to the threshold may still tie.
_SCORE_TOLERANCE = 1e-8


def predict_best_labels(words: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the highest-scoring ``label`` for each ``case``, breaking ties by label name.

    ``words`` has one row per case and distinct ``word``. ``weights`` has a non-negative ``gain``
    per word and label, along with the label's ``prior`` and ``cost``. A label's score is its prior,
    minus its cost times the case's ``known`` word count, plus its gains. A bias token shared by all
    cases and labels, with no gain or cost, lets a label win even if no other word matches.
    """
    weights = weights.withColumn("tier", floor(col("prior") / math.log(_TIER_RATIO)))
    hot_keys = HotKeys.of(words, ["word"])
    word_bounds = materialize(
        hot_keys.join(
            words, _summarize_posting_lists(weights), ["word"], "inner", "case"
        ),
        "entries",
    )

    def select_best_label(candidates: DataFrame) -> DataFrame:
        candidate_words = words.join(candidates.select("case", "label"), "case")
        matched = hot_keys.join(
            candidate_words, weights, ["word", "label"], "inner", "case"
        )
        neg_score = F.round(-F.max(_base_score()) - F.sum("gain"), 9).alias("surprise")
        scored = matched.groupBy("case", "label").agg(neg_score)
        best = scored.groupBy("case").agg(
            F.min(struct("surprise", "label")).alias("best")
        )
        return best.select(
            "case",
            "best.label",
            (-col("best.surprise") - _SCORE_TOLERANCE).alias("floor"),
        )

    thresholds = materialize(
        select_best_label(_select_seed_candidates(word_bounds)).drop("label"), "floors"
    )
    return select_best_label(
        _select_candidates(word_bounds.join(thresholds, "case"), weights)
    ).drop("floor")


def _base_score() -> Column:
    return col("prior") - col("known") * col("cost")


def _summarize_posting_lists(weights: DataFrame) -> DataFrame:
    """Return the label count, score bounds and highest-gain label for each word and tier."""
    summaries = weights.groupBy(*_POSTING_LIST_KEYS).agg(
        count("*").alias("labels"),
        F.max("gain").alias("gain"),
        F.max("prior").alias("prior"),
        F.min("cost").alias("cost"),
        F.min(struct(-col("gain"), -col("prior"), "label"))["label"].alias("label"),
    )
    return summaries.withColumn(
        "spread", F.sum("labels").over(Window.partitionBy("word"))
    )


def _select_seed_candidates(word_bounds: DataFrame) -> DataFrame:
    """Select the labels favored by each case's rarest words, used only to set the threshold."""
    vote = F.sum(col("gain") / col("spread")).alias("vote")
    votes = word_bounds.groupBy("case", "tier", "label").agg(vote)
    order_by = [desc("vote"), desc("tier"), "label"]
    return top_n_per_group(votes, ["case"], order_by, _SEED_CANDIDATE_COUNT)


def _select_candidates(word_bounds: DataFrame, weights: DataFrame) -> DataFrame:
    """Select the labels whose score upper bound reaches the threshold (``floor``).

    The bound uses actual gains for essential words and maximum gains for non-essential words.
    """
    tier_window = Window.partitionBy("case", "tier")
    frequency_window = tier_window.orderBy(desc("labels"), "gain", "word")
    is_essential = _base_score() + F.sum("gain").over(frequency_window) >= col("floor")
    non_essential_gain = F.sum(
        when(col("is_essential"), 0.0).otherwise(col("gain"))
    ).over(tier_window)
    essential_words = (
        word_bounds.withColumn("is_essential", is_essential)
        .withColumn("needed", col("floor") - non_essential_gain)
        .where("is_essential")
        .select("case", *_POSTING_LIST_KEYS, "known", "needed")
    )
    candidates = paired_join(
        materialize(essential_words, "essential"), weights, _POSTING_LIST_KEYS
    )
    reaches_threshold = (
        F.max(_base_score() - col("needed")) + F.sum("gain") >= 0
    ).alias("can_win")
    return candidates.groupBy("case", "label").agg(reaches_threshold).where("can_win")
