"""Suggest a main diagnosis from the complaint text to help code uncoded visits."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    count_distinct,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    min_by,
    sha2,
    size,
    trim,
    unhex,
    when,
)

from chartspark.functions.lists import collect_sorted_list
from chartspark.functions.text import is_not_blank
from chartspark.models import features
from chartspark.models.max_score import predict_best_labels
from chartspark.operators.skew import join_aggregate, salted_join
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.outputs import Output, resolve_output_folder
from chartspark.sources.scratch import materialize

# Bias token added to every visit, so complaints with no in-vocabulary words still get a suggestion.
_ANY_VISIT = "="


def suggest_diagnosis(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: str = "2026-04-01",
    reuse_model: bool = False,
) -> DataFrame:
    """Train on coded visits before ``cutoff`` and suggest a diagnosis for visits on or after it.

    Writes the ``model`` and ``predictions`` tables, and reports accuracy on the coded test visits.
    ``reuse_model`` skips training. The model is naive Bayes, stored as a table with one row per
    observed (word, diagnosis) pair; words may be in any script. If there are no coded visits to
    train on, the suggestion is null.
    """
    output = resolve_output_folder(spark, output)
    visits = materialize(label_complaints(Hospital.at(spark, source)), "complaints")
    is_before_cutoff = col("visit_date") < date.fromisoformat(cutoff)
    model_table = Output.under(spark, output, "model")
    if not reuse_model:
        model_table.publish(
            _word_weights(visits.where(is_before_cutoff & isnotnull("coded_diagnosis")))
        )

    test_df = visits.where(~is_before_cutoff)
    scored = test_df.join(
        _predict_top_diagnosis(test_df, model_table.read()), "visit_id", "left"
    )
    table = Output.under(spark, output, "predictions")
    predictions = table.publish(
        scored.select("visit_id", "coded_diagnosis", "suggested_diagnosis")
    )
    is_correct = (col("coded_diagnosis") == col("suggested_diagnosis")).cast("int")
    coded_count, accuracy = predictions.agg(
        F.count("coded_diagnosis"), avg(is_correct)
    ).first()
    table.report(coded_visits=coded_count, accuracy=accuracy)
    return predictions


def label_complaints(hospital: Hospital) -> DataFrame:
    """Return dated visits with their complaint tokens and first main diagnosis, if any."""
    visits = hospital.held_visits().select("visit_id", "visit_date").dropna()
    is_main = col("gc_diagnose_type") == hospital.codes.main_diagnosis
    labels = (
        hospital.live_entries("diagnosis")
        .where(is_main & is_not_blank("diagnose_name"))
        .groupBy("visit_id")
        .agg(trim(min_by("diagnose_name", "entry_id")).alias("coded_diagnosis"))
    )
    feature_tokens = features.tokens("complaint_words", array(lit(_ANY_VISIT)))
    return (
        visits.join(features.complaint_words(hospital, visits), "visit_id")
        .join(labels, "visit_id", "left")
        .select("visit_id", "visit_date", "coded_diagnosis", feature_tokens)
    )


def _word_weights(train_df: DataFrame) -> DataFrame:
    """Compute each (word, diagnosis) pair's ``gain`` and each diagnosis's ``prior`` and ``cost``.

    With add-one smoothing, a diagnosis's score is its prior, minus its cost for each in-vocabulary
    word in the complaint, plus the gains of the words it co-occurred with. Unseen pairs need no row.
    """
    pairs = train_df.select(
        col("coded_diagnosis").alias("diagnosis"), _explode_tokens()
    )
    counts = materialize(pairs.groupBy("diagnosis", "word").count(), "word-counts")
    is_word = col("word") != _ANY_VISIT
    count = col("count")
    (vocab_size,) = counts.agg(count_distinct("word")).first()
    diagnosis_stats = counts.groupBy("diagnosis").agg(
        log(F.max(count)).alias("prior"),
        log(F.sum(count) - F.max(count) + vocab_size).alias("cost"),
    )
    gain = when(is_word, log1p(count)).otherwise(0.0)
    return join_aggregate(counts, diagnosis_stats, ["diagnosis"]).withColumn(
        "gain", gain
    )


def _predict_top_diagnosis(test_df: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each visit's top diagnosis, scoring each distinct set of in-vocabulary words once."""
    words = test_df.select("visit_id", _explode_tokens())
    vocab = weights.select("word").distinct()
    in_vocab_words = salted_join(
        words, vocab, ["word"], "left_semi", spread_by="visit_id"
    )
    tokens_hash = unhex(sha2(array_join("tokens", " "), 224))
    visits = in_vocab_words.groupBy("visit_id").agg(
        collect_sorted_list("word").alias("tokens")
    )
    visits = materialize(visits.withColumn("case", tokens_hash), "cases")
    word_count = (size("tokens") - 1).alias("known")
    case_words = materialize(
        visits.dropDuplicates(["case"])["case", word_count, _explode_tokens()], "words"
    )
    best_labels = predict_best_labels(
        case_words, weights.withColumnRenamed("diagnosis", "label")
    )
    suggestions = join_aggregate(visits, best_labels, ["case"], "inner")
    return suggestions.select("visit_id", col("label").alias("suggested_diagnosis"))


def _explode_tokens() -> Column:
    return explode("tokens").alias("word")
