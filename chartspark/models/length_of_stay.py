"""Predict inpatient length of stay at admission, for bed planning."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
)

from chartspark.functions.clinical import is_inpatient_stay
from chartspark.functions.text import split_unicode_words
from chartspark.models import features
from chartspark.models.lifecycle import compute_ridge_penalty, predict, train
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.outputs import Output, VersionedFolder, resolve_output_folder
from chartspark.sources.scratch import materialize

# Typical length of stay in acute care.
DEFAULT_LENGTH_OF_STAY_DAYS = 4.0


def predict_length_of_stay(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: str = "2026-04-01",
    reuse_model: bool = False,
) -> DataFrame:
    """Train on stays admitted before ``cutoff`` and predict the length in days of the rest.

    Writes the ``model`` and ``predictions``, and reports the mean absolute error of the model and
    of a baseline that always predicts the training median. ``reuse_model`` skips training.
    If there is no training data, every prediction is ``DEFAULT_LENGTH_OF_STAY_DAYS``.
    """
    output = resolve_output_folder(spark, output)
    stays = materialize(admission_facts(Hospital.at(spark, source)), "stays")
    is_before_cutoff = col("visit_date") < date.fromisoformat(cutoff)

    # A few very long stays would dominate a fit on raw days. Log-transform the label so the model
    # targets the typical stay instead.
    model_folder = VersionedFolder.under(spark, output, "model")
    train_df = stays.where(is_before_cutoff).withColumn("label", log1p("los_in_day"))
    reg_param = compute_ridge_penalty(0.003, train_df)
    regression = LinearRegression(regParam=reg_param, standardization=False, tol=1e-4)
    train(regression, train_df, model_folder, DEFAULT_LENGTH_OF_STAY_DAYS, reuse_model)

    predicted_days = F.round(greatest(expm1("prediction"), lit(0.0)), 3)
    scored = predict(
        model_folder, stays.where(~is_before_cutoff), "predicted_days", predicted_days
    )
    table = Output.under(spark, output, "predictions")
    predictions = table.publish(
        scored.select("visit_id", "los_in_day", "predicted_days")
    )
    table.report(**_compute_error_metrics(train_df, predictions))
    return predictions


def admission_facts(hospital: Hospital) -> DataFrame:
    """Return stays of known length, with feature tokens limited to data available at admission."""
    is_valid = isnotnull("visit_date") & (col("los_in_day") >= 0)
    stays = hospital["visits"].where(is_inpatient_stay(hospital.codes) & is_valid)
    feature_tokens = features.tokens(
        features.categorical_tokens(
            "gc_triage",
            "is_pregnant",
            "service_unit_name",
            "class_name",
            "customer_type",
        ),
        features.threshold_tokens("age_in_year", features.AGE_THRESHOLDS),
        split_unicode_words("visit_reason"),
        "complaint_words",
    )
    return (
        features.with_registration(stays, hospital)
        .join(features.complaint_words(hospital, stays), "visit_id", "left")
        .select("visit_id", "visit_date", "los_in_day", feature_tokens)
    )


def _compute_error_metrics(
    train_df: DataFrame, predictions: DataFrame
) -> dict[str, float | None]:
    (median,) = train_df.agg(F.median("los_in_day")).first()
    actual = col("los_in_day")
    metrics = predictions.agg(
        count("*").alias("stays"),
        avg(F.abs(actual - col("predicted_days"))).alias("mean_absolute_error"),
        avg(F.abs(actual - lit(median))).alias("mean_absolute_error_of_median"),
    )
    return metrics.first().asDict()
