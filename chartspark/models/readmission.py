"""Predict 30-day readmission risk at discharge to prioritize follow-up care."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lower, trim, when

from chartspark.functions.clinical import (
    is_abnormal_result,
    is_kind,
    is_not_deleted,
    is_inpatient_stay,
)
from chartspark.functions.text import is_not_blank
from chartspark.models import features
from chartspark.models.lifecycle import compute_ridge_penalty, predict, train
from chartspark.operators.exams import (
    ORDER_ITEM_KEYS,
    rename_to_order_key,
    filter_active_lab_orders,
)
from chartspark.operators.skew import join_aggregate
from chartspark.plans.utilization.continuity import readmissions_within_30_days
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.outputs import Output, VersionedFolder, resolve_output_folder
from chartspark.sources.scratch import materialize

# A typical 30-day readmission rate.
DEFAULT_READMISSION_RISK = 0.15


def predict_readmission(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    train_before: str = "2026-03-01",
    score_from: str = "2026-04-01",
    score_to: str = "2026-08-31",
    reuse_model: bool = False,
) -> DataFrame:
    """Train on earlier discharges and score the readmission risk of those in a later period.

    Leave 30 days between the two periods to avoid label leakage: every training label must be
    known by the first scoring date. Writes ``model`` and ``predictions``, and reports the area
    under the ROC curve. ``reuse_model`` skips training. If the training set is empty, every
    risk is ``DEFAULT_READMISSION_RISK``.
    """
    output = resolve_output_folder(spark, output)
    stays = materialize(discharge_facts(Hospital.at(spark, source)), "stays")
    discharge_date = col("discharge_date")
    label = col("is_readmitted").cast("double")

    model_folder = VersionedFolder.under(spark, output, "model")
    train_df = stays.where(
        discharge_date < date.fromisoformat(train_before)
    ).withColumn("label", label)
    reg_param = compute_ridge_penalty(0.02, train_df)
    estimator = LogisticRegression(regParam=reg_param, standardization=False, tol=1e-4)
    train(estimator, train_df, model_folder, DEFAULT_READMISSION_RISK, reuse_model)

    scoring_df = stays.where(
        discharge_date.between(*map(date.fromisoformat, (score_from, score_to)))
    )
    risk = F.round(1 - vector_to_array(col("probability"))[0], 6)
    predictions = predict(model_folder, scoring_df, "risk", risk)
    table = Output.under(spark, output, "predictions")
    published_df = table.publish(
        predictions.select("visit_id", "is_readmitted", "risk")
    )
    table.report(
        area_under_roc=_area_under_roc(published_df.withColumn("label", label))
    )
    return published_df


def discharge_facts(hospital: Hospital) -> DataFrame:
    """Return discharges with their label and feature tokens for the current and prior stays.

    The placeholder MRN for unidentified patients is excluded, since its stays belong to
    different people.
    """
    is_identified = col("mrn") != hospital.codes.unidentified_mrn
    stays = hospital["visits"].where(is_inpatient_stay(hospital.codes) & is_identified)
    outcomes = readmissions_within_30_days(
        hospital.spark, hospital.with_tables(visits=stays)
    )
    feature_tokens = features.tokens(
        features.categorical_tokens(
            "gc_triage",
            "service_unit_name",
            "gc_discharge_condition",
            "gc_discharge_method",
        ),
        features.threshold_tokens("age_in_year", features.AGE_THRESHOLDS),
        features.threshold_tokens("los_in_day", (2, 3, 4, 6, 8, 12)),
        features.threshold_tokens("earlier_stays", (1, 2, 3, 5)),
        features.threshold_tokens("prescriptions", (3, 6, 9, 12)),
        features.threshold_tokens("abnormal_tests", (1, 2, 4)),
        "diagnoses",
    )
    return (
        features.with_registration(stays, hospital)
        .join(_count_prior_stays(stays), ["mrn", "visit_date"])
        .join(outcomes.select("visit_id", "is_readmitted"), "visit_id")
        .join(_build_treatment_features(hospital, stays), "visit_id", "left")
        .join(_count_abnormal_tests(hospital, stays), "visit_id", "left")
        .select("visit_id", "discharge_date", "is_readmitted", feature_tokens)
    )


def _count_prior_stays(stays: DataFrame) -> DataFrame:
    """Count each patient's prior stays, pre-aggregating by day to bound the window partitions."""
    running_total = F.sum("count").over(Window.partitionBy("mrn").orderBy("visit_date"))
    daily_counts = stays.groupBy("mrn", "visit_date").count()
    return daily_counts.select(
        "mrn", "visit_date", (running_total - col("count")).alias("earlier_stays")
    )


def _build_treatment_features(hospital: Hospital, stays: DataFrame) -> DataFrame:
    is_diagnosis = (
        is_kind("diagnosis") & is_not_deleted() & is_not_blank("diagnose_name")
    )
    diagnosis = when(is_diagnosis, lower(trim("diagnose_name")))
    entries = hospital["chart_entries"].where(is_diagnosis | is_kind("prescription"))
    return (
        features.filter_by_visits(entries, stays, "entry_id")
        .groupBy("visit_id")
        .agg(
            collect_set(diagnosis).alias("diagnoses"),
            count_if(is_kind("prescription")).alias("prescriptions"),
        )
    )


def _count_abnormal_tests(hospital: Hospital, stays: DataFrame) -> DataFrame:
    abnormal_results = rename_to_order_key(hospital["lab_results"]).where(
        is_abnormal_result(hospital.codes)
    )
    orders = filter_active_lab_orders(hospital["exam_orders"]).join(
        stays, "visit_id", "left_semi"
    )
    return (
        join_aggregate(
            orders,
            abnormal_results.select(*ORDER_ITEM_KEYS).distinct(),
            ORDER_ITEM_KEYS,
            "left_semi",
        )
        .groupBy("visit_id")
        .agg(count("*").alias("abnormal_tests"))
    )


def _area_under_roc(predictions: DataFrame) -> float | None:
    """Return the area under the ROC curve, or None unless both classes are present."""
    min_label, max_label = predictions.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(predictions)
