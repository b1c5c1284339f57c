"""Cluster patients by diagnoses and care utilization to support care programme planning."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    from_json,
    inline,
    lit,
    log1p,
    lower,
    sqrt,
    struct,
    to_json,
    trim,
)

from chartspark.functions.clinical import is_kind
from chartspark.functions.lists import or_empty, collect_sorted_list
from chartspark.functions.text import has_content
from chartspark.operators.ordering import top_n_per_group, number_rows
from chartspark.operators.skew import salted_join
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.outputs import Output, resolve_output_folder
from chartspark.sources.schemas import columns
from chartspark.sources.scratch import materialize

_TOP_DIAGNOSIS_COUNT = 3
_PATIENTS_PER_TASK = 10_000
_MAX_TASKS = 4_000
_NO_VISITS_CLUSTER = -1

# Diagnosis features form a unit vector. With these weights, ten times the visits or a few extra
# stays add about as much distance between two patients as differing in half of their diagnoses.
_UTILIZATION_WEIGHTS = {"visit_count": 0.3, "inpatient_count": 0.5}


def segment_patients(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    segments: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Assign every identified patient to a segment using k-means.

    Segments are numbered from 1 by descending size; segment 0 holds patients with no visits. Each
    row has the patient's utilization and the segment's size, averages and top diagnoses.
    Writes ``segments`` and ``patients``, and reports the silhouette score to help tune the
    number of segments.
    """
    hospital = Hospital.at(spark, source)
    output = resolve_output_folder(spark, output)
    patients = materialize(_build_patient_features(hospital), "patients")
    has_visits = col("visit_count") > 0
    with_visits = _cluster_patients(patients.where(has_visits), segments, seed)
    without_visits = patients.where(~has_visits).withColumn(
        "cluster", lit(_NO_VISITS_CLUSTER)
    )
    clustered = materialize(
        with_visits.unionByName(without_visits, allowMissingColumns=True), "clustered"
    )
    summary_df = Output.under(spark, output, "segments").publish(
        _summarize_clusters(clustered)
    )

    # Safe to broadcast: the summary has one row per segment.
    members = clustered.join(broadcast(summary_df), "cluster")
    table = Output.under(spark, output, "patients")
    published_df = table.publish(
        members.select(
            "mrn", *_UTILIZATION_WEIGHTS, *summary_df.drop("cluster").columns
        )
    )
    evaluator = ClusteringEvaluator(predictionCol="cluster")
    has_multiple_clusters = (
        summary_df.where(col("cluster") != _NO_VISITS_CLUSTER).count() > 1
    )
    table.report(
        silhouette=(
            evaluator.evaluate(clustered.where(has_visits))
            if has_multiple_clusters
            else None
        )
    )
    return published_df


def _build_patient_features(hospital: Hospital) -> DataFrame:
    """Return each identified patient's utilization and visit count per diagnosis."""
    patients = (
        hospital["persons"]
        .where(is_kind("patient"))
        .select(col("person_id").alias("mrn"))
    )
    is_identified = col("mrn") != hospital.codes.unidentified_mrn
    visits = hospital.held_visits().where(is_identified)
    utilization = visits.groupBy("mrn").agg(
        F.count("*").alias("visit_count"),
        count_if(col("department_id") == hospital.codes.inpatient).alias(
            "inpatient_count"
        ),
    )
    diagnoses = (
        hospital.live_entries("diagnosis")
        .where(has_content("diagnose_name"))
        .select("visit_id", lower(trim("diagnose_name")).alias("diagnosis"))
        .distinct()
        .join(visits, "visit_id")
        .groupBy("mrn", "diagnosis")
        .count()
        .groupBy("mrn")
        .agg(collect_sorted_list(struct("diagnosis", "count")).alias("diagnoses"))
    )
    joined = (
        patients.where(is_identified)
        .join(utilization, "mrn", "left")
        .join(diagnoses, "mrn", "left")
    )
    return joined.fillna(0, list(_UTILIZATION_WEIGHTS)).withColumn(
        "diagnoses", or_empty("diagnoses")
    )


def _cluster_patients(patients: DataFrame, segments: int, seed: int) -> DataFrame:
    features_df = materialize(_vectorize_features(patients), "points")
    # Cap k at the number of distinct feature vectors.
    num_clusters = features_df.select("features").distinct().limit(segments).count()
    if num_clusters < 2:
        return features_df.withColumn("cluster", lit(0))
    # Initial centroids are sampled by row position, so fix partitioning and order for reproducibility.
    num_partitions = min(math.ceil(patients.count() / _PATIENTS_PER_TASK), _MAX_TASKS)
    train_df = features_df.repartition(num_partitions, "mrn").sortWithinPartitions(
        "mrn"
    )
    return (
        KMeans(k=num_clusters, seed=seed, predictionCol="cluster")
        .fit(train_df)
        .transform(features_df)
    )


def _vectorize_features(patients: DataFrame) -> DataFrame:
    """Add a sparse vector of the utilization features followed by one dimension per diagnosis.

    Diagnosis values are square roots of relative frequencies, so a chronic illness does not dominate.
    """
    total = aggregate("diagnoses.count", lit(0.0), lambda acc, count: acc + count)
    patient_diagnoses = patients.select(
        "mrn", total.alias("total"), inline("diagnoses")
    )
    diagnosis_names = patient_diagnoses.select("diagnosis").distinct()
    vocabulary = materialize(
        number_rows(diagnosis_names, [], ["diagnosis"], "number"), "diagnoses"
    )
    index = (col("number") + (len(_UTILIZATION_WEIGHTS) - 1)).alias("index")
    vector_entry = struct(index, sqrt(col("count") / col("total")).alias("value"))
    indexed = salted_join(
        patient_diagnoses, vocabulary, ["diagnosis"], "inner", spread_by="mrn"
    )
    diagnosis_features = indexed.groupBy("mrn").agg(
        collect_sorted_list(vector_entry).alias("shares")
    )
    utilization = array(
        *(log1p(name) * weight for name, weight in _UTILIZATION_WEIGHTS.items())
    )
    features = _sparse_vector(
        len(_UTILIZATION_WEIGHTS) + vocabulary.count(),
        concat(lit(list(range(len(_UTILIZATION_WEIGHTS)))), or_empty("shares.index")),
        concat(utilization, or_empty("shares.value")),
    )
    return (
        patients.join(diagnosis_features, "mrn", "left")
        .withColumn("features", features)
        .drop("shares")
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON, since Spark has no built-in function for it."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), columns(vector=VectorUDT()))["vector"]


def _summarize_clusters(clustered: DataFrame) -> DataFrame:
    cluster_stats = clustered.groupBy("cluster").agg(
        F.count("*").alias("segment_size"),
        F.round(avg("visit_count"), 2).alias("mean_visits"),
        F.round(avg("inpatient_count"), 2).alias("mean_stays"),
    )
    clusters_by_size = (
        cluster_stats.orderBy(desc("segment_size"), "cluster")
        .select("cluster")
        .collect()
    )
    cluster_ids = [
        row.cluster for row in clusters_by_size if row.cluster != _NO_VISITS_CLUSTER
    ]
    ranking = lit(cluster_ids).cast("array<int>")
    cluster_diagnoses = clustered.select("cluster", inline("diagnoses"))
    diagnosis_counts = cluster_diagnoses.groupBy("cluster", "diagnosis").count()
    top_diagnoses = (
        top_n_per_group(
            diagnosis_counts,
            ["cluster"],
            [desc("count"), "diagnosis"],
            _TOP_DIAGNOSIS_COUNT,
        )
        .groupBy("cluster")
        .agg(collect_sorted_list("diagnosis", "rank").alias("leading_diagnoses"))
    )
    return cluster_stats.join(top_diagnoses, "cluster", "left").select(
        "cluster",
        array_position(ranking, col("cluster")).cast("int").alias("segment_id"),
        "segment_size",
        "mean_visits",
        "mean_stays",
        or_empty("leading_diagnoses").alias("leading_diagnoses"),
    )
