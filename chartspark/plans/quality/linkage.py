"""Record linkage for people whose history is split across duplicate registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lower,
    regexp_replace,
    struct,
    trim,
    when,
)

from chartspark.functions.clinical import is_kind
from chartspark.operators.components import connected_components
from chartspark.operators.similar_names import link_similar_names
from chartspark.operators.skew import salted_join
from chartspark.sources.hospital import Hospital, Source

# Shorter names produce too many false matches at an edit distance of two.
_MIN_NAME_LENGTH = 5


def link_person_records(spark: SparkSession, source: Source) -> DataFrame:
    """Map every patient and guest record to its probable master record.

    Records match if they share a known birth date and their names are within edit distance two.
    Matches are transitive. The master is the cluster's lowest-ID patient, or else lowest-ID guest.
    """
    hospital = Hospital.at(spark, source)
    birth_date = col("date_of_birth")
    is_matchable = (birth_date != hospital.codes.unknown_birth_date) & (
        length("name") >= _MIN_NAME_LENGTH
    )
    # Records with the same birth date and normalized name collapse into a single graph node.
    match_key, record_key = concat_ws(" ", birth_date, "name"), concat_ws(
        "#", "person_id", "kind"
    )
    records = (
        hospital["persons"]
        .withColumn("name", trim(regexp_replace(lower("full_name"), " +", " ")))
        .withColumn("node", when(is_matchable, match_key).otherwise(record_key))
    )
    names = (
        records.where(is_matchable)
        .select("node", birth_date.alias("block"), "name")
        .distinct()
    )
    components = connected_components(link_similar_names(names))
    members = records.join(components, "node", "left").select(
        "kind", "person_id", coalesce("component", "node").alias("component")
    )
    master_sort_key = struct(
        (~is_kind("patient")).alias("is_guest"), "person_id", "kind"
    )
    clusters = members.groupBy("component").agg(
        F.min(master_sort_key).alias("master"), count("*").alias("group_size")
    )
    return salted_join(
        members, clusters, ["component"], "inner", spread_by="person_id"
    ).select(
        "kind",
        "person_id",
        col("master.kind").alias("master_kind"),
        col("master.person_id").alias("master_id"),
        "group_size",
    )
