"""Substring search on person names, using a stored layout's n-gram index to avoid a full scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, xxhash64

from chartspark.operators.selection import select_person_names
from chartspark.operators.text_match import (
    build_gram_postings,
    find_candidate_pairs,
    find_containing,
    build_pattern_grams,
    select_rarest_grams,
    verify_candidates,
)
from chartspark.sources.layouts import Layout, Lookup, origin
from chartspark.sources.scratch import materialize


def _names(persons: DataFrame, _: object = None) -> DataFrame:
    names_df = select_person_names(persons, *origin(persons))
    normalized_df = names_df.withColumn("text", lower("full_name")).drop("full_name")
    return normalized_df.dropna().withColumn("text_hash", xxhash64("text"))


def _build_name_postings(persons: DataFrame, _: object = None) -> DataFrame:
    return build_gram_postings(
        _names(persons).drop("person_key").distinct(), *origin(persons)
    )


def _count_name_grams(persons: DataFrame, _: object = None) -> DataFrame:
    return _build_name_postings(persons).groupBy("gram", *origin(persons)).count()


NAMES = Lookup("names", "persons", "text_hash", _names)
GRAMS = Lookup("name_grams", "persons", "gram", _build_name_postings, is_costly=True)
GRAM_COUNTS = Lookup(
    "name_gram_counts", "persons", "gram", _count_name_grams, is_costly=True
)
NAME_LOOKUPS = NAMES, GRAMS, GRAM_COUNTS


def find_persons_by_name(layout: Layout, searches: DataFrame) -> DataFrame:
    """Match each lowercase ``pattern`` to the ``person_key`` of everyone whose name contains it.

    If ``NAME_LOOKUPS`` are stored, the counts identify each pattern's rarest n-gram, and only names
    containing it are read. Otherwise, all names are split into n-grams on every call.
    """
    if not layout.stores(GRAMS):
        names_df = _names(layout.hospital["persons"])
        return find_containing(names_df, searches, wildcards=True, key="person_key")

    pattern_grams_df = build_pattern_grams(searches, wildcards=True)
    counts_df = (
        layout.rows_of(GRAM_COUNTS, pattern_grams_df)
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )
    rarest_grams_df = select_rarest_grams(pattern_grams_df, counts_df)
    # Deduplicate, because a name that reappears in a later file has duplicate postings.
    pairs_df = find_candidate_pairs(
        layout.rows_of(GRAMS, rarest_grams_df), rarest_grams_df
    ).distinct()
    candidates_df = materialize(pairs_df, "candidates")
    names_df = layout.rows_of(NAMES, candidates_df)
    return verify_candidates(candidates_df, names_df, "person_key", wildcards=True)
