"""Detect deleted, updated and inserted documents by diffing two extract snapshots.

Cancellations, soft deletes and edits have no modification timestamp, so a cursor or cutoff cannot
detect them. A full snapshot comparison is required.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from chartspark.functions.lists import or_empty
from chartspark.operators.documents import has_duplicate_visits
from chartspark.plans.extract.documents import read_extract
from chartspark.sources.files import TEXT_CODEC
from chartspark.sources.outputs import Output
from chartspark.sources.scratch import materialize

_SECTION_CHANGE_SIGNS = {"removed_sections": -1, "added_sections": 1}


def compare_extracts(
    spark: SparkSession, old: str, new: str, output: str | None = None
) -> DataFrame:
    """Diff two extract output folders (Parquet or JSON Lines) and write the ``changes`` table."""
    changes = diff_documents(read_extract(spark, old), read_extract(spark, new))
    return Output.under(spark, output, "changes").publish(changes, codec=TEXT_CODEC)


def diff_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per changed visit, with a change_type of deleted, inserted or updated.

    Each row has the new document (null if deleted) and the removed and added sections, counting
    duplicates. Documents are compared by hash, so only changed ones need to be shuffled, once.
    """
    old_hash = col("before")
    new_hash = col("after")
    insert_or_delete = when(old_hash.isNull(), "inserted").when(
        new_hash.isNull(), "deleted"
    )
    change_type = insert_or_delete.otherwise("updated")
    hashes = _hash_documents(old, "before").join(
        _hash_documents(new, "after"), "visit_id", "full"
    )
    changed = hashes.where(~old_hash.eqNullSafe(new_hash)).select(
        "visit_id", change_type
    )
    changed = materialize(changed.toDF("visit_id", "change_type"), "changed")
    old_sections = _with_all_sections(old, changed, "was").select("visit_id", "was")
    new_documents = _with_all_sections(new, changed, "now")
    return _diff_sections(
        changed.join(new_documents, "visit_id", "left").join(
            old_sections, "visit_id", "left"
        )
    )


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes to the old extract to reconstruct the new one."""
    upserts = changes.where(col("change_type") != "deleted").select(*old.columns)
    return old.join(changes, "visit_id", "left_anti").union(upserts)


def _hash_documents(documents: DataFrame, output_col: str) -> DataFrame:
    return documents.select(
        "visit_id", unhex(sha2(to_json(struct("*")), 256)).alias(output_col)
    )


def _with_all_sections(
    documents: DataFrame, changed: DataFrame, output_col: str
) -> DataFrame:
    """Return the changed visits' documents, with all of each visit's sections in ``output_col``."""
    sections = col("sections")
    if has_duplicate_visits(documents):
        sections = flatten(collect_list(sections).over(Window.partitionBy("visit_id")))
    changed_documents = documents.join(changed, "visit_id", "left_semi").repartition(
        "visit_id"
    )
    return changed_documents.withColumn(output_col, sections)


def _diff_sections(visits: DataFrame) -> DataFrame:
    """Replace the ``was`` and ``now`` arrays in each row with the removed and added sections.

    The arrays are merged, sorted and run-length encoded. The run of a section's old copies then
    directly precedes the run of its new copies, so their lengths can be compared.
    """

    def tag_sections(name: str, sign: int) -> Column:
        sections = array_compact(or_empty(name))
        tag = lit(sign).alias("sign")
        return transform(
            sections, lambda section: struct(section.alias("section"), tag)
        )

    def mark_run_end(item: Column, index: Column) -> Column:
        return when(~item.eqNullSafe(get("merged", index + 1)), index)

    def encode_run(end: Column, run_index: Column) -> Column:
        previous_end = coalesce(get("ends", run_index - 1), lit(-1))
        return get("merged", end).withField("copies", end - previous_end)

    def collect_changed_sections(sign: int) -> Column:
        def get_unmatched_copies(run: Column, run_index: Column) -> Column:
            adjacent = get("runs", run_index - sign)
            matched = when(
                adjacent["section"] == run["section"], adjacent["copies"]
            ).otherwise(0)
            copies = when(run["sign"] == sign, run["copies"] - matched).otherwise(0)
            return array_repeat(run["section"], copies)

        return or_empty(flatten(transform("runs", get_unmatched_copies)))

    tagged_arrays = map(tag_sections, ("was", "now"), _SECTION_CHANGE_SIGNS.values())
    return (
        visits.withColumn("merged", sort_array(concat(*tagged_arrays)))
        .withColumn("ends", array_compact(transform("merged", mark_run_end)))
        .withColumn("runs", transform("ends", encode_run))
        .withColumns(
            {
                name: collect_changed_sections(sign)
                for name, sign in _SECTION_CHANGE_SIGNS.items()
            }
        )
        .drop("was", "now", "merged", "ends", "runs")
    )
