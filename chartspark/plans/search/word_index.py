"""A persisted inverted index of the extract, updated incrementally from its change feed.

Updates never modify existing postings in place. Each appends a generation with the changed
documents, which supersedes older generations for those visits. Generations are compacted once
newer ones outgrow them, so their number is roughly logarithmic in the size of the index.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
)

from chartspark.functions.lists import count_items
from chartspark.functions.text import words
from chartspark.operators.id_sets import IdSet
from chartspark.operators.postings import (
    document_text,
    group_postings_by_visit,
    build_postings,
    build_visit_texts,
)
from chartspark.operators.relevance import WordCounts, rank_visits_by_keywords
from chartspark.sources.files import TEXT_CODEC
from chartspark.sources.ledger import Ledger, parts_to_keep
from chartspark.sources.scratch import materialize

_TABLE_SCHEMAS = {
    "postings": "token string, visit_id long, frequency long, generation long",
    # A null token_count is a tombstone that marks the document as deleted.
    "documents": "visit_id long, mrn long, token_count long, generation long",
}


@dataclass(frozen=True)
class WordIndex:
    """A snapshot of the index at the time it was opened, unaffected by later updates."""

    ledger: Ledger
    generations: list[dict]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "WordIndex":
        ledger = Ledger(spark, f"{folder}/word_index")
        if not (state := ledger.state()):
            raise FileNotFoundError(f"there is no word index in {folder}")
        return cls(ledger, state["generations"])

    @classmethod
    def build(cls, documents: DataFrame, folder: str) -> "WordIndex":
        """Index a full extract, replacing any existing index."""
        empty_index = cls(Ledger(documents.sparkSession, f"{folder}/word_index"), [])
        return empty_index.apply(documents.withColumn("change_type", lit("inserted")))

    def apply(self, changes: DataFrame) -> "WordIndex":
        """Apply a change feed idempotently, then commit and return the updated index."""
        next_number = self.generations[-1]["number"] + 1 if self.generations else 0
        new_postings, changed_docs = (
            df.withColumn("generation", lit(next_number)) for df in _index(changes)
        )
        added_totals = _compute_totals(changed_docs)
        sizes = [
            *(generation["size"] for generation in self.generations),
            added_totals["size"],
        ]
        retained = self.generations[: parts_to_keep(sizes)]
        to_compact = self.generations[len(retained) :]
        postings = new_postings.union(self._read("postings", to_compact))
        documents = changed_docs.union(self._read("documents", to_compact))
        if to_compact:
            postings = _current(postings, documents).sortWithinPartitions(
                "token", "visit_id"
            )
            documents = _current(documents, documents)
        if not retained:
            # Tombstones are only needed while an older generation may contain the document.
            documents = documents.dropna(subset="token_count")

        part_name, part_path = self.ledger.new_part()
        postings.write.parquet(f"{part_path}/postings", compression=TEXT_CODEC)
        documents.orderBy("visit_id").write.parquet(
            f"{part_path}/documents", compression=TEXT_CODEC
        )
        new_generation = {
            "name": part_name,
            "number": next_number,
            "size": sum(sizes[len(retained) :]),
        }
        generations = [
            *retained,
            new_generation | self._totals_after(changed_docs, added_totals),
        ]

        def update_state(state: dict) -> dict:
            if self.generations and state["generations"] != self.generations:
                raise RuntimeError("the index was updated meanwhile; open it again")
            return {"generations": generations}

        self.ledger.commit(update_state)
        return WordIndex(self.ledger, generations)

    def postings(self) -> DataFrame:
        """Return the live postings: the ``frequency`` of each ``token`` per ``visit_id``."""
        return self._live("postings")

    def documents(self) -> DataFrame:
        """Return the visit_id, mrn and ``token_count`` of every document, including empty ones."""
        return self._live("documents").dropna(subset="token_count")

    def search(self, tokens: Sequence[str], top: int) -> DataFrame:
        """Return the top documents by BM25, using only the postings of the given tokens."""
        query_postings = self.postings().where(col("token").isin(*tokens))
        term_counts = materialize(
            query_postings.withColumnRenamed("token", "word"), "postings"
        )
        documents = self.documents().where(
            IdSet.of(term_counts.select("visit_id")).near("visit_id")
        )
        total_tokens, doc_count = (
            self.generations[-1][stat] for stat in ("tokens", "documents")
        )
        lengths = documents.drop("mrn")
        mean_length = total_tokens / doc_count if total_tokens else 1.0
        return rank_visits_by_keywords(
            WordCounts(term_counts, lengths, doc_count, mean_length), documents, top
        )

    def _totals_after(
        self, changed_docs: DataFrame, added_totals: dict[str, int]
    ) -> dict[str, int]:
        """Compute the updated index-wide document and token counts, which scoring depends on."""
        stat_names = "documents", "tokens"
        if not self.generations:
            return {name: added_totals[name] for name in stat_names}
        replaced_docs = IdSet.of(changed_docs.select("visit_id")).keep(
            self.documents(), "visit_id"
        )
        previous_totals = self.generations[-1]
        removed_totals = _compute_totals(replaced_docs)
        return {
            name: previous_totals[name] + added_totals[name] - removed_totals[name]
            for name in stat_names
        }

    def _live(self, table: str) -> DataFrame:
        df = self._read(table, self.generations)
        newer_generations = self.generations[1:]
        live_df = (
            _current(df, self._read("documents", newer_generations))
            if newer_generations
            else df
        )
        return live_df.drop("generation")

    def _parts(self) -> list[str]:
        return [self.ledger.part(generation["name"]) for generation in self.generations]

    def _read(self, table: str, generations: Sequence[dict]) -> DataFrame:
        paths = (
            f"{self.ledger.part(generation['name'])}/{table}"
            for generation in generations
        )
        return self.ledger.spark.read.schema(_TABLE_SCHEMAS[table]).parquet(*paths)


def compare_indexes(old: WordIndex, new: WordIndex) -> DataFrame:
    """For each token in either index, return its new counts and the documents it gained and lost.

    top_visit_id is the visit with the highest term frequency, with ties going to the smallest ID.
    It is null if no visit in the new index contains the token.
    """
    before = col("before")
    after = col("after")
    frequency = col("frequency")
    # List each visit's current tokens, then its added and removed tokens with a null frequency.
    token_rows = (
        _compare_tokens_by_visit(old, new)
        .withColumn("present", concat(after, array_except(after, before)))
        .withColumn("token", concat("present", array_except(before, after)))
        .withColumn("first_lost", size("present"))
        .select("visit_id", "first_lost", posexplode(arrays_zip("token", "frequency")))
        .select("visit_id", "col.*", (col("pos") >= col("first_lost")).alias("is_lost"))
    )
    # Pre-aggregate by frequency so that min over a struct, which needs a sort, sees few rows.
    frequency_groups = token_rows.groupBy("token", "frequency", "is_lost").agg(
        count("*").alias("visits"), F.min("visit_id").alias("visit_id")
    )
    visit_count = col("visits")
    is_posting = frequency.isNotNull()
    is_lost = col("is_lost")

    def sum_if(condition: Column, value: Column = visit_count) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return frequency_groups.groupBy("token").agg(
        sum_if(is_posting).alias("document_count"),
        sum_if(is_posting, visit_count * frequency).alias("occurrence_count"),
        F.min(when(is_posting, struct(-frequency, "visit_id")))["visit_id"].alias(
            "top_visit_id"
        ),
        sum_if(~is_posting & ~is_lost).alias("documents_gained"),
        sum_if(is_lost).alias("documents_lost"),
    )


def _compare_tokens_by_visit(old: WordIndex, new: WordIndex) -> DataFrame:
    """Return each visit's ``before`` and ``after`` tokens, with the ``frequency`` of the latter.

    A generation shared by both indexes is read and shuffled once, at about one row per visit.
    """
    indexes = {"before": old, "after": new}

    def read_visit_tokens(part_path: str) -> DataFrame:
        postings = new.ledger.spark.read.schema(_TABLE_SCHEMAS["postings"]).parquet(
            f"{part_path}/postings"
        )
        membership_flags = {
            side: lit(part_path in index._parts()) for side, index in indexes.items()
        }
        return group_postings_by_visit(postings).withColumns(membership_flags)

    part_paths = dict.fromkeys(old._parts() + new._parts())
    visit_tokens = reduce(
        DataFrame.union, map(read_visit_tokens, part_paths)
    ).repartition("visit_id")
    is_current = isnull("newest") | (col("generation") >= col("newest"))
    for side, index in indexes.items():
        if newer_generations := index.generations[1:]:
            updates = index._read("documents", newer_generations).groupBy("visit_id")
            visit_tokens = visit_tokens.join(
                updates.agg(F.max("generation").alias("newest")), "visit_id", "left"
            )
            visit_tokens = visit_tokens.withColumn(side, col(side) & is_current).drop(
                "newest"
            )

    def split_and_flatten(array_col: str) -> Column:
        return flatten(transform(array_col, lambda joined: split(joined, " ")))

    collected = visit_tokens.groupBy("visit_id").agg(
        collect_list(when(col("before"), col("tokens"))).alias("earlier"),
        collect_list(when(col("after"), struct("tokens", "frequencies"))).alias(
            "later"
        ),
    )
    return collected.select(
        "visit_id",
        split_and_flatten("earlier").alias("before"),
        split_and_flatten("later.tokens").alias("after"),
        split_and_flatten("later.frequencies").cast("array<long>").alias("frequency"),
    )


def _index(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the postings and document rows for a change feed, counting tokens map-side."""
    is_present = col("change_type") != "deleted"
    texts = build_visit_texts(changes.where(is_present))
    term_counts = build_postings(texts, words("text"))
    postings = term_counts.select(col("word").alias("token"), "visit_id", "frequency")
    return postings, materialize(
        _compute_document_lengths(changes, is_present), "lengths"
    )


def _compute_document_lengths(changes: DataFrame, is_present: Column) -> DataFrame:
    """Compute ``token_count`` as the total over a visit's documents, or 0 for a null visit_id."""
    doc_length = when(isnull("visit_id"), 0).otherwise(
        count_items(words(document_text()))
    )
    lengths = changes.select(
        "visit_id", "mrn", when(is_present, doc_length).alias("own")
    )
    visit_length = when(
        isnotnull("own"), F.sum("own").over(Window.partitionBy("visit_id"))
    )
    return lengths.select("visit_id", "mrn", visit_length.alias("token_count"))


def _compute_totals(documents: DataFrame) -> dict[str, int]:
    """Count all rows including tombstones (``size``), live ``documents`` and their ``tokens``."""
    totals = documents.agg(
        count("*").alias("size"),
        count("token_count").alias("documents"),
        coalesce(F.sum("token_count"), lit(0)).alias("tokens"),
    )
    return totals.first().asDict()


def _current(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Drop rows whose visit is superseded by a later generation in ``documents``."""
    doc_versions = documents.select("visit_id", "generation").toDF("newer_id", "newer")
    is_superseded = (col("visit_id") == col("newer_id")) & (
        col("generation") < col("newer")
    )
    return df.join(doc_versions, is_superseded, "left_anti")
