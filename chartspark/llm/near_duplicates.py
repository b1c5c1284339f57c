"""Near-duplicate clustering with Order MinHash candidates and edit distance verification.

The similarity of two texts is one minus their word-level edit distance divided by the length of
the longer text. Documents that share a sketch of their five-word k-mers are candidates, and a
cluster is a connected component of verified pairs. A candidate bucket can hold a third of the
corpus, so its pairs are never enumerated:

1. Exact duplicates are removed.
2. Every document is aligned with a centre of its buckets. This resolves a group of near-duplicates
   with one alignment per document.
3. Buckets that still span several clusters form candidate groups (the ``crowd`` column). One edit
   changes at most three word trigrams, so texts that share too few trigrams with the group's
   other clusters are pruned.
4. The remaining texts of a small group are compared in a bounded number of tiles.
5. Large groups go through an exact prefix filter on words, which generates every pair that could
   still match. While there are many such pairs, they are first verified within small random
   subgroups, and each merge eliminates pairs from the others. The last round covers all remaining
   pairs, so none is missed.

Texts that are mostly the same boilerplate and also share a rare word are compared pairwise. This
happens inside a tiled join, where a bitmap filter avoids nearly all alignments. Full pairwise
alignment is only needed for texts whose mutual similarities are all just below the threshold.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from chartspark.llm.alignment import is_within_edit_distance
from chartspark.llm.batches import decode, map_texts, text_function
from chartspark.llm.crowd_tiles import find_edges_by_tile, with_block_counts
from chartspark.llm.order_minhash import (
    PARITY_WORDS,
    OrderMinHash,
    label_occurrences,
    word_parities,
)
from chartspark.llm.tables import deduplicate_by_id, smallest_connected, store
from chartspark.llm.words import split_casefolded_words, rolling_hashes
from chartspark.operators.skew import HotKeys, join_aggregate, paired_join

_SIGNATURE_SCHEMA = "struct<fingerprint: binary, size: int, sketches: array<long>>"
# Pair budget per prefix entry in the first round, and its multiplier for each later round.
_GROWTH_FACTOR = 8
_TRIGRAM_LENGTH = 3
# Up to this many blocks, tiling makes fewer copies of a text than a short text has prefix words.
_TILED_BLOCKS = 16


def cluster_near_duplicates(
    documents: DataFrame, similarity: float = 0.8, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``kept`` per document.

    Word comparison ignores case and punctuation. Texts shorter than a k-mer must have the same
    words, and texts without words must be identical, with null treated as empty.
    Rows are deduplicated by id, keeping the greatest text. A row with a null id is never
    compared: it has a null ``class_id`` and is kept. Long texts are sketched and aligned without
    truncation. Other columns are ignored, and empty input returns no rows.
    """
    documents = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
    ids = documents.select(col("doc_id").cast("long"))
    joined = ids.join(_find_duplicates(documents, similarity, hasher), "doc_id", "left")
    class_id = coalesce("class_id", "doc_id").alias("class_id")
    return joined.select("doc_id", class_id, joined["class_id"].isNull().alias("kept"))


def drop_near_duplicates(
    documents: DataFrame, similarity: float = 0.8, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the rows kept by ``cluster_near_duplicates``, one per cluster, with all columns."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    duplicates = store(
        _find_duplicates(documents, similarity, hasher).select("doc_id"), "redundant"
    )
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _find_duplicates(
    documents: DataFrame, similarity: float, hasher: OrderMinHash
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for all documents except the first of each cluster."""
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    texts = documents.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    signature_udf = text_function(texts.sparkSession, hasher.sign, _SIGNATURE_SCHEMA)
    signature_structs = texts.select("doc_id", signature_udf("text").alias("signature"))
    signatures = store(signature_structs.select("doc_id", "signature.*"), "signed")
    exact_duplicates = store(_find_exact_duplicates(signatures), "copies")
    members = store(
        _bucket_members(signatures.join(exact_duplicates, "doc_id", "left_anti")),
        "members",
    )
    assignments = store(_assign_bucket_centres(members), "contacts")
    texts = store(
        texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "texts"
    )
    clusters = _cluster_candidates(assignments, texts, similarity)

    joined = exact_duplicates.join(
        clusters, exact_duplicates["original"] == clusters["node"], "left"
    )
    exact_clusters = joined.select(
        "doc_id", coalesce("component", "original").alias("class_id")
    )
    return exact_clusters.union(clusters.where(col("node") != col("component")))


def _cluster_candidates(
    assignments: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    links = store(_confirmed(_star_pairs(assignments, similarity), texts), "links")
    clusters = smallest_connected(links)
    texts = store(
        texts.join(_find_unresolved_documents(assignments, clusters), "doc_id"),
        "unsettled",
    )
    texts = with_block_counts(
        store(_filter_by_trigram_overlap(texts, similarity), "linkable")
    )
    is_small = col("blocks") <= _TILED_BLOCKS
    links = links.union(
        store(find_edges_by_tile(texts.where(is_small), similarity), "links")
    )
    large_groups = store(texts.where(~is_small), "large-crowds")
    return (
        smallest_connected(links)
        if large_groups.isEmpty()
        else _cluster_by_prefix_filter(large_groups, links, similarity)
    )


def _cluster_by_prefix_filter(
    texts: DataFrame, links: DataFrame, similarity: float
) -> DataFrame:
    """Return the connected components of ``links`` plus all new links found among ``texts``."""
    clusters = smallest_connected(links)
    prefixes = store(_build_prefix_index(texts, similarity), "prefixes")
    parity_udf = text_function(texts.sparkSession, word_parities, "array<long>")
    parities = texts.select("doc_id", parity_udf("text").alias("parity"))
    pair_budget = prefixes.count()
    while pair_budget := pair_budget * _GROWTH_FACTOR:
        entries, pair_count = _find_cross_component_entries(
            _with_component(prefixes, clusters), parities
        )
        num_groups = max(1, math.ceil(pair_count / pair_budget))
        group = pmod(xxhash64("doc_id", lit(pair_budget)), lit(num_groups))
        pairs = _prefix_pairs(entries.withColumn("group", group), similarity)
        new_links = store(_confirmed(pairs, texts), "links")
        if not new_links.isEmpty():
            links = links.union(new_links)
            clusters = smallest_connected(links)
        if num_groups == 1:
            break
    return clusters


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    originals = signatures.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), _count("copies")
    )
    duplicates = join_aggregate(
        signatures, originals.where(col("copies") > 1), ["fingerprint"], "inner"
    )
    return duplicates.where(col("doc_id") != col("original")).select(
        "doc_id", "original"
    )


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return one row per document and shared sketch, with the bucket size in ``crowd``."""
    entries = signatures.select("doc_id", "size", explode("sketches").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket").agg(_count("crowd")).where(col("crowd") > 1)
    )
    return entries.join(store(shared_buckets, "buckets"), "bucket")


def _assign_bucket_centres(members: DataFrame) -> DataFrame:
    """Return the count and min/max size of the ``buckets`` for each document and ``centre``.

    A bucket's centre is the member with the largest total bucket size across all sketches. The
    buckets of a near-duplicate group share few centres, so this yields a few rows per member
    instead of one per sketch.
    """
    total_bucket_size = F.sum("crowd").over(Window.partitionBy("doc_id"))
    centre = F.min(struct((-col("company")).alias("rank"), "doc_id", "size")).alias(
        "centre"
    )
    centres = (
        members.withColumn("company", total_bucket_size).groupBy("bucket").agg(centre)
    )
    return (
        join_aggregate(members, centres, ["bucket"], "inner")
        .groupBy("doc_id", "size", "centre")
        .agg(
            _count("buckets"),
            F.min("crowd").alias("least"),
            F.max("crowd").alias("greatest"),
        )
    )


def _star_pairs(assignments: DataFrame, similarity: float) -> DataFrame:
    """Pair each document with its most frequent centre and its centres in two-member buckets."""
    sizes = col("size"), col("centre.size")
    min_matches = _min_required_matches(greatest(*sizes), similarity)
    rank_window = Window.partitionBy("doc_id").orderBy(desc("buckets"), "centre")
    return (
        assignments.where(
            (col("doc_id") != col("centre.doc_id")) & (least(*sizes) >= min_matches)
        )
        .withColumn("rank", row_number().over(rank_window))
        .where("rank = 1 OR least = 2")
        .select("doc_id", "centre.doc_id", min_matches)
        .toDF("a", "b", "needed")
    )


def _with_component(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = rows.join(clusters, col("doc_id") == col("node"), "left")
    return joined.withColumn("component", coalesce("component", "doc_id")).drop("node")


def _find_unresolved_documents(
    assignments: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return documents assigned to centres whose buckets hold an unchecked, unconnected pair.

    Each row has its ``component`` and its ``crowd``, the candidate group of all components
    connected through such centres.
    """
    candidates = assignments.where("greatest > 2").selectExpr(
        "doc_id", "centre.doc_id AS centre"
    )
    labelled = store(_with_component(candidates, clusters), "crowded")
    component_bounds = labelled.groupBy("centre").agg(
        F.min("component"), F.max("component")
    )
    mixed_centres = component_bounds.toDF("centre", "a", "highest").where(
        "a != highest"
    )
    mixed_members = store(
        join_aggregate(labelled, mixed_centres, ["centre"], "inner"), "mixed"
    )
    candidate_groups = smallest_connected(
        mixed_members.selectExpr("a", "component AS b").distinct()
    )
    unresolved = mixed_members.select("doc_id", "component").distinct()
    return unresolved.join(candidate_groups.toDF("component", "crowd"), "component")


def _explode_ngrams(texts: DataFrame, length: int) -> DataFrame:
    """Return one row per word n-gram, with ``term`` keyed by n-gram, occurrence and ``crowd``."""

    def extract_ngrams(rows: pa.RecordBatch, batch_texts: list[str]) -> dict:
        words = split_casefolded_words(batch_texts)
        ngrams = [
            label_occurrences(rolling_hashes(words.of(row), length))
            for row in range(len(batch_texts))
        ]
        row_indices = np.repeat(
            np.arange(len(batch_texts)), [len(hashes) for hashes in ngrams]
        )
        terms = (
            np.concatenate(ngrams).view(np.int64)
            + rows["crowd"].to_numpy()[row_indices]
        )
        ids = {name: rows[name].take(row_indices) for name in ("doc_id", "component")}
        return ids | {"size": words.counts[row_indices], "term": terms}

    return map_texts(
        texts, extract_ngrams, "doc_id long, component long, size int, term long"
    )


def _filter_by_trigram_overlap(texts: DataFrame, similarity: float) -> DataFrame:
    """Keep texts that share enough word trigrams with other components to possibly match one.

    Matching a longer text allows more edits, but requires insertions, which change fewer trigrams.
    """
    trigrams = _explode_ngrams(texts, _TRIGRAM_LENGTH)
    is_shared = (F.min("component") != F.max("component")).alias("is_shared")
    shared_terms = store(
        trigrams.groupBy("term").agg(is_shared).where("is_shared")[["term"]], "triples"
    )
    counts = (
        trigrams.join(shared_terms, "term", "left_semi")
        .groupBy("doc_id", "size")
        .count()
    )
    size = col("size")
    min_overlap = (
        size - (_TRIGRAM_LENGTH - 1) - ceil(_TRIGRAM_LENGTH * (1 - similarity) * size)
    )
    return texts.join(counts.where(col("count") >= min_overlap), "doc_id", "left_semi")


def _build_prefix_index(texts: DataFrame, similarity: float) -> DataFrame:
    """Index each text's rarest words, one more than it can leave unmatched in a similar pair.

    Two similar texts must share a prefix word. Words unique to one text count towards its prefix
    length but are not indexed, so a text with enough unique words has no rows. ``rest`` is the
    maximum number of matching words if this word is the rarest match.
    """
    words = _explode_ngrams(texts, 1)
    shared_terms = store(
        words.groupBy("term").agg(_count("texts")).where(col("texts") > 1), "words"
    )
    by_frequency_desc = sort_array(collect_list(struct("texts", "term")), asc=False)
    ranked = (
        words.join(shared_terms, "term")
        .groupBy("doc_id", "size")
        .agg(by_frequency_desc.alias("all"))
    )
    min_matches = _min_required_matches(col("size"), similarity)
    prefix = posexplode(F.slice("all.term", min_matches, col("size"))).alias(
        "place", "term"
    )
    max_matches = (min_matches + col("place")).alias("rest")
    return ranked.select("doc_id", "size", prefix).select(
        "term", "doc_id", "size", max_matches
    )


def _find_cross_component_entries(
    prefixes: DataFrame, parities: DataFrame
) -> tuple[DataFrame, int]:
    """Return the prefix entries of words found in several components, and their pair count.

    ``leading`` is the component in which the word is most frequent.
    """
    component_counts = prefixes.groupBy("term", "component").agg(_count("texts"))
    term_stats = component_counts.groupBy("term").agg(
        max_by("component", struct("texts", "component")).alias("leading"),
        F.sum("texts").alias("partners"),
        _count("holders"),
    )
    cross_component = join_aggregate(
        prefixes, term_stats.where(col("holders") > 1), ["term"], "inner"
    )
    entries = store(cross_component.join(parities, "doc_id"), "contested")
    non_leading = entries.where(col("component") != col("leading"))
    return entries, non_leading.agg(F.sum("partners")).first()[0] or 0


def _prefix_pairs(entries: DataFrame, similarity: float) -> DataFrame:
    """Return cross-component pairs within a ``group`` that share a word and could be similar.

    The leading component appears only on the lookup side, so it is never joined with itself.
    """
    join_keys = ["term", "group"]
    doc_struct = struct("doc_id", "component", "size", "rest", "parity")
    non_leading = entries.where(col("component") != col("leading"))
    probe_side = non_leading.select(*join_keys, "leading", doc_struct.alias("a"))
    min_matches = _min_required_matches(greatest("a.size", "b.size"), similarity)
    b_component = col("b.component")
    is_canonical_pair = (b_component == col("leading")) | (
        b_component > col("a.component")
    )
    hamming_sql = " + ".join(
        f"bit_count(a.parity[{i}] ^ b.parity[{i}])" for i in range(PARITY_WORDS)
    )
    return (
        paired_join(
            probe_side, entries.select(*join_keys, doc_struct.alias("b")), join_keys
        )
        .where(is_canonical_pair & (least("a.rest", "b.rest") >= min_matches))
        .where(expr(hamming_sql) <= col("a.size") + col("b.size") - 2 * min_matches)
        .select("a.doc_id", "b.doc_id", min_matches)
        .toDF("a", "b", "needed")
    )


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep pairs (a, b) whose word edit distance is at most the longer length minus ``needed``."""

    def verify_pairs(rows: pa.RecordBatch, batch_texts: list[str]) -> dict:
        a = split_casefolded_words(batch_texts)
        b = split_casefolded_words(decode(rows["other"]))
        max_edits = (
            np.maximum(a.counts, b.counts) - rows["needed"].to_numpy()
        ).tolist()
        is_match = [
            is_within_edit_distance(a.of(row), b.of(row), edits)
            for row, edits in enumerate(max_edits)
        ]
        return {id_col: rows[id_col].filter(is_match) for id_col in "ab"}

    return map_texts(_with_texts(pairs, texts), verify_pairs, "a long, b long")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate the pairs and attach their two texts as ``text`` and ``other``.

    A centre is paired with every member of its group, so these hot keys are spread across tasks.
    """
    joined = pairs = store(pairs.distinct(), "pairs")
    pair_count = pairs.count()
    texts = texts.select("doc_id", "text")
    for id_col, other_id_col, text_col in ("a", "b", "text"), ("b", "a", "other"):
        hot_keys = HotKeys.of(pairs, [id_col], at_most=pair_count)
        joined = hot_keys.join(
            joined, texts.toDF(id_col, text_col), [id_col], "inner", other_id_col
        )
    return joined


def _min_required_matches(size: Column, similarity: float) -> Column:
    # The epsilon prevents a floating-point product such as 0.8 * 15 from rounding up past 12.
    return greatest(lit(1), ceil(size * similarity - 1e-9)).cast("int")


def _count(name: str) -> Column:
    return count("*").alias(name)
