"""Group the spelling variants in a corpus under their canonical forms.

Two words are neighbours if their Levenshtein distance is 1. Pairs are found with a similarity join
on asymmetric signatures (Qin, Wang, Lu, Xiao and Lin, 2011). One word emits two disjoint chunks of
q characters, and the other, which is at least as long, emits all its positional q-grams. One edit
changes at most one chunk and shifts the other by at most one position, so chunks are joined to
equal q-grams within that shift, and the candidate pairs are then verified.

A chunk such as a common suffix may be shared by a third of all words. These oversized buckets are
split recursively instead of being expanded into pairs. Two neighbours are still one edit apart
after their shared chunk is removed, so the bucket is split on the chunks of the remaining strings,
which halve in length each iteration. No pairs are missed, and no Python runs on executors.

All joins are sort-merge joins because both sides grow with the vocabulary. Spark would otherwise
estimate sizes from the compressed files, before words are exploded into signatures, and collect
millions of rows to the driver for a broadcast.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    length,
    levenshtein,
    lit,
    octet_length,
    overlay,
    regexp_extract_all,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    substring,
    translate,
    when,
    xxhash64,
    zip_with,
)

from chartspark.llm.tables import store
from chartspark.operators.skew import join_aggregate

# ASCII letters and the upper range of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]+"

# The built-in Levenshtein distance is quadratic in word length.
_MAX_SHORT_WORD_LENGTH = 200


def explode_words(documents: DataFrame, letters: str = LETTERS) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each match of ``letters``, lowercasing only A-Z.

    Null and empty texts produce no rows, and long texts are processed in full. Null ids and
    duplicate rows get no special handling, and other columns are ignored.
    """
    matches = regexp_extract_all("text", lit(letters), 0)
    words = documents.select("doc_id", explode(matches).alias("word"))
    lowercased = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    has_uppercase = col("word").rlike("[A-Z]")
    return words.withColumn(
        "word", when(has_uppercase, lowercased).otherwise(col("word"))
    )


def count_words(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``."""
    long_words = words.where(length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(count("*").alias("n"))
        .where(col("n") >= min_count)
    )


def group_variants(
    vocabulary: DataFrame, ratio: int = 5, max_bucket_size: int = 16
) -> DataFrame:
    """Add ``form``, ``root`` and neighbour counts to a vocabulary of distinct words and ``n``.

    ``n_near`` is the number of neighbours. The most frequent one, with ties broken by code point
    order, becomes the ``form`` if its count ``form_n`` is at least ``ratio`` times the word's
    ``n``; otherwise both are null. ``root`` is the last word in the chain of forms, or the word
    itself if it has no form. Empty input produces empty output. See ``near_words`` for
    ``max_bucket_size``.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    valid_words = vocabulary.where(isnotnull("word") & (col("n") > 0))
    words = store(valid_words.select("word", "n"), "vocabulary")
    pairs = store(near_words(words, max_bucket_size), "near-words")
    symmetric_pairs = pairs.union(pairs.select("other", "other_n", "word", "n"))
    most_frequent = F.min(struct(-col("other_n"), "other", "other_n")).alias("best")
    neighbours = symmetric_pairs.groupBy("word").agg(
        count("*").alias("n_near"), most_frequent
    )
    form = when(col("best.other_n") >= ratio * col("n"), col("best"))
    with_neighbours = words.join(neighbours.hint("merge"), "word", "left")
    forms = with_neighbours.withColumn("best", form).fillna(0, "n_near")
    forms = store(
        forms.selectExpr("*", "best.other AS form", "best.other_n AS form_n"), "forms"
    )
    root = coalesce("root", "word").alias("root")
    with_roots = forms.join(_resolve_roots(forms).hint("merge"), "word", "left")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def near_words(words: DataFrame, max_bucket_size: int = 16) -> DataFrame:
    """Return each distinct pair of words at edit distance 1, with their counts.

    ``word`` is the shorter of the two, or the one that sorts first if it is as long as ``other``.
    Buckets with more than ``max_bucket_size`` chunks are split recursively; this threshold does
    not affect the result. In the intermediate entries, ``size`` is the length of the chunked
    word's remainder (``rest``), and ``extra`` is how much longer the entry's own remainder is.
    """
    roles_expr = (
        "inline(array((true, 0), (false, 0), (false, 1))) AS (is_chunked, extra)"
    )
    entries = words.selectExpr("word", "n", "word AS rest", "0L AS bucket", roles_expr)
    entries = entries.withColumn("size", length("word") - col("extra"))
    pair_dfs = []
    needs_split = (col("chunks") > max_bucket_size) & (col("size") > 1)
    while not pair_dfs or not entries.isEmpty():
        bucketed = store(
            _find_candidate_buckets(_build_signatures(entries)), "signatures"
        )
        pair_dfs.append(store(_verified(bucketed.where(~needs_split)), "verified"))
        entries = bucketed.where(needs_split).drop("chunks")
    return reduce(DataFrame.union, pair_dfs).distinct()


def _build_signatures(entries: DataFrame) -> DataFrame:
    """Explode each entry into its chunks, or into its q-grams within a chunk's allowed shift."""
    q = shiftright("size", 1)
    start = col("start")
    remainder = col("rest")
    gram_starts = sequence(lit(0), col("size") + col("extra") - q)
    starts = when(col("is_chunked"), array(lit(0), q)).otherwise(gram_starts)
    exploded = entries.withColumn("start", explode(starts))
    shift = start - col("chunk") * q
    signature_columns = {
        "bucket": xxhash64(
            "bucket", "size", "chunk", substring(remainder, start + 1, q)
        ),
        "rest": overlay(remainder, lit(""), start + 1, q),
        "size": col("size") - q,
    }
    return (
        exploded.withColumn("chunk", explode(lit([0, 1])))
        .where(shift.between(0, col("extra")))
        .withColumns(signature_columns)
        .drop("start", "chunk")
    )


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Keep buckets where a chunk has more than a self-match, and add their ``chunks`` count."""
    bucket_sizes = signatures.groupBy("bucket").agg(
        count_if("is_chunked").alias("chunks"), count("*").alias("members")
    )
    candidate_buckets = bucket_sizes.where("chunks > 0 AND members > 2").drop("members")
    return join_aggregate(
        signatures.hint("merge"), candidate_buckets, ["bucket"], "inner"
    )


def _verified(signatures: DataFrame) -> DataFrame:
    chunks = signatures.where("is_chunked").select("bucket", "word", "n").hint("merge")
    grams = signatures.where("NOT is_chunked").select("bucket", "extra", "word", "n")
    candidates = chunks.join(
        grams.toDF("bucket", "extra", "other", "other_n"), "bucket"
    )
    word = col("word")
    other = col("other")
    length_diff = col("extra")
    matches = candidates.where(
        ((length_diff > 0) | (word < other))
        & _is_one_edit_apart(word, other, length_diff)
    )
    return matches.select("word", "n", "other", "other_n")


def _is_one_edit_apart(word: Column, other: Column, length_diff: Column) -> Column:
    """Check for edit distance 1. For long words, compare the suffixes after the first mismatch."""
    char_matches = zip_with(
        split(word, ""), split(other, ""), lambda x, y: x.eqNullSafe(y)
    )
    first_mismatch = array_position(char_matches, False).cast("int")
    suffixes_match = substr(word, first_mismatch + 1 - length_diff) == substr(
        other, first_mismatch + 1
    )
    is_short = octet_length(word) <= _MAX_SHORT_WORD_LENGTH
    return when(is_short, levenshtein(word, other, 1) == 1).otherwise(suffixes_match)


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping, doubling the hops per pass."""
    roots = forms.select("word", "form").dropna().toDF("word", "root")
    while True:
        next_hops = roots.toDF("root", "further").hint("merge")
        joined = store(roots.join(next_hops, "root", "left"), "roots")
        roots = joined.select("word", coalesce("further", "root").alias("root"))
        if joined.dropna().isEmpty():
            return roots
