"""Match many substring patterns against many texts using an n-gram index, without a cross join.

Any text that matches a pattern contains every n-gram of the pattern's literal characters. Each
pattern is therefore represented by its rarest n-gram, an equi-join on that n-gram finds the
candidates, and only those are fully verified. A pattern with no literal characters only requires
a minimum length, which is encoded as a synthetic n-gram. There are no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    least,
    lit,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from chartspark.functions.text import contains_pattern, min_match_length
from chartspark.operators.skew import join_aggregate, paired_join
from chartspark.sources.scratch import materialize

# Longer n-grams are more selective; 0 marks a pattern with no literal characters.
_GRAM_LENGTHS = (8, 5, 3, 2, 1, 0)
_MIN_FRAGMENT_LENGTH = 3


def find_containing(
    texts: DataFrame, patterns: DataFrame, *, wildcards: bool, key: str | None = None
) -> DataFrame:
    """Return the distinct (``text``, ``pattern``) pairs in which the text contains the pattern.

    Both columns must be lower-cased. With ``wildcards``, ``%`` matches any sequence of characters
    and ``_`` matches one. The result is materialized, so later joins have reliable size statistics.
    If the texts have a unique ``key``, that column is returned instead of the text.
    """
    hashed_texts = texts.dropna(subset="text").withColumn("text_hash", xxhash64("text"))
    distinct_texts = hashed_texts.select("text", "text_hash").distinct()
    texts, key = (hashed_texts, key) if key else (distinct_texts, "text")
    pattern_grams = build_pattern_grams(patterns, wildcards=wildcards)
    gram_lengths = dict(pattern_grams.groupBy("length").max("shortest").collect())
    if not gram_lengths:
        return texts.select(key, col("text").alias("pattern")).limit(0)
    postings = _build_postings(distinct_texts, gram_lengths).join(
        pattern_grams, "gram", "left_semi"
    )
    postings = materialize(postings, "postings")
    rarest_grams = select_rarest_grams(pattern_grams, postings.groupBy("gram").count())
    return verify_candidates(
        find_candidate_pairs(postings, rarest_grams), texts, key, wildcards=wildcards
    )


def build_gram_postings(texts: DataFrame, *extra_columns: str) -> DataFrame:
    """Build an inverted index from ``gram`` to ``text_hash`` that supports any pattern."""
    return _build_postings(texts, dict.fromkeys(_GRAM_LENGTHS), *extra_columns)


def build_pattern_grams(patterns: DataFrame, *, wildcards: bool) -> DataFrame:
    """Materialize a row for each distinct ``pattern`` and each ``gram`` its matches must contain."""
    return materialize(
        _extract_pattern_grams(patterns.select("pattern").distinct(), wildcards),
        "grams",
    )


def select_rarest_grams(pattern_grams: DataFrame, gram_counts: DataFrame) -> DataFrame:
    """Materialize each pattern's n-gram with the lowest document frequency (``count``)."""
    rarest = F.min(struct("count", "gram")).alias("rarest")
    grams_with_counts = join_aggregate(pattern_grams, gram_counts, ["gram"]).fillna(
        0, "count"
    )
    rarest_grams = grams_with_counts.groupBy("pattern").agg(rarest)
    return materialize(rarest_grams.select("pattern", "rarest.*"), "rarest")


def find_candidate_pairs(postings: DataFrame, rarest_grams: DataFrame) -> DataFrame:
    """Pair each ``pattern`` with the ``text_hash`` of every text containing its rarest n-gram."""
    candidates = paired_join(
        postings,
        rarest_grams,
        ["gram"],
        rarest_grams.withColumnRenamed("count", "pairs"),
    )
    return candidates.select("text_hash", "pattern")


def verify_candidates(
    candidates: DataFrame, texts: DataFrame, key: str, *, wildcards: bool
) -> DataFrame:
    """Materialize the text's ``key`` and the ``pattern`` for each candidate that matches."""
    text, pattern = col("text"), col("pattern")
    is_match = contains_pattern(text, pattern) if wildcards else text.contains(pattern)
    matches = candidates.join(texts, "text_hash").where(is_match)
    return materialize(matches.select(key, "pattern"), "matches")


def _build_postings(
    texts: DataFrame, gram_lengths: dict[int, int | None], *extra_columns: str
) -> DataFrame:
    """Build postings from hashes only, so a long text is not copied for every n-gram.

    ``gram_lengths[0]`` caps the lengths for which synthetic length n-grams are generated.
    """
    text = col("text")
    min_lengths = sequence(lit(0), least(F.length(text), lit(gram_lengths.get(0))))
    gram_arrays = [
        _char_ngrams(text, lit(n)) if n else transform(min_lengths, _length_gram)
        for n in gram_lengths
    ]
    grams = explode(array_distinct(concat(*gram_arrays))).alias("gram")
    return texts.select("text_hash", grams, *extra_columns).withColumn(
        "gram", xxhash64("gram")
    )


def _extract_pattern_grams(patterns: DataFrame, wildcards: bool) -> DataFrame:
    fragments = split("pattern", "[%_]") if wildcards else array("pattern")
    max_fragment_length = array_max(transform(fragments, F.length))
    fragment_length = F.length("piece")
    gram_length = coalesce(*(when(fragment_length >= n, n) for n in _GRAM_LENGTHS))
    literal_grams = _char_ngrams(col("piece"), col("length"))
    grams = when(fragment_length > 0, literal_grams).otherwise(
        array(_length_gram(col("shortest")))
    )
    return (
        patterns.select(
            "pattern",
            max_fragment_length.alias("longest"),
            explode(fragments).alias("piece"),
        )
        .where(fragment_length >= least("longest", lit(_MIN_FRAGMENT_LENGTH)))
        .withColumns(
            {"length": gram_length, "shortest": min_match_length(col("pattern"))}
        )
        .withColumn("gram", explode(grams))
        .select("pattern", "length", "shortest", xxhash64("gram").alias("gram"))
    )


def _length_gram(length: Column) -> Column:
    return concat(lit("at least "), length.cast("string"), lit(" characters"))


def _char_ngrams(text: Column, length: Column) -> Column:
    """Extract all overlapping n-grams of ``length`` characters in one pass over the text."""
    ngram_regex = format_string(r"(?s)(?=(.{%d})).", length)
    return regexp_extract_all(text, ngram_regex, 1)
