"""Jobs that run each operator on a folder of Parquet tables and return easily compared results.

The folder contains ``documents``, plus ``embeddings`` or ``benchmark`` for two of the jobs. When an
operator returns texts or token ids, the job reports their digest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from chartspark.llm.byte_pairs import BytePairEncoding, decode_ids, encode_texts
from chartspark.llm.decontamination import find_leaks
from chartspark.llm.embedding_duplicates import link_embeddings
from chartspark.llm.language import predict_languages, train_language_model
from chartspark.llm.licenses import find_licenses, train_license_model
from chartspark.llm.near_duplicates import cluster_near_duplicates
from chartspark.llm.packing import split_into_pieces, pack_pieces
from chartspark.llm.randomness import bootstrap_samples, train_randomness_model
from chartspark.llm.repeats import remove_repeats
from chartspark.llm.secret_scan import RULE_KINDS, SecretScanner, find_secrets
from chartspark.llm.sharding import assign_shards, write_shards
from chartspark.llm.spelling import count_words, group_variants, explode_words
from chartspark.llm.tables import read_table
from chartspark.llm.token_alignment import align_tokens, score_alignments
from chartspark.llm.token_counts import length_histogram, length_quantiles
from chartspark.llm.token_spans import TokenizerPair
from chartspark.sources.outputs import resolve_output_folder


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, training on the two thirds that are not ``held_out``."""
    documents = read_table(spark, source, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = predict_languages(
        documents, train_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def group_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one kept from each cluster."""
    return cluster_near_duplicates(read_table(spark, source, "documents"))


def pack_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the placement of each piece."""
    pieces = split_into_pieces(read_table(spark, source, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def scan_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return the licenses declared in each document and their locations."""
    documents = read_table(spark, source, "documents")
    return find_licenses(documents, train_license_model(documents))


def shard_documents(
    spark: SparkSession, source: str, output: str | None = None, shards: int = 64
) -> DataFrame:
    """Write all documents as shards under ``output``, and return them with their ``shard``."""
    sharded = assign_shards(read_table(spark, source, "documents"), shards)
    return write_shards(sharded, f"{resolve_output_folder(spark, output)}/shards")


def scan_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's finding count per rule, their digest, and all ``spans``."""
    documents = read_table(spark, source, "documents")
    scanner = SecretScanner(train_randomness_model(bootstrap_samples(documents)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return find_secrets(documents, scanner).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def remove_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated 35-word windows; return word counts and a digest of each remaining text."""
    cleaned = remove_repeats(read_table(spark, source, "documents"))
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def count_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Return a histogram of document lengths in tokens, with the ``percentiles`` at each length."""
    histogram = length_histogram(read_table(spark, source, "documents"))
    quantiles = length_quantiles(histogram, [percent / 100 for percent in range(101)])
    percentiles = sort_array(collect_list(F.round(100 * col("share")).cast("int")))
    percentiles_by_length = quantiles.groupBy("length").agg(
        percentiles.alias("percentiles")
    )
    return histogram.join(percentiles_by_length, "length", "left")


def group_similar_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's links (same label, cosine similarity >= 0.93) and its component."""
    return link_embeddings(read_table(spark, source, "embeddings"))


def find_benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return each document with the benchmark items it contains, verbatim or paraphrased."""
    documents = read_table(spark, source, "documents")
    return find_leaks(documents, read_table(spark, source, "benchmark"))


def align_tokenizers(
    spark: SparkSession,
    source: str,
    byte_level: str | None = None,
    pieces: str | None = None,
) -> DataFrame:
    """Align two tokenizations of each document and score their links by frequency."""
    documents = read_table(spark, source, "documents")
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    tokenizers = TokenizerPair.load(byte_level, pieces)
    aligned = align_tokens(documents, tokenizers, [*count_cols, "groups", "links"])
    digest = when(col("n_a") > 0, sha2("groups", 256)).otherwise("")
    scored = score_alignments(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return scored.select("doc_id", *count_cols, "n_best", "count_sum", "groups_sha256")


def encode_byte_pairs(
    spark: SparkSession, source: str, ranks: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    encoding = BytePairEncoding.load(ranks)
    encoded = encode_texts(read_table(spark, source, "documents"), encoding)
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return decode_ids(encoded, encoding).select("doc_id", "n_tokens", *digests)


def group_spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Map each common word of six or more letters to the more frequent form it is a variant of."""
    return group_variants(
        count_words(explode_words(read_table(spark, source, "documents")))
    )


JOBS = (
    identify_languages,
    group_near_duplicates,
    pack_sequences,
    scan_licenses,
    shard_documents,
    scan_secrets,
    remove_repeated_passages,
    count_tokens,
    group_similar_embeddings,
    find_benchmark_leaks,
    align_tokenizers,
    encode_byte_pairs,
    group_spelling_variants,
)
