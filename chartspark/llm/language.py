"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalised TF-IDF vector of hashed letter n-grams. Spherical
k-means fits several centroids per language, so that different scripts or registers are not averaged
together. A text is rejected if its best score is far below what is typical for texts of its size.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    min_by,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from chartspark.llm.batches import sum_over_texts, text_function
from chartspark.llm.tables import hash_uniform, store, unique_column_name
from chartspark.llm.words import (
    folded_codes,
    text_start_offsets,
    iter_code_point_chunks,
)

UNDETERMINED = "und"

_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_K_MEANS_ITERATIONS = 15
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, rejected: boolean, share: double>"
)
_CENTROID_SCHEMA = (
    "lang string, number long, features array<int>, weights array<float>, share double, "
    "usual_score double, usual_size double"
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """IDF weights and a materialised table of sparse centroids, split into ``blocks`` blocks."""

    idf: np.ndarray
    centroids: DataFrame
    blocks: int

    def save(self, path: str) -> None:
        """Write the model to a new directory so that it outlives the Spark application."""
        self.centroids.write.parquet(f"{path}/centroids")
        metadata = pa.table({"idf": [self.idf], "blocks": [self.blocks]})
        self.centroids.sparkSession.createDataFrame(metadata).write.parquet(
            f"{path}/facts"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        idf, num_blocks = spark.read.parquet(f"{path}/facts").first()
        return cls(
            np.array(idf, np.float32),
            spark.read.parquet(f"{path}/centroids"),
            num_blocks,
        )

    def block(self, block_id: int) -> "_Block":
        block_df = self.centroids.where(
            pmod(xxhash64("lang"), lit(self.blocks)) == block_id
        )
        sort_keys = [
            ("share", "descending"),
            ("lang", "ascending"),
            ("number", "ascending"),
        ]
        return _Block(self.idf, block_df.toArrow().sort_by(sort_keys))


@dataclass(frozen=True)
class _Block:
    """Centroids for a subset of languages, sorted by descending share of their language's texts."""

    idf: np.ndarray
    table: pa.Table

    def predict(
        self, texts: list[str], min_ratio: float
    ) -> list[tuple[str, float, bool, float]]:
        return [
            self._nearest(*vector, min_ratio)
            for vector in _tfidf_vectors(self.idf, texts)
        ]

    def cosines(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return weights @ self._centres.take(features, axis=0)

    def vector(self, centroid: int) -> list[np.ndarray]:
        return [
            self.table[name][centroid].values.to_numpy()
            for name in ("features", "weights")
        ]

    @cached_property
    def facts(self) -> list[dict]:
        return self.table.drop_columns(["features", "weights"]).to_pylist()

    def _nearest(self, features: np.ndarray, weights: np.ndarray, min_ratio: float):
        if not len(features) or not self.facts:
            return UNDETERMINED, 0.0, not len(features), 0.0
        scores = self.cosines(features, weights)
        best = self.facts[scores.argmax()]
        score = min(1.0, float(scores.max()))
        # A short text contains only some of its language's n-grams, which limits its similarity.
        expected_score = (
            best["usual_score"] * min(1.0, len(features) / best["usual_size"]) ** 0.5
        )
        return best["lang"], score, score <= min_ratio * expected_score, best["share"]

    @cached_property
    def _centres(self) -> np.ndarray:
        centres = np.zeros((_NUM_FEATURES, len(self.table)), np.float32)
        for centroid in range(len(self.table)):
            features, weights = self.vector(centroid)
            centres[features, centroid] = weights
        return centres


def train_language_model(
    labelled: DataFrame,
    centroids: int = 4,
    sample_per_language: int = 1000,
    centroids_per_block: int = 512,
) -> LanguageModel:
    """Train a model on the rows where both ``text`` and ``lang`` are non-null.

    Document frequencies are computed over all such rows. Centroids are fitted on a hash-based
    sample of at most ``sample_per_language`` distinct texts per language. If ``lang`` is missing or
    no labelled text contains a letter, the model has no languages. There is no limit on the number
    of languages: centroids (up to 256 KB each) are collected and broadcast in blocks of roughly
    ``centroids_per_block``, and prediction scans the input once per block.
    """
    label = col("lang") if "lang" in labelled.columns else lit(None)
    train_df = labelled.select("doc_id", "text", label.cast("string").alias("lang"))
    train_df = train_df.dropna(subset=["text", "lang"])
    counts_df = store(train_df.groupBy("lang").count(), "languages")
    num_docs = counts_df.agg(F.sum("count")).first()[0] or 0
    frequencies = sum_over_texts(
        train_df, _accumulate_doc_frequencies, (_NUM_FEATURES,)
    )
    idf = (1 + np.log((1 + num_docs) / (1 + frequencies))).astype(np.float32)

    def fit_group(samples: pa.Table) -> pa.Table:
        return _fit_centroids(samples, centroids)

    vector_type = "struct<features: array<int>, weights: array<float>>"
    tfidf_udf = text_function(
        train_df.sparkSession, partial(_tfidf_vectors, idf), vector_type
    )
    sample_df = _sample_per_language(
        train_df, tfidf_udf("text"), counts_df, sample_per_language
    )
    centroids_df = store(
        sample_df.groupBy("lang").applyInArrow(fit_group, _CENTROID_SCHEMA), "centroids"
    )
    model = LanguageModel(
        idf, centroids_df, max(1, math.ceil(centroids_df.count() / centroids_per_block))
    )
    is_mislabelled = concat_ws(":", "number", "lang").isin(
        _find_mislabelled_centroids(model)
    )
    return replace(model, centroids=centroids_df.where(~is_mislabelled))


def predict_languages(
    documents: DataFrame, model: LanguageModel, min_ratio: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, the cosine ``score`` and ``rejected`` for every row.

    Predictions use only ``text``, scored as a whole. A text is rejected if its score is at most
    ``min_ratio`` times the expected score for its size and language; ``lang_pred`` is still the
    nearest language. Null texts and texts without letters are labelled ``und`` with score 0 and
    rejected. A model with no languages labels every text ``und`` but rejects only those same texts.
    Ties are broken by the centroid with the larger share of its language, then by language name.
    Null and duplicate IDs are passed through, other columns are ignored, and empty input returns
    no rows.
    """
    predictions_df = _with_prediction(
        documents.select("doc_id", "text"), "p", model, min_ratio
    )
    return predictions_df.select("doc_id", "p.*").drop("share")


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_ratio: float = 0.5
) -> DataFrame:
    """Drop rejected rows and fill null ``lang`` values with predictions, preserving all columns."""
    pred_col = unique_column_name(documents, "prediction")
    predictions_df = _with_prediction(documents, pred_col, model, min_ratio)
    accepted_df = predictions_df.where(~col(pred_col)["rejected"])
    if "lang" in documents.columns:
        accepted_df = accepted_df.withColumn(
            "lang", coalesce("lang", col(pred_col)["lang_pred"])
        )
    return accepted_df.drop(pred_col)


def _with_prediction(
    df: DataFrame, output_col: str, model: LanguageModel, min_ratio: float
) -> DataFrame:
    """Add a prediction column.

    A single block is scored during the scan. With multiple blocks, the best prediction across
    blocks is joined back on the text hash.
    """
    spark = df.sparkSession
    digest = unhex(sha2(coalesce("text", lit("")), 256))
    blocks = (spark.sparkContext.broadcast(model.block(i)) for i in range(model.blocks))

    def predict(block: Broadcast) -> Column:
        predict_udf = text_function(
            spark, lambda t: block.value.predict(t, min_ratio), _PREDICTION_SCHEMA
        )
        return predict_udf("text")

    def score_block(block: Broadcast) -> DataFrame:
        scores_df = store(
            df.select(digest, predict(block)).toDF("digest", "p"), "scores"
        )
        block.destroy()
        return scores_df

    if model.blocks == 1:
        return df.withColumn(output_col, predict(next(blocks)))
    nearest = min_by("p", struct(-col("p.score"), -col("p.share"), "p.lang_pred"))
    best_df = (
        reduce(DataFrame.union, map(score_block, blocks))
        .groupBy("digest")
        .agg(nearest.alias("p"))
    )
    best_df = store(best_df, "predictions")
    joined_df = df.join(best_df, digest == best_df["digest"])
    return joined_df.select(df["*"], best_df["p"].alias(output_col))


def _sample_per_language(
    df: DataFrame, vector: Column, counts_df: DataFrame, size: int
) -> DataFrame:
    """Sample each language, prefiltering so that only about ``2 * size`` rows each are shuffled."""
    sampled_df = df.join(counts_df, "lang").where(
        hash_uniform() < 2 * size / col("count")
    )
    vectors_df = sampled_df.select("lang", vector.alias("v")).select("lang", "v.*")
    distinct_df = vectors_df.where(F.size("features") > 0).distinct()
    window = Window.partitionBy("lang").orderBy(xxhash64("features", "weights"))
    return distinct_df.withColumn("rank", row_number().over(window)).where(
        col("rank") <= size
    )


def _feature_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram counts in CSR layout: feature indices, counts and per-text offsets.

    Each letter yields a unigram, a bigram with the preceding character and a centred trigram.
    """
    text_offsets = text_start_offsets(texts)
    chunk_counts = []
    key_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    for offset, code_points in iter_code_point_chunks(texts):
        codes = folded_codes("L").take(code_points).astype(np.uint32)
        is_letter = codes[1:-1] != 0
        lengths = np.diff(np.clip(text_offsets - offset - 1, 0, len(is_letter)))
        char_prefixes = np.repeat(key_prefixes[:-1], lengths)
        unigrams = codes[1:-1]
        bigrams = (unigrams * _HASH_MULTIPLIER + codes[:-2]) * _HASH_MULTIPLIER
        trigrams = (bigrams + codes[2:]) * _HASH_MULTIPLIER
        letter_idx = np.flatnonzero(is_letter)
        keys = [
            (char_prefixes | g >> (32 - _FEATURE_BITS)).take(letter_idx)
            for g in (unigrams, bigrams, trigrams)
        ]
        chunk_counts.append(np.unique(np.concatenate(keys), return_counts=True))
    keys, counts = map(np.concatenate, zip(*chunk_counts))
    if len(chunk_counts) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts)
    return (
        (keys & (_NUM_FEATURES - 1)).astype(np.int32),
        counts,
        np.searchsorted(keys, key_prefixes),
    )


def _accumulate_doc_frequencies(frequencies: np.ndarray, texts: list[str]) -> None:
    frequencies += np.bincount(_feature_counts(texts)[0], minlength=_NUM_FEATURES)


def _tfidf_vectors(
    idf: np.ndarray, texts: list[str]
) -> list[tuple[np.ndarray, np.ndarray]]:
    features, counts, offsets = _feature_counts(texts)
    # Unlike log TF, square-root TF keeps a short foreign passage from skewing a long text.
    weights = np.sqrt(counts.astype(np.float32)) * idf.take(features)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    weights /= np.sqrt(np.bincount(text_indices, weights * weights)).take(text_indices)
    return [
        (features[start:end], weights[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]


def _fit_centroids(samples: pa.Table, k: int) -> pa.Table:
    samples = samples.sort_by("rank")
    features, weights = (
        samples[name].combine_chunks() for name in ("features", "weights")
    )
    sizes = features.value_lengths().to_numpy()
    active_features, columns = np.unique(features.flatten(), return_inverse=True)
    points = np.zeros((len(samples), len(active_features)), np.float32)
    points[np.repeat(np.arange(len(sizes)), sizes), columns] = weights.flatten()

    clusters = sorted(_spherical_k_means(points, k), key=np.sum, reverse=True)
    centres = np.zeros((len(clusters), len(active_features)), np.float32)
    scores = []
    for centre, members in zip(centres, clusters):
        total = members @ points
        centre[:] = total / np.linalg.norm(total)
        # Use leave-one-out similarity to estimate how an unseen text would score.
        dots = (points @ total)[members]
        scores += list(
            (dots - 1) / np.sqrt(np.maximum(total @ total - 2 * dots + 1, 1))
        )
    return pa.table(
        {
            "lang": samples["lang"][: len(clusters)],
            "number": np.arange(len(clusters)),
            "features": [active_features[centre > 0] for centre in centres],
            "weights": [centre[centre > 0] for centre in centres],
            "share": [members.mean() for members in clusters],
            "usual_score": [max(0.0, float(np.median(scores)))] * len(clusters),
            "usual_size": [float(np.median(sizes))] * len(clusters),
        }
    )


def _spherical_k_means(points: np.ndarray, k: int) -> list[np.ndarray]:
    """Return membership masks for up to ``k`` clusters, seeded by the first hash-ordered points."""
    centres = points[:k]
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = (points @ centres.T).argmax(axis=1)
        members = np.unique(assignments)[:, None] == assignments
        centres = members @ points
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    return list(members)


def _find_mislabelled_centroids(model: LanguageModel) -> list[str]:
    """Return the ``number:lang`` keys of centroids fitted to clusters of mislabelled texts.

    Such a cluster covers a small share of its language and is closer to a larger cluster of another
    language than to any larger cluster of its own. Keeping it would cause texts in the other
    language to be misclassified.
    """
    nearest: dict[str, tuple[float, bool]] = {}
    for block in map(model.block, range(model.blocks)):
        small_clusters = [
            (i, c)
            for i, c in enumerate(block.facts)
            if c["number"] and c["share"] < 0.2
        ]
        for other_block in map(
            model.block, range(model.blocks if small_clusters else 0)
        ):
            for idx, centroid in small_clusters:
                num_larger = np.sum(
                    other_block.table["share"].to_numpy() > centroid["share"]
                )
                if len(cosines := other_block.cosines(*block.vector(idx))[:num_larger]):
                    key = "{number}:{lang}".format(**centroid)
                    is_other_lang = (
                        other_block.facts[cosines.argmax()]["lang"] != centroid["lang"]
                    )
                    nearest[key] = max(
                        nearest.get(key, ()), (cosines.max(), is_other_lang)
                    )
    return [
        key
        for key, (cosine, is_other_lang) in nearest.items()
        if is_other_lang and cosine > 0.5
    ]
