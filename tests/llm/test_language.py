"""Tests for language identification, evaluated on held-out texts."""

import math
from collections import Counter
from random import Random
from statistics import mean
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from chartspark.llm.language import (
    LanguageModel,
    drop_unidentified,
    predict_languages,
    train_language_model,
)
from chartspark.llm.queries import identify_languages
from tests.llm.corpus import collect_by_id, documents, generate_words


def text(seed: int, language: str, length: int = 80) -> str:
    return " ".join(generate_words(Random(seed), length, language))


@pytest.fixture(scope="module")
def model(spark):
    """Train a model where "two" has two scripts and 10% of texts labelled "one" are really "two"."""
    language_labels = (
        [("north", "one")] * 54 + [("south", "one")] * 6 + [("south", "two")] * 40
    )
    language_labels += [("east", "two")] * 20 + [("west", None)] * 5
    rows = [
        (n, text(n, language), label)
        for n, (language, label) in enumerate(language_labels)
    ]
    return train_language_model(
        documents(spark, [*rows, *rows[:3], (None, None, "silent")])
    )


def test_classifies_unseen_texts_of_any_length_and_script(spark, model):
    labels = {"north": "one", "south": "two", "east": "two"}
    cases = [
        (language, length) for language in labels for length in (4, 30, 200, 120_000)
    ]
    rows = [
        (n, text(-n - 1000, *case).upper(), "wrong") for n, case in enumerate(cases)
    ]
    results = collect_by_id(predict_languages(documents(spark, rows), model))
    assert [results[n]["lang_pred"] for n in range(len(cases))] == [
        labels[c[0]] for c in cases
    ]
    assert all(
        0 < row["score"] <= 1 and not row["rejected"] for row in results.values()
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    rows = [(1, text(1, "north", 20) + " " + text(2, "east", 3000))]
    assert predict_languages(documents(spark, rows), model).first().lang_pred == "two"


def test_rejects_unknown_languages_and_texts_without_letters(spark, model):
    known_text = text(500, "north")
    rows = [
        (1, text(501, "west")),
        (2, None),
        (3, ""),
        (4, "12 + 3 = ?"),
        (None, known_text),
    ]
    docs_df = documents(
        spark, [*rows, (6, known_text, "mine"), (6, known_text, "mine")]
    )
    results = collect_by_id(predict_languages(docs_df, model))
    assert results[1]["rejected"] and results[1]["lang_pred"] in ("one", "two")
    assert {tuple(results[n].values())[1:] for n in (2, 3, 4)} == {("und", 0.0, True)}

    identified_df = drop_unidentified(docs_df, model)
    assert identified_df.columns == docs_df.columns
    rows = (
        identified_df.orderBy("doc_id").select("doc_id", "lang", "prediction").collect()
    )
    assert rows == [(None, "one", "mine"), *[(6, "mine", "mine")] * 2]


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_df = documents(spark, [])
    unlabelled_df = documents(spark, [(1, "some words")])
    empty_model = train_language_model(empty_df)
    assert predict_languages(empty_df, empty_model).isEmpty()
    assert predict_languages(unlabelled_df, empty_model).collect() == [
        (1, "und", 0.0, False)
    ]


def test_breaks_ties_alphabetically_by_language(spark):
    docs_df = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    predictions_df = predict_languages(docs_df, train_language_model(docs_df))
    assert {row.lang_pred for row in predictions_df.collect()} == {"a"}


def test_scores_match_reference_tf_idf_cosine_up_to_hash_collisions(spark):
    def count_ngrams(doc: str) -> Counter:
        padded = f" {doc} "
        letter_indices = (i for i, char in enumerate(padded) if char != " ")
        return Counter(
            gram
            for i in letter_indices
            for gram in (padded[i], padded[i - 1 : i + 1], padded[i - 1 : i + 2])
        )

    def normalize(weights: dict) -> Counter:
        norm = math.hypot(*weights.values())
        return Counter({gram: weight / norm for gram, weight in weights.items()})

    def vectorize(doc: str) -> Counter:
        idf = {
            gram: 1 + math.log((1 + len(rows)) / (1 + doc_freq[gram]))
            for gram in count_ngrams(doc)
        }
        return normalize(
            {gram: count**0.5 * idf[gram] for gram, count in count_ngrams(doc).items()}
        )

    languages = ["north", "south", "west"]
    rows = [(n, text(n, languages[n % 3]), languages[n % 3]) for n in range(30)]
    doc_freq = Counter(gram for _, doc, _ in rows for gram in count_ngrams(doc))
    centroids = [
        normalize(sum((vectorize(row[1]) for row in rows[n::3]), Counter()))
        for n in range(3)
    ]
    unseen_texts = [
        f"{text(n, languages[n % 3], n)} {text(n, languages[n % 2], 30)}"
        for n in range(40, 70)
    ]
    model = train_language_model(documents(spark, rows), centroids=1)
    results = collect_by_id(
        predict_languages(documents(spark, enumerate(unseen_texts)), model)
    )
    for doc_id, vector in enumerate(map(vectorize, unseen_texts)):
        score, language = max(
            zip(
                (
                    sum(vector[g] * centroid[g] for g in vector)
                    for centroid in centroids
                ),
                languages,
            )
        )
        assert results[doc_id]["lang_pred"] == language
        assert results[doc_id]["score"] == pytest.approx(score, abs=0.02)


def test_600_language_model_trains_in_blocks_and_can_be_saved_and_loaded(spark, output):
    # Each synthetic language has three unique characters.
    scripts = ["".join(chr(0x4E00 + 3 * n + i) for i in range(3)) for n in range(600)]
    train_df = documents(
        spark, [(n, letters * 3, f"l{n}") for n, letters in enumerate(scripts)]
    )
    train_language_model(train_df).save(output)
    model = LanguageModel.load(spark, output)
    test_df = documents(
        spark, [*enumerate(letters * 2 for letters in scripts), (600, None)]
    )
    results = collect_by_id(
        drop_unidentified(test_df.withColumn("digest", test_df["key"]), model)
    )
    assert {n: row["lang"] for n, row in results.items()} == {
        n: f"l{n}" for n in range(600)
    }
    assert model.blocks == 2


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    def get_predictions(held_out_label: str) -> dict:
        languages = {n: ("north", "south")[n % 2] for n in range(30)}
        labels = {
            n: held_out_label if crc32(b"%d" % n) % 3 == 1 else languages[n]
            for n in languages
        }
        docs_df = documents(
            spark, [(n, text(n, languages[n]), labels[n]) for n in languages]
        )
        docs_df.write.parquet(f"{tmp_path}/{held_out_label}/documents.parquet")
        return collect_by_id(identify_languages(spark, f"{tmp_path}/{held_out_label}"))

    assert get_predictions("north") == get_predictions("wrong")


def test_held_out_accuracy_on_sample_data(spark, samples):
    labelled_rows = pq.read_table(samples / "sf0.01" / "documents.parquet").to_pylist()
    results = collect_by_id(identify_languages(spark, str(samples / "sf0.01")))
    assert all(
        row["held_out"] == (crc32(b"%d" % n) % 3 == 1) for n, row in results.items()
    )
    held_out_rows = [row for row in labelled_rows if results[row["doc_id"]]["held_out"]]
    assert (
        mean(
            results[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out_rows
        )
        > 0.99
    )
    assert mean(row["rejected"] for row in results.values()) < 0.005
