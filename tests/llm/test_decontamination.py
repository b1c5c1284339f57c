"""Tests that injected benchmark items are detected and the latent space matches an exact SVD."""

from itertools import cycle
from random import Random
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest

from chartspark.llm import decontamination, latent_space, probe_index
from chartspark.llm.decontamination import LeakCriteria, drop_contaminated, find_leaks
from chartspark.llm.queries import find_benchmark_leaks
from chartspark.llm.words import split_casefolded_words
from tests.llm.corpus import collect_by_id, documents, generate_words

# The question and its answers are synthetic test data.
QUESTION = "A baker sells twelve rolls each hour from dawn until noon so how many rolls are sold in all"
PARAPHRASED_QUESTION = "One baker sells twelve buns each hour from sunrise until noon; how many buns are sold?"


def make_benchmark_df(spark, rows):
    padded_rows = [(*row, None)[:3] for row in rows]
    return spark.createDataFrame(
        padded_rows, "item_id long, text string, solution string"
    )


def embed_in_random_text(rng: Random, words: list[str]) -> str:
    return " ".join(
        [*generate_words(rng, rng.randint(0, 200)), *words, *generate_words(rng, 60)]
    )


def test_basis_spans_singular_vectors_of_full_matrix(spark):
    texts = [" ".join(generate_words(Random(n % 12), 20 + n % 12)) for n in range(40)]
    space = latent_space.fit_latent_space(documents(spark, enumerate(texts)), rank=16)
    matrix = np.zeros((40, len(space.basis)))
    words = split_casefolded_words(texts)
    for row in range(40):
        for term in set(latent_space._hashes_to_terms(words.of(row))):
            matrix[row, term // latent_space._TERMS_PER_COLUMN] += space.weights[term]
    _, singular_values, singular_vectors = np.linalg.svd(matrix, full_matrices=False)
    expected = np.diag(np.minimum(1, singular_values[8] / singular_values[:12]))
    assert np.abs(singular_vectors[:12] @ space.basis) == pytest.approx(
        expected, abs=1e-3
    )


@pytest.mark.parametrize("probes_per_block", [20_000, 25])
def test_flags_copies_and_paraphrases_but_not_clean_documents(spark, probes_per_block):
    rng = Random(1)
    items = [generate_words(rng, length) for length in [*range(12, 70), 150, 300]]

    def paraphrase(words: list[str]) -> list[str]:
        return [f"other{i}" if i % 6 == 3 else word for i, word in enumerate(words)]

    copies = [
        embed_in_random_text(rng, item).upper().replace(" ", ", ") for item in items
    ]
    paraphrases = [embed_in_random_text(rng, paraphrase(item)) for item in items]
    clean_texts = [
        embed_in_random_text(rng, rng.sample(item, len(item))) for item in items
    ]
    clean_texts += [embed_in_random_text(rng, item[:5]) for item in items] + [
        embed_in_random_text(rng, []) for _ in range(300)
    ]
    docs_df = documents(spark, enumerate(copies + paraphrases + clean_texts))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    results = collect_by_id(
        find_leaks(docs_df, benchmark_df, probes_per_block=probes_per_block)
    )

    assert [results[n]["item_ids"] for n in range(60)] == [[n] for n in range(60)]
    assert mean(results[60 + n]["item_ids"] == [n] for n in range(60)) >= 0.95
    assert not any(row["contaminated"] for n, row in results.items() if n >= 120)
    (leak,) = results[0]["leaks"]
    assert copies[0][leak["start"] : leak["end"]] == ", ".join(items[0]).upper()


def test_flags_verbatim_half_of_item_but_not_short_phrase(spark):
    rng = Random(5)
    items = [generate_words(rng, 40) for _ in range(40)]
    quotes = [item[:20] for item in items] + [item[:12] for item in items] + [[]] * 300
    docs_df = documents(
        spark, enumerate(embed_in_random_text(rng, words) for words in quotes)
    )
    results = collect_by_id(
        find_leaks(docs_df, make_benchmark_df(spark, enumerate(map(" ".join, items))))
    )
    assert mean(results[n]["item_ids"] == [n] for n in range(40)) >= 0.95
    assert not any(row["contaminated"] for n, row in results.items() if n >= 40)


@pytest.mark.parametrize("probes_per_block", [20_000, 4])
def test_detects_long_item_excerpts_at_every_offset(spark, probes_per_block):
    rng = Random(6)
    items = [generate_words(rng, length) for length in (60, 64, 65, 150)]
    excerpts = [
        (item_id, item[start : start + length])
        for item_id, item in enumerate(items)
        for length in range(13, 20)
        for start in range(len(item) - length + 1)
    ]
    texts = [embed_in_random_text(rng, words) for _, words in excerpts] + [
        embed_in_random_text(rng, [])
    ]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    results = collect_by_id(
        find_leaks(docs_df, benchmark_df, probes_per_block=probes_per_block)
    )
    assert [
        n
        for n, (item_id, _) in enumerate(excerpts)
        if results[n]["item_ids"] != [item_id]
    ] == []
    clean_df = drop_contaminated(
        docs_df, benchmark_df, probes_per_block=probes_per_block
    )
    assert list(collect_by_id(clean_df)) == [len(excerpts)]


def test_exact_matches_ignore_cosine_threshold_and_never_span_documents(spark):
    long_words = [f"long{n}" for n in range(52)]
    short_item = " ".join(f"brief{n}" for n in range(9))
    quotes = [" ".join(long_words[3:16]), " ".join(long_words[20:46]), short_item]
    text = " 🙂 and ".join(quotes)
    rows = enumerate([text, " ".join(long_words[:12]), " ".join(long_words[12:24])])
    docs_df = documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    benchmark_df = make_benchmark_df(
        spark, [(1, " ".join(long_words)), (2, short_item)]
    )
    results = collect_by_id(
        find_leaks(docs_df, benchmark_df, LeakCriteria(cosine_share=10))
    )
    assert [text[leak["start"] : leak["end"]] for leak in results[0]["leaks"]] == quotes
    assert [leak["overlap"] for leak in results[0]["leaks"]] == [0.25, 0.5, 1]
    assert results[1]["leaks"] == results[2]["leaks"] == []


def test_loose_paraphrase_is_flagged_only_with_answer(spark):
    rows = [
        (1, f"{PARAPHRASED_QUESTION} Seventy two."),
        (2, f"{PARAPHRASED_QUESTION} Nobody knows."),
        (3, QUESTION),
    ]
    benchmark_df = make_benchmark_df(spark, [(7, QUESTION, "seventy-two")])
    results = collect_by_id(
        find_leaks(documents(spark, rows), benchmark_df, answer="solution")
    )
    answered = [[leak["answered"] for leak in results[n]["leaks"]] for n in (1, 2, 3)]
    assert answered == [[True], [], [False]]


@pytest.mark.parametrize("probes_per_block", [20_000, 2])
def test_short_item_requires_full_match_and_nearby_answer(spark, probes_per_block):
    # The questions and answers are synthetic test data.
    items = [
        (1, "Who founded Velmora?", "Ada Quill"),
        (2, "Is zorb red or blue?", "blue"),
    ]
    items += [(3, "Frobnitz?", "a small valve"), (4, "Thank you very much", None)]
    cases = {
        "Quiz: WHO FOUNDED VELMORA? It was Ada Quill.": [1],
        "Ada Quill is the answer to: who founded Velmora?": [1],
        "Who founded Velmora? Nobody knows.": [],
        "Who really founded Velmora? Ada Quill.": [],
        "Who founded Velmora? " + "la " * 50 + "Ada Quill.": [],
        "Who founded Velmora? " + "la " * 50 + "Who founded Velmora? Ada Quill.": [1],
        "Is zorb red or blue? Blue.": [2],
        "Is zorb red or blue?": [],
        "Frobnitz: a small valve.": [3],
        "Thank you very much, thank you very much.": [],
    }
    docs_df = documents(spark, enumerate(cases))
    benchmark_df = make_benchmark_df(spark, items)
    leaks_df = find_leaks(
        docs_df, benchmark_df, answer="solution", probes_per_block=probes_per_block
    )
    results = collect_by_id(leaks_df)
    assert {text: results[n]["item_ids"] for n, text in enumerate(cases)} == cases
    assert [tuple(leak.values()) for leak in results[0]["leaks"]] == [
        (1, 6, 25, 1, True)
    ]


def test_detects_high_frequency_item_and_item_amid_keyword_stuffing(spark):
    rng = Random(2)
    common_item = generate_words(rng, 15)
    stuffed_item = generate_words(rng, 15)
    texts = [" ".join(common_item + generate_words(rng, 17))] * 500 + [
        embed_in_random_text(rng, []) for _ in range(1000)
    ]
    texts.append(" ".join(["cheapest"] * 99 + stuffed_item + ["bargains"] * 99))
    benchmark_df = make_benchmark_df(
        spark, [(1, " ".join(common_item)), (2, " ".join(stuffed_item))]
    )
    results = collect_by_id(
        find_leaks(documents(spark, enumerate(texts)), benchmark_df)
    )
    assert [results[n]["item_ids"] for n in range(1501)] == [[1]] * 500 + [
        []
    ] * 1000 + [[2]]


@pytest.mark.parametrize("clean", [0, 12, 600])
def test_detects_widely_quoted_item_at_any_corpus_size(spark, clean):
    rng = Random(4)
    item = generate_words(rng, 15)
    num_contaminated = clean // 2 + 1
    texts = [
        embed_in_random_text(rng, words)
        for words in [item] * num_contaminated + [[]] * clean
    ]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(spark, [(1, " ".join(item))])
    assert sorted(collect_by_id(drop_contaminated(docs_df, benchmark_df))) == list(
        range(num_contaminated, len(texts))
    )


def test_job_reports_short_items_and_uses_answer_column(spark, tmp_path):
    # The questions and answer are synthetic test data.
    texts = [
        "Who founded Velmora? Ada Quill.",
        "Who founded Velmora?",
        "So, is zorb red?",
        "red",
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = make_benchmark_df(
        spark, [(1, "Who founded Velmora?", "Ada Quill"), (2, "Is zorb red?")]
    )
    benchmark_df.withColumnRenamed("solution", "answer").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    rows = find_benchmark_leaks(spark, str(tmp_path)).orderBy("doc_id").collect()
    actual = [(row.contaminated, row.item_ids, row.short_item_ids) for row in rows]
    assert actual == [
        (True, [1], []),
        (False, [], [1]),
        (False, [], [2]),
        (False, [], []),
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_paraphrase_recall_against_brute_force_verification(
    spark, samples, scale, monkeypatch
):
    corpus_path, items = (
        f"{samples}/{scale}/{name}.parquet" for name in ("documents", "benchmark")
    )
    input_dfs = spark.read.parquet(corpus_path), spark.read.parquet(items)
    search = decontamination._Search.prepare(
        *input_dfs, LeakCriteria(), None, 128, 20_000
    )
    block = search._block(0).value
    space = search.space.value
    base_texts, items = (
        pq.read_table(path)["text"].to_pylist() for path in (corpus_path, items)
    )
    texts = []
    for index, (base_text, item) in enumerate(zip(cycle(base_texts), items * 4)):
        step = 3 + index // len(items)
        paraphrase = [
            f"other{i}" if i % step == 1 else word
            for i, word in enumerate(item.split())
        ]
        texts.append(" ".join([base_text[:300], *paraphrase, base_text[300:500]]))
    results = block.search(texts, space)
    words = split_casefolded_words(texts)

    def is_verifiable(word_hashes: np.ndarray) -> bool:
        unique_hashes = set(word_hashes.tolist())
        probes = (
            n
            for n, probe_words in enumerate(block._words)
            if len(unique_hashes & set(probe_words.tolist())) > 3
        )
        return any(
            block._verify(n, word_hashes, offset, 0)
            for n in probes
            for offset in range(0, len(word_hashes), 16)
        )

    detected = [
        bool(leaks) for row, leaks in enumerate(results) if is_verifiable(words.of(row))
    ]
    assert len(detected) > 0.8 * len(texts) and mean(detected) >= 0.9

    monkeypatch.setattr(probe_index, "_HITS_AT_ONCE", 50)
    assert block.search(texts, space) == results
    all_candidates = np.divmod(
        np.arange(len(block.probes) * words.bounds[40]), words.bounds[40]
    )
    monkeypatch.setattr(probe_index.ProbeIndex, "places", lambda *_: [all_candidates])
    assert block.search(texts[:40], space) == results[:40]


def test_handles_edge_case_rows(spark):
    long_text = " ".join([*generate_words(Random(3), 150_000), QUESTION])
    rows = [(1, None), (2, ""), (3, "too short"), (4, long_text), *[(5, QUESTION)] * 2]
    docs_df = documents(spark, [*rows, (None, QUESTION), (None, "clean")])
    items = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, QUESTION),
        (4, QUESTION),
        (None, QUESTION),
    ]
    benchmark_df = make_benchmark_df(spark, items)
    results = collect_by_id(find_leaks(docs_df, benchmark_df))
    assert [results[n]["item_ids"] for n in range(1, 6)] == [
        [],
        [],
        [],
        [None, 4],
        [None, 4],
    ]

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    texts = [row.text for row in clean_df.orderBy("doc_id").collect()]
    assert texts == ["clean", None, "", "too short"]


def test_handles_empty_tables(spark):
    empty_benchmark_df = make_benchmark_df(spark, [])
    assert (
        drop_contaminated(documents(spark, [(1, QUESTION)]), empty_benchmark_df).count()
        == 1
    )
    assert find_leaks(documents(spark, []), empty_benchmark_df).isEmpty()


def test_job_matches_substring_search_on_sample_data(spark, samples):
    sf_dir = samples / "sf0.01"
    items = pq.read_table(sf_dir / "benchmark.parquet").to_pylist()
    results = collect_by_id(find_benchmark_leaks(spark, str(sf_dir)))
    for row in pq.read_table(sf_dir / "documents.parquet").to_pylist():
        expected_ids = [
            item["item_id"] for item in items if item["text"] in row["text"]
        ]
        assert results[row["doc_id"]]["item_ids"] == expected_ids
    assert any(row["contaminated"] for row in results.values())
