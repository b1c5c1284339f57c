"""Tests that each pipeline stage is applied to the previous stage's output."""

import os
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import documents, apply_random_edits, generate_words
from tests.support.compare import collect_sorted_column


def run_corpus_pipeline(
    spark, data_dir, doc_rows, benchmark_rows
) -> dict[int | None, list[int]]:
    documents(spark, doc_rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = documents(spark, benchmark_rows).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(data_dir)).orderBy("piece").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    return tokens_by_doc


def test_packed_sequences_contain_only_clean_text(spark, tmp_path):
    rng = Random(1)

    def generate_text(length: int = 120, language: str = "north") -> str:
        return " ".join(generate_words(rng, length, language))

    clean_texts = {doc_id: generate_text() for doc_id in range(30)} | {
        30: generate_text(20_000),
        None: generate_text(),
    }
    benchmark_item = generate_text(30)
    before_secret = generate_text()
    rows = [(doc_id, text, "north") for doc_id, text in clean_texts.items()]
    rows += [
        rows[2],
        (40, generate_text(language="east"), None),
        (41, None, "north"),
        (42, "", None),
        (43, clean_texts[0], "north"),
        (44, " ".join(apply_random_edits(rng, clean_texts[1].split(), 2)), "north"),
        (45, f"{generate_text()} {benchmark_item} {generate_text()}", "north"),
        # Dummy password, not a real credential.
        (46, f"{before_secret} password=hunter2hunter2", "north"),
    ]
    clean_texts[46] = f"{before_secret} password=[SECRET]"
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    expected = {
        n: [*tokenizer.encode(t, add_special_tokens=False).ids, 0]
        for n, t in clean_texts.items()
    }
    assert run_corpus_pipeline(spark, tmp_path, rows, [(1, benchmark_item)]) == expected


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 3, 3, 4]),
        ("near_dedup", [None, 1, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("secret_scan", [None, 1, 2, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_without_lang_column(
    spark, tmp_path, name, kept
):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, "listed twice")] * 2,
        (4, "word " * 3000),
    ]
    benchmark_df = documents(spark, [(None, None), (1, "")]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, documents(spark, rows).drop("lang"), str(tmp_path))
    assert collect_sorted_column(result_df, "doc_id") == kept


def test_handles_empty_tables(spark, tmp_path):
    assert run_corpus_pipeline(spark, tmp_path, [], []) == {}
