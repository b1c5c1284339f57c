"""Test that incremental word index updates match a full rebuild and rankings match a source search."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from chartspark.plans.extract.documents import extract_visit_documents
from chartspark.plans.search.keywords import build_search_index, search_index
from chartspark.plans.search.word_index import WordIndex, compare_indexes
from chartspark.statements import load_statement
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_records
from tests.support.tables import count_rows_read, count_rows_shuffled

CHANGE_FEED_SCHEMA = "visit_id long, mrn long, sections array<struct<section_text: string>>, change_type string"


def build_inverted_index(documents: list[dict]) -> dict[str, Counter]:
    postings = defaultdict(Counter)
    for document in documents:
        for section in document["sections"] or []:
            for token in re.findall("[A-Za-z0-9]+", section["section_text"]):
                postings[token.lower()][document["visit_id"]] += 1
    return postings


def compute_expected_token_summary(
    old_documents: list[dict], new_documents: list[dict]
) -> list[dict]:
    before = build_inverted_index(old_documents)
    after = build_inverted_index(new_documents)
    return [
        {
            "token": token,
            "document_count": len(after[token]),
            "occurrence_count": after[token].total(),
            "top_visit_id": max(
                sorted(after[token]), key=after[token].get, default=None
            ),
            "documents_gained": len(after[token].keys() - before[token].keys()),
            "documents_lost": len(before[token].keys() - after[token].keys()),
        }
        for token in sorted({*before, *after})
    ]


def make_document_change(rng: Random, visit_id: int, change_type: str) -> dict:
    words = ["Demam", "demam,", "sesak", "é", f"w{rng.randrange(40)}"]
    texts = [" ".join(rng.choices(words, k=4)) for _ in range(rng.randrange(3))]
    sections = [
        {"section_text": text} for text in texts if change_type != "deleted"
    ] or None
    return {
        "visit_id": visit_id,
        "mrn": 7,
        "sections": sections,
        "change_type": change_type,
    }


def test_updates_merges_and_replays_match_full_rebuild(spark, tmp_path, output):
    def make_change_feed(rows):
        return spark.createDataFrame(list(rows), CHANGE_FEED_SCHEMA).coalesce(1)

    rng = Random(1)
    initial_docs = [
        make_document_change(rng, visit_id, "inserted") for visit_id in range(20)
    ]
    latest_by_id = {row["visit_id"]: row for row in initial_docs}
    index = initial_index = WordIndex.build(make_change_feed(initial_docs), output)
    generation_counts = []
    for deleted_ids, upserted_ids in (
        ([1, 2], [3, 4, 20]),
        ([20], [1]),
        ([20], [1]),
        ([5], range(6, 22)),
    ):
        changes = [make_document_change(Random(n), n, "updated") for n in upserted_ids]
        changes += [make_document_change(rng, n, "deleted") for n in deleted_ids]
        latest_by_id |= {row["visit_id"]: row for row in changes}
        index = index.apply(make_change_feed(changes))
        generation_counts.append(len(index.generations))
        summary = collect_records(
            compare_indexes(initial_index, index).orderBy("token")
        )
        assert summary == compute_expected_token_summary(
            initial_docs, list(latest_by_id.values())
        )
    assert generation_counts == [2, 3, 3, 1]

    index.apply(make_change_feed([make_document_change(rng, 6, "deleted")]))
    active_docs = (
        row
        for n, row in latest_by_id.items()
        if n != 6 and row["change_type"] != "deleted"
    )
    rebuilt_index = WordIndex.build(
        make_change_feed(active_docs), str(tmp_path / "afresh")
    )
    hits_df = search_index(spark, output, "SESAK demam")
    assert_same_rows(hits_df, rebuilt_index.search(["sesak", "demam"], 99))


def test_index_search_matches_sql_ranking_without_reading_source(
    spark, odd, tmp_path, output
):
    extract_visit_documents(spark, odd, str(tmp_path / "extract"))
    build_search_index(spark, str(tmp_path / "extract"), output)
    hits_df = search_index(spark, output, "sesak demam menggigil")
    assert_matches_sql(hits_df, load_statement("search_visit_documents"), odd)
    assert not any("/extract/" in file or odd in file for file in hits_df.inputFiles())


def test_build_reads_fewer_than_seven_rows_per_document(spark, tmp_path, output):
    sections_expr = "array(named_struct('section_text', 'sesak demam')) AS sections"
    documents_df = spark.range(3000).selectExpr(
        "id AS visit_id", "7L AS mrn", sections_expr
    )
    documents_df.write.parquet(f"{tmp_path}/extract")
    extract_df = spark.read.parquet(f"{tmp_path}/extract")
    assert (
        count_rows_read(spark, lambda: WordIndex.build(extract_df, output)) < 7 * 3000
    )


def test_document_lengths_and_totals_handle_duplicate_visits_and_nulls(spark, output):
    def make_change_feed(*rows: tuple):
        return spark.createDataFrame(list(rows), CHANGE_FEED_SCHEMA).coalesce(1)

    def get_totals(index: WordIndex) -> list[int]:
        return [index.generations[-1][name] for name in ("size", "documents", "tokens")]

    duplicate_id_rows = [(1, 7, [("a b",)], None), (1, 8, [("c",), (None,)], None)]
    incomplete_rows = [
        (2, None, None, None),
        (3, 7, [], None),
        (None, 7, [("d e",)], None),
    ]
    initial_index = WordIndex.build(
        make_change_feed(*duplicate_id_rows, *incomplete_rows), output
    )
    lengths = initial_index.documents().orderBy("visit_id", "mrn").collect()
    assert lengths == [(None, 7, 0), (1, 7, 3), (1, 8, 3), (2, None, 0), (3, 7, 0)]
    assert get_totals(initial_index) == [5, 5, 6]

    delete_and_update_rows = [
        (1, 7, [("x y",)], "deleted"),
        (1, 9, [("z",)], "updated"),
    ]
    updated_index = initial_index.apply(
        make_change_feed(*delete_and_update_rows, (3, 7, [("q",)], None))
    )
    assert updated_index.documents().orderBy("visit_id").collect() == [
        lengths[0],
        (1, 9, 1),
        lengths[3],
    ]
    assert get_totals(updated_index) == [3, 3, 1]
    assert get_totals(updated_index.apply(make_change_feed())) == [0, 3, 1]


def test_build_update_and_compare_shuffle_fewer_rows_than_postings(
    spark, output, monkeypatch
):
    def make_changes(visit_ids: range, word_offset: int) -> list[dict]:
        sections = [
            {"section_text": " ".join(f"w{word_offset + n % 200}" for n in range(230))}
        ]
        return [
            {"visit_id": n, "sections": sections, "change_type": "updated"}
            for n in visit_ids
        ]

    # Split each visit's postings across multiple shuffled rows.
    monkeypatch.setattr("chartspark.operators.postings._REGROUPED_ROWS", 20_000)
    initial_docs = make_changes(range(300), 0)
    changes = make_changes(range(250, 350), 50)
    summary = []

    def build_update_and_compare() -> None:
        old_index = WordIndex.build(
            spark.createDataFrame(initial_docs, CHANGE_FEED_SCHEMA).coalesce(1), output
        )
        new_index = old_index.apply(
            spark.createDataFrame(changes, CHANGE_FEED_SCHEMA).coalesce(1)
        )
        summary.extend(
            collect_records(compare_indexes(old_index, new_index).orderBy("token"))
        )

    assert count_rows_shuffled(spark, build_update_and_compare) < 300 * 200 / 5
    assert summary == compute_expected_token_summary(
        initial_docs, initial_docs[:250] + changes
    )
