"""Tests for semantic visit retrieval and the search index."""

from statistics import mean

import pytest

from chartspark.plans.search.index import SearchIndex
from chartspark.plans.search.visits import (
    retrieve_visits_by_meaning,
    search_visit_documents,
)
from chartspark.sources.outputs import VersionedFolder
from chartspark.statements import load_statement
from tests.support.compare import collect_records, run_sql
from tests.support.tables import make_entry, count_rows_shuffled, settings, visit

DOCUMENTS_SCHEMA = "visit_id long, sections array<struct<section_text: string>>"


def test_query_expansion_finds_visit_with_only_related_terms(spark, hospital_of):
    # Synthetic notes. Visit 4 also has asthma but never mentions wheezing.
    notes = [
        *["mengi asma"] * 3,
        "asma kambuh",
        *["katarak silau", "patah tulang", None] * 4,
    ]
    source = hospital_of(
        visits=[visit(visit_id) for visit_id in range(1, len(notes) + 1)],
        chart_entries=[
            make_entry("note", n, visit_id=n, note_text=t)
            for n, t in enumerate(notes, 1)
        ],
    )
    hits_df = retrieve_visits_by_meaning(spark, source, ["Pasien MENGI?", "unheard of"])
    columns = "question_no", "hit_rank", "visit_id", "question_words", "related_words"
    assert sorted(hits_df.select(*columns, "sections.section_text").collect()) == [
        *(
            (1, visit_id, visit_id, ["mengi"], ["asma"], ["mengi asma"])
            for visit_id in (1, 2, 3)
        ),
        (1, 4, 4, [], ["asma"], ["asma kambuh"]),
    ]


def test_symptom_queries_retrieve_visits_with_implied_diagnosis(spark, samples):
    source = str(samples / "sf0.1")
    expected_diagnoses = {1: "Gagal jantung", 2: "Infeksi saluran kemih", 3: "Stroke"}
    diagnoses = run_sql(
        "SELECT DISTINCT visit_id, diagnose_name FROM chart_entries", source
    )
    ground_truth = {tuple(row.values()) for row in collect_records(diagnoses)}
    hits = retrieve_visits_by_meaning(spark, source).collect()
    assert len(hits) == 60
    assert (
        mean(
            (hit.visit_id, expected_diagnoses[hit.question_no]) in ground_truth
            for hit in hits
        )
        >= 0.8
    )


def test_hits_are_extracted_documents_ranked_by_score_on_edge_case_data(spark, odd):
    hits_df = retrieve_visits_by_meaning(spark, odd, ["demam menggigil"], top=9)
    hits = collect_records(hits_df.orderBy("hit_rank"))
    assert [hit["hit_rank"] for hit in hits] == list(range(1, 10))
    assert [hit["score"] for hit in hits] == sorted(
        (hit["score"] for hit in hits), reverse=True
    )
    documents = collect_records(run_sql(load_statement("extract_visit_documents"), odd))
    assert all({name: hit[name] for name in documents[0]} in documents for hit in hits)


def test_search_rejects_query_without_terms(spark, odd):
    with pytest.raises(ValueError, match="no word"):
        search_visit_documents(spark, odd, "?!")


def test_saved_index_serves_query_dataframe_without_source_data(
    spark, hospital_of, output
):
    notes = ["кашель сухой", "dosis 500mg", "nyéri dada", "katarak"]
    source = hospital_of(
        visits=[visit(visit_id) for visit_id in range(1, 5)],
        chart_entries=[
            make_entry("note", n, visit_id=n, note_text=t)
            for n, t in enumerate(notes, 1)
        ],
    )
    queries = ["КАШЕЛЬ", "500mg", "nyéri", "?!"]
    initial_hits = sorted(
        retrieve_visits_by_meaning(spark, source, queries, index=output).collect()
    )
    assert [(hit.question_no, hit.visit_id) for hit in initial_hits] == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]

    queries_df = spark.createDataFrame(
        enumerate([*queries, None], 1), "question_no int, question string"
    )
    rerun_df = retrieve_visits_by_meaning(
        spark, f"{source}/gone", queries_df, index=output
    )
    assert sorted(rerun_df.collect()) == initial_hits


def test_index_build_avoids_shuffling_one_row_per_posting(spark, output):
    text = " ".join(f"w{i}" for i in range(100))
    documents_df = spark.createDataFrame(
        [(n, [(text,)]) for n in range(200)], DOCUMENTS_SCHEMA
    ).coalesce(1)
    versions = VersionedFolder.under(spark, output, "index")
    shuffled_row_count = count_rows_shuffled(
        spark, lambda: SearchIndex.build(documents_df, versions)
    )
    assert SearchIndex.load(versions).postings.count() == 200 * 199
    assert shuffled_row_count < 200 * 10


def test_index_forms_bigrams_only_across_a_space_and_sums_duplicate_visits(
    spark, output
):
    rows = [(1, [("A b a b, é",), (None,), ("a  b ",)]), (2, None), (3, [("?",)])]
    documents_df = spark.createDataFrame(
        rows + [(4, [("b é",)])] * 2, DOCUMENTS_SCHEMA
    ).coalesce(1)
    versions = VersionedFolder.under(spark, output, "index")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        SearchIndex.build(documents_df, versions)
    term_counts_by_doc = {
        (1, 7): {"a": 3, "b": 3, "é": 1, "a b": 2, "b a": 1},
        (4, 4): {"b": 2, "é": 2, "b é": 2},
    }
    expected = {
        (term, visit_id, doc_length): 2.2
        * tf
        / (tf + 1.2 * (0.25 + 0.75 * doc_length / (11 / 5)))
        for (visit_id, doc_length), term_counts in term_counts_by_doc.items()
        for term, tf in term_counts.items()
    }
    postings = SearchIndex.load(versions).postings.collect()
    assert len(postings) == len(expected)
    assert {row[:3]: row.strength for row in postings} == pytest.approx(expected)
