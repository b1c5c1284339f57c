"""Tests for the extract: file output, pagination, resumable backfill and incremental refresh."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartspark import Hospital
from chartspark.operators.charts import ENTRIES
from chartspark.operators.documents import build_documents
from chartspark.operators.lots import ChartLots
from chartspark.plans.extract import refresh
from chartspark.plans.extract.backfill import extract_paged_backfill
from chartspark.plans.extract.documents import extract_page, extract_visit_documents
from chartspark.plans.extract.polling import extract_page_replies
from chartspark.profiles import EXTRACT
from chartspark.statements import load_statement
from tests.support.compare import collect_sorted_column, collect_records, run_sql
from tests.support.tables import (
    CANCELLED,
    make_entry,
    measure_write_stage_memory,
    order,
    result,
    settings,
    visit,
)

FULL_EXTRACT_SQL = load_statement("extract_visit_documents")
LATE_TIMESTAMP = datetime(2026, 9, 1)
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def list_paths_recursively(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*"))


def test_json_output_omits_nulls_and_is_overwritten_on_rerun(
    spark, hospital_of, output
):
    source = hospital_of(
        visits=[visit(1, visit_time="8:30"), visit(2, mrn=None)],
        chart_entries=[make_entry("note", note_text="ok")],
    )
    extract_visit_documents(spark, source, output, "json")
    assert collect_sorted_column(
        extract_visit_documents(spark, source, output, "json"), "visit_id"
    ) == [1, 2]

    documents_dir = Path(output, "documents")
    documents_by_partition = {
        f.parent.name: json.loads(f.read_text()) for f in documents_dir.rglob("*.json")
    }
    assert documents_by_partition == {
        "year=2026": {
            "visit_id": 1,
            "mrn": 7,
            "registration_date": "2026-01-02T08:30:00",
            "sections": [{"SectionType": "NursingNote", "SectionText": "ok"}],
        },
        "year=unknown": {"visit_id": 2},
    }


def test_extract_fails_on_missing_column_or_unknown_format(spark, hospital_of):
    source = hospital_of()
    with pytest.raises(ValueError, match="unknown format"):
        extract_visit_documents(spark, source, file_format="csv")
    lines_path = f"{source}/detail_lines.parquet"
    pq.write_table(pq.read_table(lines_path).drop_columns("remarks"), lines_path)
    with pytest.raises(ValueError, match="detail_lines lacks the columns remarks"):
        extract_visit_documents(spark, source)


def test_cursor_advances_past_page_of_cancelled_visits(spark, hospital_of):
    cancelled_visits = [
        visit(visit_id, gc_visit_status=CANCELLED) for visit_id in (1, 2)
    ]
    source = hospital_of(visits=[*cancelled_visits, visit(3), visit(4)])

    def fetch_page(*args):
        page = extract_page(spark, source, *args)
        return collect_sorted_column(page.documents, "visit_id"), page.next_cursor

    assert fetch_page(2) == ([], 2)
    assert fetch_page(None, 2) == ([3, 4], 4)
    assert fetch_page(2, 4) == ([], 4)
    with pytest.raises(ValueError, match="limit must be positive"):
        fetch_page(0)


def test_page_replies_contain_full_extract_in_order(spark, odd):
    pages = collect_records(
        extract_page_replies(spark, odd, limit=7).orderBy("page_no")
    )
    ids = sorted(
        run_sql("SELECT visit_id FROM visits WHERE visit_id > 0", odd)[0].to_pylist()
    )
    assert [page["next_cursor"] for page in pages] == sorted({*ids[6::7], ids[-1]})

    actual = [d for page in pages for d in json.loads(page["json_result"] or "[]")]
    expected = collect_records(run_sql(f"{FULL_EXTRACT_SQL} ORDER BY visit_id", odd))
    texts = [
        (d["visit_id"], [s["SectionText"] for s in d.get("sections", [])])
        for d in actual
    ]
    assert texts == [
        (d["visit_id"], [s["section_text"] for s in d["sections"] or []])
        for d in expected
    ]


@pytest.mark.parametrize("pages", [2_000, 8_000])
def test_backfill_commit_count_does_not_grow_with_page_count(
    spark, hospital_of, monkeypatch, pages
):
    planned_commits = []

    def capture_commits_and_fail(hospital, visits, commits, limit):
        planned_commits.extend(commits)
        raise OSError("stopped by the test")

    monkeypatch.setattr(
        "chartspark.plans.extract.backfill._commit_reader", capture_commits_and_fail
    )
    source = hospital_of(visits=[visit(visit_id) for visit_id in range(1, pages + 1)])
    with pytest.raises(OSError, match="stopped"):
        extract_paged_backfill(spark, source, limit=1)
    assert planned_commits == list(range(1, pages + 1, pages // 8))


@pytest.mark.parametrize("lot", ["int(visit_id > 140)", "int(visit_id % 2)"])
def test_partition_documents_match_extract_for_contiguous_and_interleaved_ids(
    spark, odd, lot
):
    hospital = Hospital(spark, odd)
    assignments_df = (
        hospital["visits"].where("visit_id > 0").selectExpr("visit_id", f"{lot} AS lot")
    )
    ids = collect_sorted_column(assignments_df.where("lot = 1"), "visit_id")
    documents_df = build_documents(
        ChartLots.deal(hospital, assignments_df).charts(1, len(ids)), EXTRACT
    )
    expected = collect_records(run_sql(f"{FULL_EXTRACT_SQL} ORDER BY visit_id", odd))
    assert ids and len(ids) < assignments_df.count()
    assert collect_records(documents_df.orderBy("visit_id")) == [
        d for d in expected if d["visit_id"] in ids
    ]


def test_writing_few_partitions_avoids_sort_and_preserves_duplicates_and_nulls(
    spark, hospital_of
):
    visit_ids = [*range(16), *range(16), 3]
    source = hospital_of(
        visits=[visit(n) for n in range(16)],
        chart_entries=[make_entry("note", visit_id=n) for n in (None, *visit_ids, 99)],
    )
    hospital = Hospital(spark, source)
    partitioned_charts = []
    assignments_df = hospital["visits"].selectExpr("visit_id", "visit_id AS lot")
    peak_memory = measure_write_stage_memory(
        spark,
        lambda: partitioned_charts.append(ChartLots.deal(hospital, assignments_df)),
    )
    # A broadcast join uses about 1 MB, whereas even the smallest sort allocates a full memory page.
    assert max(peak_memory) < 2 << 20
    entries_df = (
        partitioned_charts[0]
        .parts[ENTRIES]
        .whole()
        .select("visit_id", "lot", "note_text")
    )
    assert entries_df.orderBy("visit_id").collect() == [
        (n, n, None) for n in sorted(visit_ids)
    ]
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None


def test_failed_partitioning_restores_session_config(spark):
    assignments_df = spark.range(2).selectExpr("id AS visit_id", "id AS lot")
    with settings(spark, {MAX_FILE_WRITERS_KEY: "3"}):
        with pytest.raises(ValueError, match="not supplied"):
            ChartLots.deal(Hospital(spark), assignments_df)
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "3"


@pytest.mark.parametrize("hospital", ["odd", "sample"])
def test_refresh_matches_diff_of_full_extracts(spark, odd, samples, hospital):
    source = odd if hospital == "odd" else str(samples / "sf0.01")
    timestamped_tables = ("visits", "chart_entries", "exam_orders", "lab_results")
    cutoff_filters = dict.fromkeys(
        timestamped_tables, f"recorded_at < TIMESTAMP '{LATE_TIMESTAMP}'"
    )
    old_by_id = {
        d["visit_id"]: d
        for d in collect_records(run_sql(FULL_EXTRACT_SQL, source, cutoff_filters))
    }

    def get_change_type(document: dict) -> str:
        if document["visit_id"] not in old_by_id:
            return "inserted"
        return "unchanged" if old_by_id[document["visit_id"]] == document else "updated"

    new_documents = collect_records(
        run_sql(f"{FULL_EXTRACT_SQL} ORDER BY visit_id", source)
    )
    refreshed_df = refresh.refresh_document_store(spark, source).orderBy("visit_id")
    assert collect_records(refreshed_df) == [
        document | {"change_type": get_change_type(document)}
        for document in new_documents
    ]
