"""Tests for extract diffs, batched extract requests and the patient access report."""

from collections import Counter
from datetime import datetime
from random import Random

from chartspark.operators.documents import document_schema
from chartspark.plans.extract.changes import (
    apply_changes,
    compare_extracts,
    diff_documents,
)
from chartspark.plans.extract.documents import extract_page, extract_visit_documents
from chartspark.plans.extract.requests import answered_page, extract_request_batch
from chartspark.plans.gateway.access import patient_access_report
from chartspark.profiles import EXTRACT
from chartspark.sources.outputs import Output
from tests.support.compare import assert_same_rows, collect_records
from tests.support.tables import (
    CANCELLED,
    make_entry,
    make_request,
    count_rows_shuffled,
    visit,
    write_hospital_tables,
)


def compute_expected_changes(old: list[dict], new: list[dict]) -> list[dict]:
    fields = "section_type", "section_date", "author_name", "section_text"

    def subtract_sections(left: dict, right: dict) -> list[dict]:
        section_lists = left["sections"] or [], right["sections"] or []
        left_counts, right_counts = (
            Counter(tuple(s.values()) for s in sections) for sections in section_lists
        )
        difference = sorted(
            (left_counts - right_counts).elements(),
            key=lambda s: [(v is not None, v) for v in s],
        )
        return [dict(zip(fields, section)) for section in difference]

    old_by_id, new_by_id = (
        {d["visit_id"]: d for d in documents} for documents in (old, new)
    )
    null_doc, changes = dict.fromkeys(new[0]), []
    for visit_id in sorted(old_by_id | new_by_id):
        old_doc = old_by_id.get(visit_id, null_doc)
        new_doc = new_by_id.get(visit_id, null_doc)
        change_type = (
            "inserted"
            if old_doc is null_doc
            else "deleted" if new_doc is null_doc else "updated"
        )
        section_diff = {
            "removed_sections": subtract_sections(old_doc, new_doc),
            "added_sections": subtract_sections(new_doc, old_doc),
        }
        changes += (
            [
                new_doc
                | {"visit_id": visit_id, "change_type": change_type}
                | section_diff
            ]
            if old_doc != new_doc
            else []
        )
    return changes


def test_applying_stored_changes_reproduces_new_extract(spark, tmp_path, output):
    note = make_entry("note", note_text="ok")
    other_note = make_entry("note", 2, note_text="OK")
    old_source = write_hospital_tables(
        tmp_path / "earlier",
        visits=[visit(n) for n in (1, 2, 3, 4)],
        chart_entries=[note] * 3,
    )
    new_source = write_hospital_tables(
        tmp_path / "later",
        visits=[
            *map(visit, (1, 3, 5)),
            visit(2, gc_visit_status=CANCELLED),
            visit(4, mrn=None),
        ],
        chart_entries=[note, other_note],
    )
    old_df = extract_visit_documents(spark, old_source, f"{tmp_path}/old", "json")
    new_df = extract_visit_documents(spark, new_source, f"{tmp_path}/new")
    changes_df = compare_extracts(spark, f"{tmp_path}/old", f"{tmp_path}/new", output)
    actual = collect_records(changes_df.orderBy("visit_id"))
    change_types = {row["visit_id"]: row["change_type"] for row in actual}
    assert change_types == {1: "updated", 2: "deleted", 4: "updated", 5: "inserted"}
    assert [s["section_text"] for s in actual[0]["removed_sections"]] == ["ok", "ok"]
    assert actual == compute_expected_changes(
        collect_records(old_df), collect_records(new_df)
    )
    assert_same_rows(
        apply_changes(old_df, Output.under(spark, output, "changes").read()), new_df
    )


def test_diff_of_long_documents_avoids_per_section_shuffle(spark):
    rng = Random(1)

    def make_section() -> tuple:
        return "Note", rng.choice([None, "", "a"]), None, f"t{rng.randrange(300)}"

    def make_extract(section_counts: dict[int, int]):
        sections_by_visit = {
            n: [make_section() for _ in range(count)] or None
            for n, count in section_counts.items()
        }
        rows = [
            {"visit_id": n, "sections": sections}
            for n, sections in sections_by_visit.items()
        ]
        return spark.createDataFrame(rows, document_schema(EXTRACT)).coalesce(1)

    old_df = make_extract({1: 9000, 2: 0, 3: 9, 4: 9})
    new_df = make_extract({1: 9000, 2: 9, 3: 0, 5: 0})
    actual = []
    rows_shuffled = count_rows_shuffled(
        spark, lambda: actual.extend(collect_records(diff_documents(old_df, new_df)))
    )
    actual.sort(key=lambda change: change["visit_id"])
    assert actual == compute_expected_changes(
        collect_records(old_df), collect_records(new_df)
    )
    assert rows_shuffled < 100


def test_batched_requests_return_same_pages_as_single_requests(
    spark, hospital_of, output
):
    page_params = [(2, None), (None, -9), (1, 4), (3, 9), (0, 1)]
    source = hospital_of(
        visits=[
            visit(-1),
            visit(1),
            visit(3, gc_visit_status=CANCELLED),
            visit(5),
            visit(9),
        ],
        chart_entries=[
            make_entry("note", n, visit_id=n, note_text="é😀") for n in (-1, 1, 1, 3)
        ],
        api_requests=[
            make_request(n, "extract/get", page_limit=limit, last_visit_id=cursor)
            for n, (limit, cursor) in enumerate(page_params)
        ],
    )
    assert sorted(extract_request_batch(spark, source, output).collect()) == [
        (0, True, None, 3, 2, 1, 2, 4),
        (1, True, None, 9, 5, 4, 3, 6),
        (2, True, None, 5, 1, 1, 0, 0),
        (3, True, None, 9, 0, 0, 0, 0),
        (4, False, "bad_limit", None, None, None, None, None),
    ]
    for request_id, (limit, cursor) in enumerate(page_params[:4]):
        expected_df = extract_page(spark, source, limit, cursor or 0).documents.orderBy(
            "visit_id"
        )
        assert (
            answered_page(spark, output, request_id).collect() == expected_df.collect()
        )
    assert answered_page(spark, output, 4).isEmpty()


def test_access_report_counts_request_once_per_patient_and_per_document(
    spark, hospital_of
):
    days = [datetime(2026, 9, day) for day in range(1, 6)]
    source = hospital_of(
        registrations=[{"registration_id": 1, "registration_no": "R", "mrn": 7}],
        visits=[
            visit(1, registration_id=1),
            visit(2, registration_id=1, mrn=8),
            visit(3),
            visit(4, mrn=9, gc_visit_status=CANCELLED),
        ],
        api_requests=[
            make_request(1, "extract/get", received_at=days[0], page_limit=-1),
            make_request(2, "extract/get", received_at=days[1]),
            make_request(3, "history/get", received_at=days[2], mrn=7),
            make_request(4, "history/get", received_at=days[3], mrn=7),
            make_request(
                5, "extract/get", received_at=days[4], last_visit_id=2, page_limit=5
            ),
        ],
    )
    assert sorted(patient_access_report(spark, source).collect()) == [
        (7, 2, 2, 2, 5, days[1], days[4]),
        (8, 2, 1, 1, 3, days[1], days[3]),
        (9, 0, 0, 0, 0, None, None),
    ]
