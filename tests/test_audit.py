"""Tests for the offending rows written by the integrity audit."""

import json

from chartspark.plans.quality.audit import source_integrity_audit
from chartspark.sources.outputs import Output
from tests.support.tables import make_entry, result, visit


def test_offending_rows_are_stored_for_each_failed_check(spark, hospital_of, output):
    source = hospital_of(
        registrations=[{"registration_id": 1, "registration_no": "R"}],
        visits=[visit(1, registration_id=1)],
        chart_entries=[
            make_entry("note", note_text="fine"),
            *[make_entry("note", 2, mrn=8, note_text="x")] * 3,
        ],
        lab_results=[result(item_id=None, text_value="x")],
    )
    counts = source_integrity_audit(spark, source, output).collect()
    assert len(counts) == 8
    assert ("line_without_header", 0, 0) in counts

    offending_rows = Output.under(spark, output, "offending_rows").read().collect()
    assert sorted(
        (row.check_name, row.relation, row.copies) for row in offending_rows
    ) == [
        ("entry_mrn_mismatch", "chart_entries", 3),
        ("repeated_entry", "chart_entries", 2),
        ("result_without_order", "lab_results", 1),
    ]
    rows_by_relation = {row.relation: json.loads(row.row) for row in offending_rows}
    timestamp_field = {"recorded_at": "2026-01-01T00:00:00.000000"}
    assert (
        rows_by_relation["chart_entries"]
        == make_entry("note", 2, mrn=8, note_text="x") | timestamp_field
    )
    assert (
        rows_by_relation["lab_results"]
        == {"charge_transaction_id": 1, "text_value": "x"} | timestamp_field
    )
