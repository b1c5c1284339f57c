"""Tests for patient history requests: argument validation, batch mode and JSON replies."""

import json
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col
from chartspark.operators.charts import Charts
from chartspark.operators.replies import fail_on_parse_error, flatten_replies
from chartspark.plans.history.batch import patient_history_batch
from chartspark.plans.history.export import patient_history_json_export
from chartspark.plans.history.request import HistoryRequest
from chartspark.plans.history.single import patient_history, patient_history_reply
from chartspark.statements import load_statement
from tests.support.compare import (
    assert_same_rows,
    collect_sorted_column,
    collect_records,
    run_sql,
)
from tests.support.odd_hospital import generate_edge_case_tables
from tests.support.tables import make_request, visit


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ({}, "give an mrn or a name"),
        (
            {"mrn": " ", "name": "  ", "date_from": "2026-01-01"},
            "give an mrn or a name",
        ),
        ({"mrn": 0}, "positive whole number"),
        ({"mrn": "7 OR 1=1"}, "positive whole number"),
        ({"mrn": 7, "date_from": "20260101"}, "yyyy-MM-dd"),
        ({"mrn": 7, "date_to": "2026-02-30"}, "day"),
        ({"name": "ani", "last_n": -1}, "must not be negative"),
    ],
)
def test_invalid_arguments_are_rejected_before_any_table_is_read(
    spark, arguments, message
):
    with pytest.raises(ValueError, match=message):
        patient_history(spark, "no such folder", **arguments)


def test_blank_arguments_are_normalized_to_none():
    request = HistoryRequest.checked(" 007 ", " ", "", date(2026, 1, 2), 0)
    assert request == HistoryRequest(7, None, None, date(2026, 1, 2), None)


def test_v1_and_v2_resolve_person_identity_differently(spark, hospital_of):
    person_keys = {1: {"mrn": 7}, 2: {"guest_id": 7}, 3: {"guest_id": 8}}
    source = hospital_of(
        persons=[
            {"kind": "patient", "person_id": 7, "full_name": "Budi"},
            {"kind": "guest", "person_id": 7, "full_name": "Ani"},
            {"kind": "guest", "person_id": 8, "full_name": "Dani"},
        ],
        registrations=[
            {"registration_id": n, "registration_no": "R", **person_keys[n]}
            for n in person_keys
        ],
        visits=[
            visit(1, registration_id=1, patient_name="Budi"),
            visit(2, registration_id=2, patient_name="Ani", mrn=None),
            visit(3, registration_id=3, patient_name="Dani", mrn=None),
        ],
    )

    def get_visit_ids(**kwargs):
        return collect_sorted_column(
            patient_history(spark, source, last_n=1, **kwargs), "visit_id"
        )

    assert get_visit_ids(name=" ANI ") == [2, 3]
    assert get_visit_ids(name="ani", mrn=7) == [1]
    assert get_visit_ids(name="ani", mrn=7, version=1) == [1, 3]


def test_batch_results_match_single_request_results(spark, hospital_of):
    args_by_request_id = {
        1: (99999, "ignored", "2025-06-02", "2026-03-01", 4),
        2: (None, "_n%", None, "2025-07-01", 0),
    }
    fields = ("mrn", "patient_name", "date_from", "date_to", "last_n_visits")
    requests = [
        make_request(n, "history/get", **dict(zip(fields, args)))
        for n, args in args_by_request_id.items()
    ]
    source = hospital_of(
        **generate_edge_case_tables(seed=2) | {"api_requests": requests}
    )
    batch_df = patient_history_batch(spark, source)
    for request_id, args in args_by_request_id.items():
        expected = patient_history(spark, source, *args).toArrow()
        assert expected.num_rows > 1
        assert_same_rows(
            batch_df.where(col("request_id") == request_id)[expected.column_names],
            expected,
        )


def test_single_reply_contains_all_matching_visits(spark, odd):
    filters = {"mrn": 99999, "date_from": "2025-01-01", "date_to": "2025-12-31"}
    expected = run_sql(
        f"{load_statement('patient_history_by_mrn')} ORDER BY doc_no", odd
    )["visit_id"]
    reply = json.loads(patient_history_reply(spark, odd, **filters).first().json_result)
    assert [document["VisitID"] for document in reply["Visits"]] == expected.to_pylist()
    assert patient_history_reply(spark, odd, name="no one").collect() == [([], 0, "[]")]


def test_exported_replies_contain_latest_documents_per_patient(spark, hospital_of):
    tables = generate_edge_case_tables(seed=3)
    mrns = [
        person["person_id"]
        for person in tables["persons"]
        if person["kind"] == "patient"
    ]
    requests = [
        make_request(mrn, "history/get", mrn=mrn, last_n_visits=5) for mrn in mrns
    ]
    source = hospital_of(**tables | {"api_requests": requests})
    batch_sql = (
        f"{load_statement('patient_history_batch')} WHERE doc_no > 0 ORDER BY doc_no"
    )
    expected = {mrn: [] for mrn in mrns}
    for record in collect_records(
        run_sql(batch_sql, source).drop_columns(["doc_no", "success"])
    ):
        expected[record.pop("request_id")].append(record)

    def normalize(value):
        if isinstance(value, dict):
            non_null = {key: item for key, item in value.items() if item is not None}
            return {
                key.replace("_", "").lower(): normalize(item)
                for key, item in non_null.items()
            }
        if isinstance(value, list):
            return list(map(normalize, value))
        return str(value) if isinstance(value, date) else value

    replies = collect_records(patient_history_json_export(spark, source))
    assert sorted(reply["mrn"] for reply in replies) == sorted(mrns)
    for reply in replies:
        documents = expected[reply["mrn"]]
        assert reply["visit_ids"] == [document["visit_id"] for document in documents]
        assert reply["section_count"] == sum(
            len(d["sections"] or []) for d in documents
        )
        assert "null" not in reply["json_result"]
        expected_payload = {"Visits": documents} if documents else []
        assert normalize(json.loads(reply["json_result"])) == normalize(
            expected_payload
        )

    combined_json = "".join(reply["json_result"] for reply in replies)
    expected_keys = (
        "Visits VisitID MRN GCVisitStatus DPJPName LOSInDay SourceID is_bpjs sections"
    )
    assert all(f'"{key}":' in combined_json for key in expected_keys.split())


def test_parse_errors_are_reported_for_malformed_but_not_empty_replies(spark):
    # The replies are synthetic, and most are intentionally malformed.
    valid_json = '{"Visits":[{"VisitID":4}]}'
    cases = [
        ("v2", valid_json, [None]),
        ("v1", ' { "Visits" : [ ] } ', []),
        ("v2", "[]", []),
        ("extract", None, []),
        ("v2", valid_json[:-1], ["malformed_reply"]),
        ("v2", valid_json + " and more", ["malformed_reply"]),
        ("v2", "", ["malformed_reply"]),
        ("v2", "{}", ["malformed_reply"]),
        ("v2", '{"Visits":[{"VisitID":4,"LOSInDay":"many"}]}', ["malformed_reply"]),
        ("extract", valid_json, ["malformed_reply"]),
        ("extract", '[{"visit_id":4},{"mrn":7}]', [None, "malformed_reply"]),
        ("v3", valid_json, ["unknown_profile"]),
    ]
    replies_df = spark.createDataFrame(
        [
            (case_id, profile, payload)
            for case_id, (profile, payload, _) in enumerate(cases)
        ],
        "number int, profile string, json_result string",
    )
    visits_df = flatten_replies(replies_df)
    actual = collect_records(
        visits_df.select("number", "parse_error").orderBy("parse_error")
    )
    for case_id, (_, payload, expected_errors) in enumerate(cases):
        assert [
            row["parse_error"] for row in actual if row["number"] == case_id
        ] == expected_errors, payload
    with pytest.raises(SparkRuntimeException, match="cannot read a stored reply"):
        fail_on_parse_error(visits_df).select("visit_id").collect()
