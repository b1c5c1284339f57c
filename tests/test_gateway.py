"""Tests for point lookups and the side outputs of the gateway request jobs."""

import pytest

from chartspark.operators.keyed_changes import apply_outcomes, replay_changes
from chartspark.plans.gateway import lookups
from chartspark.plans.gateway.settings import change_one_setting, apply_settings_changes
from chartspark.plans.gateway.validation import validate_api_requests
from chartspark.sources.outputs import Output
from tests.support.compare import (
    collect_sorted_column,
    collect_records,
    read_job_report,
)
from tests.support.tables import CANCELLED, make_request, visit

SETTINGS = [
    {"healthcare_id": "001", "parameter_code": code, "parameter_value": "old"}
    for code in "ABC"
]


def make_change_request(
    request_id: int, action: str, code: str, value: str | None = None
) -> dict:
    key = {"healthcare_id": "001", "parameter_code": code}
    return make_request(request_id, f"settings/{action}", parameter_value=value, **key)


def test_point_lookups_return_matching_rows(spark, hospital_of):
    source = hospital_of(
        item_master=[
            {"item_id": item_id, "gc_item_type": "X001^002", "is_deleted": is_deleted}
            for item_id, is_deleted in enumerate([False, True, None])
        ],
        setting_parameters=SETTINGS,
        registrations=[
            {"registration_id": n, "registration_no": f"R{n}"} for n in (1, 2)
        ],
        visits=[
            visit(6, registration_id=1, gc_visit_status=CANCELLED),
            visit(5, registration_id=1),
        ],
    )
    assert collect_sorted_column(
        lookups.catalog_items(spark, source, " OBAT\n"), "item_id"
    ) == [0]
    for codes, expected in (
        (["C", "A", "A", "Z"], ["A", "C"]),
        ("B", ["B"]),
        ("AB", []),
    ):
        settings_df = lookups.facility_settings(spark, source, "001", codes)
        assert collect_sorted_column(settings_df, "parameter_code") == expected
    for registration_id, expected in ((1, [[5, 6]]), (2, [[]]), (3, [])):
        rows = collect_records(lookups.registration(spark, source, registration_id))
        assert [
            [v["visit_id"] for v in row["consult_visits"]] for row in rows
        ] == expected


@pytest.mark.parametrize(
    ("lookup", "arguments"),
    [
        (lookups.catalog_items, [None]),
        (lookups.catalog_items, ["drugs"]),
        (lookups.facility_settings, [" ", ["A"]]),
        (lookups.facility_settings, ["001", []]),
        (lookups.registration, [0]),
    ],
)
def test_point_lookups_reject_invalid_arguments(spark, odd, lookup, arguments):
    with pytest.raises(ValueError):
        lookup(spark, odd, *arguments)


def test_rejected_requests_are_written_with_original_fields(spark, hospital_of, output):
    requests = [
        make_request(1, "extract/get"),
        make_request(2, "extract/get", page_limit=-3),
        make_request(3, "x"),
    ]
    validate_api_requests(spark, hospital_of(api_requests=requests), output)
    rejected_df = Output.under(spark, output, "rejected").read()
    assert sorted(
        rejected_df["request_id", "status_code", "error_code", "page_limit"].collect()
    ) == [
        (2, 400, "bad_limit", -3),
        (3, 404, "unknown_endpoint", None),
    ]


def test_settings_changes_write_table_outcomes_and_affected_row_count(
    spark, hospital_of, output
):
    requests = [
        make_change_request(1, "insert", "A", "refused"),
        make_change_request(2, "delete", "A"),
        make_change_request(3, "update", "A", "refused"),
        make_change_request(4, "insert", "A", "again"),
        make_change_request(5, "update", "B", None),
        make_change_request(6, "insert", ""),
    ]
    source = hospital_of(setting_parameters=SETTINGS, api_requests=requests)
    assert apply_settings_changes(spark, source, output).rows_affected == 2
    assert read_job_report(output, "settings") == {"rows_affected": 2}
    assert sorted(Output.under(spark, output, "settings").read().collect()) == [
        ("001", "A", "again", 4),
        ("001", "B", None, 5),
        ("001", "C", "old", None),
    ]
    outcomes_df = Output.under(spark, output, "outcomes").read().orderBy("request_id")
    assert outcomes_df["outcome", "reason"].collect() == [
        ("duplicate_key", None),
        ("applied", None),
        ("not_found", None),
        ("applied", None),
        ("applied", None),
        ("rejected", "missing_parameter_code"),
    ]


def test_single_setting_changes_persist_between_calls(spark, hospital_of, output):
    source = hospital_of(setting_parameters=SETTINGS)

    def apply_change(action: str, value: str | None = None) -> tuple:
        outcome_df = change_one_setting(
            spark, source, output, action, "002", "A", value
        )
        return outcome_df["outcome", "value_before", "value_after"].first()

    assert apply_change("insert", "new") == ("applied", None, "new")
    assert apply_change("insert", "again") == ("duplicate_key", "new", "new")
    assert apply_change("delete") == ("applied", "new", None)
    with pytest.raises(ValueError, match="action must be"):
        apply_change("get")


def test_change_replay_supports_any_keyed_table_and_partial_updates(spark):
    existing_rows = [(1, "a", "kept"), (2, "b", "lost")]
    target_df = spark.createDataFrame(existing_rows, "id int, x string, y string")
    changes_df = spark.createDataFrame(
        [
            (1, "update", 1, "A"),
            (2, "delete", 2, None),
            (3, "insert", 2, "B"),
            (4, "drop", 1, ""),
        ],
        "step int, action string, id int, x string",
    )
    outcomes_df = replay_changes(target_df, changes_df, ["id"], ["step"])
    assert collect_sorted_column(outcomes_df, "reason") == [
        None,
        None,
        None,
        "unknown_action",
    ]
    updated_df = apply_outcomes(target_df, outcomes_df, ["id"], ["step"])
    assert sorted(updated_df.collect()) == [(1, "A", "kept", 1), (2, "B", None, 3)]
