"""Test reports and lookups on small datasets against hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

from chartspark.plans.clinical import laboratory, patients, vitals
from chartspark.plans.extract import documents, polling
from chartspark.plans.gateway import lookups
from chartspark.plans.history.visits import (
    last_visits_per_person,
    past_history_with_vitals,
)
from chartspark.plans.logs import latency, reports
from chartspark.plans.quality.records import documentation_completeness
from chartspark.plans.sections.tables import section_complaint_fallback
from chartspark.plans.utilization import volumes, wards
from tests.support.tables import (
    CANCELLED,
    HELD,
    make_entry,
    make_line,
    order,
    make_request,
    result,
    visit,
)

LOG_TIMESTAMP = "[2026-09-05T01:00:00.000Z]"


def rows(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default), sorted by those columns from left to right."""
    selected_df = df.select(*columns) if columns else df
    return selected_df.orderBy(*selected_df.columns).collect()


def make_date(day: int, month: int = 1) -> date:
    return date(2026, month, day)


def make_log_rows(file_name: str, *lines: str) -> list[dict]:
    file_fields = {"host_name": "gw", "file_name": file_name}
    return [
        file_fields | {"line_no": n, "line_text": text}
        for n, text in enumerate(lines, 1)
    ]


def test_legacy_documents_and_parts(spark, hospital_of):
    source = hospital_of(
        visits=[
            visit(1, discharge_date=make_date(3), discharge_condition="Sembuh"),
            *map(visit, (2, 552)),
        ],
        chart_entries=[
            make_entry("procedure", n, visit_id=n, procedure_name="EKG")
            for n in (1, 552)
        ],
    )
    discharge_text = "Kondisi Keluar: Sembuh | Cara Keluar: "
    legacy_df = documents.extract_documents_legacy(spark, source)
    assert rows(legacy_df, "visit_id", "sections.section_text") == [
        (1, ["Kondisi Keluar: Sembuh", discharge_text]),
        (2, None),
        (552, ["EKG: "]),
    ]
    parts_df = documents.extract_document_parts(spark, source, sections_per_part=1)
    assert rows(parts_df, "visit_id", "part_no", "sections.section_text") == [
        (1, 1, [discharge_text]),
        (1, 2, ["EKG: "]),
        (2, 1, None),
        (552, 1, ["EKG: "]),
    ]


def test_visit_is_missed_only_if_earlier_poll_advanced_cursor_past_it(
    spark, hospital_of
):
    recorded_times = {5: (8, 10), 4: (8, 50), 3: (9, 5), 6: (9, 6)}
    visits = [
        visit(n, recorded_at=datetime(2026, 1, 1, *time))
        for n, time in recorded_times.items()
    ]
    missed_df = polling.visits_missed_by_cursor(spark, hospital_of(visits=visits))
    assert rows(missed_df, "visit_id", "missed_at", "cursor") == [
        (3, datetime(2026, 1, 1, 10), 5)
    ]


def test_falls_back_to_subjective_note_only_without_active_complaint(
    spark, hospital_of
):
    note_fields = {
        "gc_patient_note_type": "X011^007",
        "note_text": " pusing ",
        "created_by_name": "Ana",
    }
    source = hospital_of(
        visits=[visit(1), visit(2)],
        chart_entries=[
            make_entry("complaint", 1, is_deleted=True),
            make_entry("complaint", 2, visit_id=2),
            *(make_entry("note", n, visit_id=n, **note_fields) for n in (1, 2)),
        ],
    )
    sections_df = section_complaint_fallback(spark, source)
    actual = rows(sections_df, "visit_id", "author_name", "section_text")
    assert actual == [(1, " (Entried By: Ana)", " pusing ")]


def test_last_visits_ranking_and_independent_history_and_vitals_arrays(
    spark, hospital_of
):
    visit_times = {1: "10:00", 2: "9:00", 3: None, 4: None}
    source = hospital_of(
        registrations=[{"registration_id": 1, "registration_no": "R", "guest_id": 7}],
        visits=[
            *(
                visit(n, registration_id=1, visit_time=time)
                for n, time in visit_times.items()
            ),
            visit(
                5,
                registration_id=1,
                visit_date=make_date(9),
                gc_visit_status=CANCELLED,
                mrn=None,
            ),
        ],
        chart_entries=[
            *[make_entry("vitals")] * 2,
            *(make_entry("past_medical", n) for n in (2, 1, 2)),
        ],
        detail_lines=[
            make_line("vitals", vital_sign_value=value) for value in ("9", "80", "80")
        ],
    )
    ranked_visits = rows(
        last_visits_per_person(spark, source), "visit_rank", "visit_id", "person_key"
    )
    assert ranked_visits == [(1, 2, "GUEST-7"), (2, 1, "GUEST-7"), (3, 4, "GUEST-7")]
    columns = "visit_id", "past_medical.entry_id", "vital_signs.vital_sign_value"
    assert rows(past_history_with_vitals(spark, source), *columns) == [
        (1, [1, 2], ["80", "80", "9"]),
        *((n, [], []) for n in (2, 3, 4)),
    ]


def test_catalog_settings_and_registration_lookups(spark, hospital_of):
    setting_key = {"healthcare_id": "001", "parameter_code": "A"}
    source = hospital_of(
        item_master=[
            {
                "item_id": n,
                "gc_item_type": "X001^002",
                "item_name": "Amox",
                "is_deleted": is_deleted,
            }
            for n, is_deleted in enumerate([False, None, True])
        ],
        setting_parameters=[setting_key | {"parameter_value": "on"}],
        visits=[
            visit(2, registration_id=4, gc_visit_status=CANCELLED),
            visit(1, registration_id=4),
        ],
        api_requests=[
            make_request(1, "catalog/list", item_type="\tOBAT "),
            make_request(2, "catalog/list", item_type="gizi"),
            make_request(3, "catalog/list", item_type="pills"),
            make_request(
                4,
                "settings/list",
                healthcare_id="001",
                parameter_codes=["A", None, "A", "a"],
            ),
            make_request(5, "settings/list", healthcare_id=" ", parameter_codes=[]),
            make_request(6, "settings/get", **setting_key),
            make_request(7, "settings/get", healthcare_id="001", parameter_code="A "),
            make_request(8, "registration/get", registration_id=4),
            make_request(9, "registration/get", registration_id=0),
        ],
    )
    assert rows(lookups.list_catalog_items(spark, source)) == [
        (1, None, "X001^002", [(0, "Amox")]),
        (2, None, "X001^009", []),
        (3, "invalid_item_type", None, None),
    ]
    list_responses = rows(lookups.list_settings(spark, source))
    assert list_responses == [
        (4, None, [("A", "on")]),
        (5, "missing_healthcare_id", None),
    ]
    get_responses = rows(lookups.get_settings(spark, source))
    assert get_responses == [
        (6, "001", "A", None, True, "on"),
        (7, "001", "A ", None, False, None),
    ]
    assert rows(lookups.registration_with_visits(spark, source)) == [
        (
            8,
            4,
            None,
            None,
            [
                (1, make_date(2), HELD, None, None),
                (2, make_date(2), CANCELLED, None, None),
            ],
        ),
        (9, 0, "missing_registration_id", None, None),
    ]


def test_log_reports(spark, hospital_of):
    error_lines = (
        f"{LOG_TIMESTAMP} [ERROR] lost",
        "  at f",
        "",
        f"{LOG_TIMESTAMP} [ERROR] again",
        "[2026-09",
    )
    response_lines = (
        f"{LOG_TIMESTAMP} [INFO] answered history/get in {ms} ms"
        for ms in (40, 10, 10, 900)
    )
    source = hospital_of(
        service_logs=[
            *make_log_rows("api.err.log", *error_lines),
            *make_log_rows("api.err-20260904T000000.000.log", "  at g"),
            *make_log_rows("mcp.err.log", "early", ""),
            *make_log_rows(
                "api.out.log", *response_lines, "answered history/get in 5 ms"
            ),
        ]
    )
    assert rows(reports.last_error_per_service(spark, source)) == [
        ("gw", "api", 5, "[2026-09")
    ]
    incidents_df = reports.log_error_incidents(spark, source)
    assert rows(incidents_df, "line_no", "message", "trace_lines", "stack_trace") == [
        (1, "lost", 2, "  at f\n"),
        (4, "again", 1, "[2026-09"),
    ]
    latency_stats = rows(latency.endpoint_latency(spark, source))
    assert latency_stats == [
        ("api", "history/get", make_date(5, 9), 4, 10, 900, 900, 900)
    ]


def test_laboratory_reports(spark, hospital_of):
    source = hospital_of(
        visits=[visit(1)],
        exam_orders=[
            *(
                order("lab", n, transaction_date=make_date(10 * n, 9))
                for n in (1, 2, 2, 3)
            ),
            order("lab", 4, transaction_date=make_date(1, 9), is_deleted=True),
            order("imaging", 5, transaction_date=make_date(28, 9)),
        ],
        imaging_headers=[{"result_id": 1, "charge_transaction_id": 5}],
        lab_results=[
            result(
                1, fraction_name="Hb", metric_result_value=Decimal(12), result_flag="n "
            ),
            *[
                result(
                    2,
                    fraction_name="Hb",
                    metric_result_value=Decimal(9),
                    result_flag="",
                )
            ]
            * 2,
        ],
    )
    rates = rows(laboratory.abnormal_lab_rates(spark, source))
    assert rates == [(1, make_date(1, 9), None, 3, 2, 1, 0.5)]
    assert rows(laboratory.lab_result_trends(spark, source)) == [
        (7, 1, "Hb", make_date(10, 9), 1, 12, None, None, None),
        (7, 1, "Hb", make_date(20, 9), 2, 9, 12, -3, 10),
    ]
    assert rows(laboratory.pending_exam_orders(spark, source)) == [
        ("imaging", 5, 1, 1, make_date(28, 9), 2),
        ("lab", 3, 1, 1, make_date(30, 9), 0),
    ]


def test_patient_reports(spark, hospital_of):
    diagnoses = [(1, " Flu"), (1, "flu"), (2, "FLU"), (2, "asma"), (3, "stroke")]
    source = hospital_of(
        persons=[
            {"kind": "patient", "person_id": mrn, "full_name": "Ana"} for mrn in (7, 8)
        ],
        visits=[
            visit(
                n,
                visit_date=make_date(n),
                service_unit_name="Poli",
                gc_visit_status=status,
            )
            for n, status in enumerate([HELD, HELD, CANCELLED], 1)
        ],
        chart_entries=[
            *(
                make_entry("diagnosis", n, visit_id=v, diagnose_name=d)
                for n, (v, d) in enumerate(diagnoses)
            ),
            make_entry("allergy", 1, visit_id=None, allergen="Udang ", is_deleted=None),
            make_entry("allergy", 2, visit_id=None, allergen="-"),
        ],
    )
    assert rows(patients.patient_summary(spark, source)) == [
        (
            7,
            "Ana",
            2,
            0,
            make_date(1),
            make_date(2),
            ["FLU", "Flu", "asma", "flu"],
            ["Udang"],
        ),
        (8, "Ana", 0, 0, None, None, [], []),
    ]
    top_diagnoses = rows(patients.top_diagnoses_per_unit(spark, source))
    assert top_diagnoses == [
        ("Poli", 2026, 1, "flu", 2, 1),
        ("Poli", 2026, 2, "asma", 1, 1),
    ]


def test_latest_vital_signs_and_completeness(spark, hospital_of):
    readings = [
        (1, "Nadi", "80"),
        (1, "Suhu", "panas"),
        (2, "Nadi", "99"),
        (2, "Suhu", "36,5"),
    ]
    source = hospital_of(
        visits=[visit(1), visit(2)],
        chart_entries=[
            make_entry("vitals", 1, entry_date=make_date(2), entry_time="10:00"),
            make_entry("vitals", 2, entry_date=make_date(2), entry_time="9:00"),
            make_entry("vitals", 3, visit_id=2),
            make_entry("complaint"),
            make_entry("diagnosis"),
            make_entry("note", note_text="ok", gc_paramedic_master_type="X019^001"),
        ],
        detail_lines=[
            make_line(
                "vitals", parent_id, vital_sign_label=label, vital_sign_value=value
            )
            for parent_id, label, value in readings
        ],
    )
    assert rows(vitals.latest_vital_signs(spark, source)) == [
        (1, 80, 36.5, *[None] * 4)
    ]
    completeness = rows(documentation_completeness(spark, source))
    assert completeness == [("UNKNOWN", make_date(1), 2, 1, 1, 1, 1, 1, 0.5)]


def test_utilization_reports(spark, hospital_of):
    inpatient = {"department_id": "INPATIENT"}
    insured = {
        "business_partner_name": "bpjs kesehatan pusat",
        "customer_type": "BPJS ",
    }
    source = hospital_of(
        visits=[
            visit(
                1,
                registration_no="A",
                discharge_date=make_date(3),
                los_in_day=1,
                **inpatient,
                **insured,
            ),
            visit(
                2,
                registration_no="B",
                discharge_date=make_date(4),
                los_in_day=4,
                **inpatient,
            ),
            visit(
                3,
                mrn=None,
                discharge_date=make_date(1),
                date_of_death=make_date(1),
                los_in_day=-1,
                **inpatient,
            ),
            visit(4, registration_no="A", visit_date=None),
            visit(5, visit_date=make_date(3), **inpatient),
        ]
    )
    assert rows(volumes.visit_payer_mix(spark, source)) == [
        (0, "2026-01", "INPATIENT", 4, 1, 1, 1, 0.5),
        (0, "UNKNOWN", "UNKNOWN", 1, 0, 1, 1, 1.0),
        (1, "2026-01", "ALL", 4, 1, 1, 1, 0.5),
        (1, "UNKNOWN", "ALL", 1, 0, 1, 1, 1.0),
        (2, "ALL", "ALL", 5, 1, 1, 2, 2 / 3),
    ]
    census = {
        row[1]: row[2:] for row in wards.daily_inpatient_census(spark, source).collect()
    }
    assert [census[make_date(n)] for n in (1, 2, 3, 4)] == [
        (0, 0, 0),
        (2, 0, 2),
        (1, 1, 2),
        (0, 1, 1),
    ]
    assert (len(census), census[make_date(30, 9)]) == (730, (0, 0, 1))
    assert rows(wards.discharge_outcomes(spark, source)) == [
        ("UNKNOWN", make_date(1), 3, 1, 2.5, 2.5, 4)
    ]
