"""Tests for cohort selection against hand-computed results."""

from datetime import date, timedelta

import pytest
from chartspark.plans.clinical.cohort import select_patient_cohort
from chartspark.plans.extract.documents import read_extract
from chartspark.statements import load_statement
from tests.support.compare import assert_matches_sql, read_job_report
from tests.support.tables import (
    CANCELLED,
    make_entry,
    order,
    result,
    visit,
    write_hospital_tables,
)

# mrn -> (age, abnormal result day offset, inpatient stay day offset, expected failed criterion)
PATIENTS = {
    1: (18, -30, 0, None),
    2: (18, 90, -366, None),
    3: (17, 91, -1, "adult"),
    4: (None, 0, 5, "adult"),
    5: (40, -31, 5, "abnormal_lab"),
    6: (40, 91, -1, "abnormal_lab"),
    7: (40, 0, -1, "no_prior_stay"),
    8: (40, 0, -365, "no_prior_stay"),
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    table_names = (
        "visits",
        "registrations",
        "chart_entries",
        "exam_orders",
        "lab_results",
    )
    visits, registrations, entries, orders, results = tables = [[] for _ in table_names]
    for mrn, (age, result_offset, stay_offset, _) in PATIENTS.items():
        index_visit_id = 10 * mrn
        for visit_id, offset in enumerate(
            (0, 0, result_offset, stay_offset, -3), index_visit_id
        ):
            visit_date = date(2026, 3, 1) + timedelta(offset)
            visits.append(
                visit(
                    visit_id, mrn=mrn, visit_date=visit_date, registration_id=visit_id
                )
            )
            age_at_visit = age if visit_id == index_visit_id else 50
            registrations.append(
                {"registration_id": visit_id, "age_in_year": age_at_visit}
            )
        visits[-2]["department_id"] = "INPATIENT"
        visits[-1] |= {"department_id": "INPATIENT", "gc_visit_status": CANCELLED}
        for visit_id in (
            index_visit_id,
            index_visit_id,
            index_visit_id + 1,
            index_visit_id + 4,
        ):
            entries += [
                make_entry(
                    "diagnosis",
                    visit_id,
                    visit_id=visit_id,
                    diagnose_name="Kencing manis",
                )
            ]
        orders.append(order("lab", mrn, visit_id=index_visit_id + 2))
        results.append(result(mrn, result_flag="H"))
    return write_hospital_tables(
        tmp_path_factory.mktemp("cohort"), **dict(zip(table_names, tables))
    )


def test_windows_are_inclusive_and_only_members_are_exported(spark, source, output):
    actual = select_patient_cohort(spark, source, output).orderBy("mrn").collect()
    index_date = date(2026, 3, 1)
    assert actual == [
        (mrn, 10 * mrn, index_date, not case[3], case[3])
        for mrn, case in PATIENTS.items()
    ]
    expected_sql = f"{load_statement('extract_visit_documents')} WHERE mrn IN (1, 2)"
    assert_matches_sql(read_extract(spark, output), expected_sql, source)
    exclusion_counts = {"adult": 2, "abnormal_lab": 2, "no_prior_stay": 2}
    assert read_job_report(output, "cohort") == {
        "members": 2,
        "turned_away": exclusion_counts,
    }


@pytest.mark.parametrize(
    ("mistake", "message"),
    [
        ({"relation": "persons"}, "unknown relation"),
        ({"where": {"raw": "true"}}, "trusted"),
        ({"days": [5, 1]}, "first and a last day"),
        ({"dayz": [1, 5]}, "not a criterion"),
        ({"name": "index"}, "different names"),
    ],
)
def test_rejects_invalid_criteria(spark, source, mistake, message):
    criterion = {"name": "mine", "relation": "visits"} | mistake
    with pytest.raises(ValueError, match=message):
        select_patient_cohort(spark, source, criteria=[criterion])
