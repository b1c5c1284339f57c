"""Evaluate the models on holdout visits and check that features do not leak future data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path
from random import Random
from statistics import mean

import pytest

from chartspark import Hospital
from chartspark.models import max_score
from chartspark.models.diagnosis import suggest_diagnosis
from chartspark.models.length_of_stay import (
    DEFAULT_LENGTH_OF_STAY_DAYS,
    admission_facts,
    predict_length_of_stay,
)
from chartspark.models.readmission import (
    DEFAULT_READMISSION_RISK,
    discharge_facts,
    predict_readmission,
)
from chartspark.models.segments import segment_patients
from chartspark.statements import load_statement
from tests.support.compare import (
    assert_same_rows,
    collect_records,
    read_job_report,
    run_sql,
)
from tests.support.tables import make_entry, visit, write_hospital_tables

STAYS_SQL_FRAGMENT = """
    FROM visits WHERE department_id = 'INPATIENT' AND gc_visit_status <> 'X020^006'
    AND los_in_day >= 0
"""
HOLDOUT_STAYS_SQL = (
    f"SELECT visit_id, los_in_day {STAYS_SQL_FRAGMENT} AND visit_date >= '2026-04-01'"
)
HOLDOUT_DISCHARGES_SQL = f"""
    SELECT visit_id, is_readmitted FROM ({load_statement("readmissions_within_30_days")})
    WHERE mrn <> 99999 AND discharge_date BETWEEN '2026-04-01' AND '2026-08-31'
"""
HOLDOUT_COMPLAINTS_SQL = """
    SELECT visit_id, arg_min(trim(diagnose_name, ' '), entry_id) FILTER (
        kind = 'diagnosis' AND gc_diagnose_type = 'X029^001' AND trim(diagnose_name, ' ') <> '')
    FROM visits JOIN chart_entries USING (visit_id)
    WHERE gc_visit_status <> 'X020^006' AND visit_date >= '2026-04-01' AND NOT is_deleted
    GROUP BY visit_id HAVING bool_or(kind = 'complaint')
"""


def test_length_of_stay_beats_median_baseline(spark, samples, output):
    source = str(samples / "sf0.1")
    stays = predict_length_of_stay(spark, source, output).collect()
    train_median = run_sql(
        f"SELECT median(los_in_day) {STAYS_SQL_FRAGMENT} AND visit_date < '2026-04-01'",
        source,
    )
    mae = mean(abs(stay.los_in_day - stay.predicted_days) for stay in stays)
    baseline_mae = mean(
        abs(stay.los_in_day - train_median[0][0].as_py()) for stay in stays
    )
    assert mae < 0.7 * baseline_mae
    metrics = read_job_report(output, "predictions")
    assert list(metrics.values()) == pytest.approx([len(stays), mae, baseline_mae])


def test_readmission_auc_exceeds_threshold(spark, samples, output):
    stays = predict_readmission(spark, str(samples / "sf0.1"), output).collect()
    neg_scores = sorted(stay.risk for stay in stays if not stay.is_readmitted)
    pos_scores = [stay.risk for stay in stays if stay.is_readmitted]
    auc = (
        mean(
            bisect_left(neg_scores, r) + bisect_right(neg_scores, r) for r in pos_scores
        )
        / 2
        / len(neg_scores)
    )
    assert auc > 0.68
    assert read_job_report(output, "predictions")["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_diagnosis_accuracy_exceeds_threshold(spark, samples, output):
    visits = suggest_diagnosis(spark, str(samples / "sf0.1"), output).collect()
    accuracy = mean(
        v.suggested_diagnosis == v.coded_diagnosis for v in visits if v.coded_diagnosis
    )
    assert accuracy > 0.65
    assert read_job_report(output, "predictions")["accuracy"] == pytest.approx(accuracy)


@pytest.mark.parametrize(
    ("job", "cases", "is_sound"),
    [
        (predict_length_of_stay, HOLDOUT_STAYS_SQL, lambda days: 0 <= days < math.inf),
        (predict_readmission, HOLDOUT_DISCHARGES_SQL, lambda risk: 0 <= risk <= 1),
        (
            suggest_diagnosis,
            HOLDOUT_COMPLAINTS_SQL,
            lambda name: name and name == name.strip(" "),
        ),
    ],
    ids=["length of stay", "readmission", "diagnosis"],
)
def test_every_holdout_row_gets_valid_prediction_on_edge_case_data(
    spark, odd, job, cases, is_sound
):
    predictions = job(spark, odd).toArrow()
    assert predictions.num_rows > 0
    assert_same_rows(predictions.select([0, 1]), run_sql(cases, odd))
    assert all(map(is_sound, predictions[2].to_pylist()))


def test_models_generalize_synthetic_pattern_to_holdout_stays(spark, hospital_of):
    # Synthetic data: stroke patients are urgent, stay nine days and are readmitted; flu patients
    # stay two days and are not readmitted.
    tables = {"visits": [], "registrations": [], "chart_entries": []}
    for visit_id in range(1, 121):
        is_stroke = visit_id % 2 == 0
        admit_date = date(2026, 1 if visit_id <= 100 else 5, 1)
        days, complaint, diagnosis = (
            (9, "bicara pelo", "Stroke") if is_stroke else (2, "pilek", "Flu")
        )
        stay = {
            "mrn": visit_id,
            "department_id": "INPATIENT",
            "registration_id": visit_id,
        }
        discharge = {"discharge_date": admit_date + timedelta(days), "los_in_day": days}
        tables["visits"].append(
            visit(visit_id, visit_date=admit_date, **stay, **discharge)
        )
        if is_stroke:
            tables["visits"].append(
                visit(-visit_id, visit_date=admit_date + timedelta(20), **stay)
            )
        if visit_id % 5:
            registration = {
                "registration_no": "R",
                "gc_triage": "urgent" if is_stroke else None,
            }
            tables["registrations"].append(
                {"registration_id": visit_id, **registration}
            )
        primary_diagnosis = {
            "gc_diagnose_type": "X029^001",
            "diagnose_name": f" {diagnosis}",
        }
        tables["chart_entries"] += [
            *[
                make_entry(
                    "complaint",
                    visit_id,
                    visit_id=visit_id,
                    hpi_summary=complaint.upper(),
                )
            ]
            * 2,
            make_entry("diagnosis", visit_id, visit_id=visit_id, **primary_diagnosis),
        ]
    source = hospital_of(**tables)

    stays = predict_length_of_stay(spark, source).collect()
    assert [round(stay.predicted_days) for stay in stays] == [
        stay.los_in_day for stay in stays
    ]
    discharges = predict_readmission(spark, source).collect()
    assert all((stay.risk > 0.5) == stay.is_readmitted for stay in discharges)
    visits = suggest_diagnosis(spark, source).collect()
    assert all(v.suggested_diagnosis == v.coded_diagnosis for v in visits)
    assert len(stays) == len(discharges) == len(visits) == 20


def test_saved_model_scores_new_data_without_retraining(
    spark, odd, hospital_of, output
):
    source = hospital_of(visits=[visit(1, department_id="INPATIENT", los_in_day=1)])
    with pytest.raises(FileNotFoundError):
        predict_length_of_stay(spark, source, output, "2026-01-01", reuse_model=True)
    predict_length_of_stay(spark, odd, output)
    scored_df = predict_length_of_stay(
        spark, source, output, "2026-01-01", reuse_model=True
    )
    assert scored_df.first().predicted_days >= 0
    assert [version.name for version in Path(output, "model").iterdir()] == ["v000001"]


@pytest.fixture
def proposals(monkeypatch) -> list[int]:
    """Record the row count of each join between complaint words and co-occurring diagnoses."""
    row_counts = []
    original_join = max_score.paired_join

    def join_spy(*args):
        row_counts.append((joined_df := original_join(*args)).count())
        return joined_df

    monkeypatch.setattr(max_score, "paired_join", join_spy)
    return row_counts


def test_diagnosis_model_handles_high_cardinality_labels_and_vocabulary(
    spark, hospital_of, proposals
):
    visits, entries = [], []
    for visit_id in range(4001):
        label, is_holdout = visit_id % 2000, visit_id >= 2000
        words = [f"w{label}x{n}" for n in range(6)] if visit_id < 4000 else ["unheard"]
        primary_diagnosis = {
            "gc_diagnose_type": "X029^001",
            "diagnose_name": f"D{label}",
        }
        visits.append(visit(visit_id, visit_date=date(2026, 5 if is_holdout else 1, 1)))
        common_words = ["sakit", "sejak", "kemarin"] if visit_id < 4000 else []
        complaint = " ".join(common_words + (words[-1:] if is_holdout else words))
        entries.append(
            make_entry("complaint", visit_id, visit_id=visit_id, hpi_summary=complaint)
        )
        entries.append(
            make_entry("diagnosis", visit_id, visit_id=visit_id, **primary_diagnosis)
        )
    predictions = suggest_diagnosis(
        spark, hospital_of(visits=visits, chart_entries=entries)
    ).collect()
    assert (
        sum(row.suggested_diagnosis == row.coded_diagnosis for row in predictions)
        == 2001
    )
    # Only the visit with no in-vocabulary words produces a tie across all diagnoses.
    assert sum(proposals) <= 2000 + 2000


def make_complaint_tables(texts: list[str], labels: list[str]) -> dict[str, list[dict]]:
    """Build tables with one visit per text, dating unlabeled visits in the holdout period."""
    visit_dates = (
        date(2026, 1 if n < len(labels) else 5, 1) for n in range(len(texts))
    )
    entries = [
        make_entry("complaint", n, visit_id=n, hpi_summary=text)
        for n, text in enumerate(texts)
    ]
    for visit_id, label in enumerate(labels):
        primary_diagnosis = {"gc_diagnose_type": "X029^001", "diagnose_name": label}
        entries.append(
            make_entry("diagnosis", visit_id, visit_id=visit_id, **primary_diagnosis)
        )
    visits = [
        visit(visit_id, visit_date=day) for visit_id, day in enumerate(visit_dates)
    ]
    return {"visits": visits, "chart_entries": entries}


def test_suggestions_match_exhaustive_naive_bayes(spark, hospital_of, proposals):
    rng = Random(1)
    class_ids = rng.choices(range(300), [1 / (n + 1) for n in range(300)], k=3400)
    examples = [
        {f"common{rng.randrange(8)}" for _ in range(4)}
        | {f"w{3 * class_id + rng.randrange(9)}" for _ in range(rng.randrange(5))}
        for class_id in class_ids
    ]
    labels = [f"D{class_id}" for class_id in class_ids[:3000]]
    priors = Counter(labels)
    counts = defaultdict(Counter)
    vocabulary = set().union(*examples[:3000])
    for label, words in zip(labels, examples):
        counts[label].update(words)

    def neg_log_posterior(label: str, words: set[str]) -> float:
        total = counts[label].total() + len(vocabulary) + 1
        likelihoods = ((counts[label][word] + 1) / total for word in words & vocabulary)
        return round(-sum(map(math.log, [priors[label], *likelihoods])), 9)

    source = hospital_of(**make_complaint_tables(list(map(" ".join, examples)), labels))
    predictions = suggest_diagnosis(spark, source).orderBy("visit_id").collect()
    expected = [
        min((neg_log_posterior(name, words), name) for name in priors)[1]
        for words in examples[3000:]
    ]
    assert [row.suggested_diagnosis for row in predictions] == expected
    assert sum(proposals) < 20 * len(expected)


def test_non_latin_tokens_affect_predictions(spark, hospital_of):
    tables = make_complaint_tables(
        ["кашель", "头痛", "头痛", "КАШЕЛЬ"], ["Batuk", "Sakit kepala"]
    )
    for stay, days in zip(tables["visits"], (1, 20, 0, 0)):
        stay |= {"department_id": "INPATIENT", "los_in_day": days}
    source = hospital_of(**tables)
    predictions = suggest_diagnosis(spark, source).orderBy("visit_id").collect()
    assert [row.suggested_diagnosis for row in predictions] == ["Sakit kepala", "Batuk"]
    long_stay, short_stay = (
        predict_length_of_stay(spark, source).orderBy("visit_id").collect()
    )
    assert long_stay.predicted_days > short_stay.predicted_days


def test_rare_ward_affects_predicted_length_of_stay(spark, hospital_of):
    ward_stays = (
        [("usual", 2)] * 20_000 + [("burns", 40)] * 30 + [("usual", 0), ("burns", 0)]
    )
    inpatient_fields = {"department_id": "INPATIENT"}
    visits = [
        visit(
            n,
            visit_date=date(2026, 1 if los else 5, 1),
            service_unit_name=ward,
            los_in_day=los,
        )
        for n, (ward, los) in enumerate(ward_stays)
    ]
    source = hospital_of(visits=[row | inpatient_fields for row in visits])
    usual_stay, burns_stay = (
        predict_length_of_stay(spark, source).orderBy("visit_id").collect()
    )
    assert burns_stay.predicted_days > 2 * usual_stay.predicted_days


def test_empty_training_set_uses_default_instead_of_stale_model(spark, odd, output):
    predict_length_of_stay(spark, odd, output)
    stays_df = predict_length_of_stay(spark, odd, output, cutoff="1900-01-01")
    assert {stay.predicted_days for stay in stays_df.collect()} == {
        DEFAULT_LENGTH_OF_STAY_DAYS
    }
    discharges_df = predict_readmission(spark, odd, train_before="1900-01-01")
    assert {stay.risk for stay in discharges_df.collect()} == {DEFAULT_READMISSION_RISK}


def test_features_do_not_leak_future_data(spark, tmp_path):
    def make_stay(visit_id: int, day: int, **fields) -> dict:
        dates = {
            "visit_date": date(2026, 1, day),
            "discharge_date": date(2026, 1, day + 2),
        }
        return (
            visit(visit_id, department_id="INPATIENT", los_in_day=2, **dates) | fields
        )

    def get_tokens(feature_fn, name: str, **tables) -> list[str]:
        hospital = Hospital(spark, write_hospital_tables(tmp_path / name, **tables))
        return sorted(feature_fn(hospital).where("visit_id = 2").first().tokens)

    past_stays = [make_stay(1, 1), make_stay(2, 10, visit_reason="sesak")]
    discharge_tokens = get_tokens(discharge_facts, "past", visits=past_stays)
    assert "earlier_stays>=1" in discharge_tokens
    assert (
        get_tokens(
            discharge_facts, "readmitted", visits=[*past_stays, make_stay(3, 20)]
        )
        == discharge_tokens
    )

    poor_outcome_stay = past_stays[1] | {
        "los_in_day": 40,
        "gc_discharge_condition": "worse",
    }
    diagnoses = [make_entry("diagnosis", visit_id=2, diagnose_name="Stroke")]
    admission_tokens = get_tokens(admission_facts, "admitted", visits=past_stays)
    assert "sesak" in admission_tokens
    tokens_after_outcome = get_tokens(
        admission_facts, "ended", visits=[poor_outcome_stay], chart_entries=diagnoses
    )
    assert tokens_after_outcome == admission_tokens


def test_segmentation_recovers_synthetic_clusters(spark, hospital_of, output):
    clusters = {
        "asma": range(100, 130),
        "stroke": range(200, 220),
        "katarak": range(300, 310),
    }
    patients = {mrn: name for name, mrns in clusters.items() for mrn in mrns} | {
        99999: "asma"
    }
    departments = {"stroke": "INPATIENT"}
    source = hospital_of(
        persons=[{"kind": "patient", "person_id": mrn} for mrn in (*patients, 1)],
        visits=[
            visit(m, mrn=m, department_id=departments.get(patients[m]))
            for m in patients
        ],
        chart_entries=[
            make_entry(
                "diagnosis",
                mrn,
                visit_id=mrn,
                diagnose_name=name.upper() if mrn % 2 else name,
            )
            for mrn, name in patients.items()
        ],
    )
    mrns_by_segment = {}
    for patient in collect_records(
        segment_patients(spark, source, output, segments=5).orderBy("mrn")
    ):
        segment = (
            patient["segment_id"],
            *patient["leading_diagnoses"],
            patient["mean_stays"],
        )
        mrns_by_segment.setdefault(segment, []).append(patient["mrn"])
    segments = [(1, "asma", 0), (2, "stroke", 1), (3, "katarak", 0)]
    assert mrns_by_segment == {
        (0, 0): [1],
        **dict(zip(segments, map(list, clusters.values()))),
    }
    assert read_job_report(output, "patients")["silhouette"] == pytest.approx(1)


def test_segmentation_finds_cluster_with_rare_diagnosis(spark, hospital_of):
    patient_diagnoses = (
        [[f"common {n}" for n in range(120)]] * 30 + [[]] * 20 + [["uncommon"]] * 10
    )
    diagnosis_rows = [
        (mrn, name) for mrn, names in enumerate(patient_diagnoses, 1) for name in names
    ]
    source = hospital_of(
        persons=[{"kind": "patient", "person_id": mrn} for mrn in range(1, 61)],
        visits=[visit(mrn, mrn=mrn) for mrn in range(1, 61)],
        chart_entries=[
            make_entry("diagnosis", n, visit_id=mrn, diagnose_name=name)
            for n, (mrn, name) in enumerate(diagnosis_rows)
        ],
    )
    patients = segment_patients(spark, source, segments=3).orderBy("mrn").collect()
    assert [patient.segment_id for patient in patients] == [1] * 30 + [2] * 20 + [
        3
    ] * 10


def test_every_patient_has_one_segment_on_edge_case_data(spark, odd):
    patients_df = segment_patients(spark, odd, segments=2)
    utilization_sql = """
        SELECT person_id, count(visit_id), count(*) FILTER (department_id = 'INPATIENT')
        FROM persons LEFT JOIN visits ON mrn = person_id AND gc_visit_status <> 'X020^006'
        WHERE kind = 'patient' AND person_id <> 99999 GROUP BY person_id
    """
    assert_same_rows(
        patients_df["mrn", "visit_count", "inpatient_count"],
        run_sql(utilization_sql, odd),
    )
    sizes = (
        patients_df.groupBy("segment_id", "segment_size")
        .count()
        .orderBy("segment_id")
        .collect()
    )
    assert [row[0] for row in sizes] == [0, 1, 2]
    assert all(reported_size == actual_size for _, reported_size, actual_size in sizes)
