"""Check sections against hand-written expected text to catch bugs shared by the code and SQL."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from chartspark import Codes, Hospital, Wording
from chartspark.operators.charts import Charts
from chartspark.operators.documents import build_documents
from chartspark.operators.sections import render_sections
from chartspark.plans.sections.tables import visit_header
from chartspark.profiles import EXTRACT, HISTORY, HISTORY_V1
from tests.support.compare import collect_sorted_column, collect_records
from tests.support.tables import (
    CANCELLED,
    make_entry,
    make_line,
    order,
    result,
    visit,
    write_hospital_tables,
)

# One synthetic visit with a record of every kind.
CHART_TABLES = {
    "visits": [
        visit(
            1,
            discharge_date=date(2026, 1, 3),
            discharge_time=" ",
            discharge_condition="Meninggal",
            date_of_death=date(2026, 1, 2),
        ),
        visit(2, gc_visit_status=CANCELLED),
    ],
    "chart_entries": [
        make_entry(
            "complaint",
            chief_complaint_text="Demam",
            hpi_summary="  ",
            family_history="DM",
        ),
        make_entry("complaint", 2, visit_id=2, chief_complaint_text="cancelled"),
        make_entry(
            "complaint", 3, is_deleted=None, chief_complaint_text="maybe deleted"
        ),
        make_entry("review"),
        make_entry("vitals"),
        make_entry("vitals", 2),
        make_entry(
            "diagnosis",
            diagnosis_text="ISPA",
            diagnose_name="",
            final_diagnosis_text="Flu",
        ),
        make_entry(
            "prescription",
            drug_name="Amox",
            dose=Decimal(500),
            dose_unit="mg",
            dosing_frequency="3x1",
        ),
        make_entry(
            "prescription",
            2,
            is_compound=True,
            compound_drug_name="Puyer",
            medication_line="A+B",
        ),
        make_entry("note", note_text=" - "),
        make_entry("note", 2, note_text="ok", entry_time="08.30", mrn=8),
        make_entry("procedure", entry_time="08.30", mrn=8),
        make_entry(
            "appointment", visit_type_name="Kontrol", gc_appointment_status="0278^002"
        ),
        make_entry("appointment", 2, visit_type_name="no status"),
        make_entry("allergy", allergen="Udang", is_deleted=None, visit_id=None),
        make_entry("allergy", 2, visit_id=None),
        make_entry("allergy", 3, allergen="Debu", is_deleted=True, visit_id=None),
        make_entry("surgery"),
        make_entry("radiotherapy"),
        make_entry("dialysis", hd_duration=Decimal("4.5")),
        make_entry("nutrition"),
    ],
    "detail_lines": [
        make_line("review", ro_system="Paru", remarks="ronki"),
        make_line("review", ro_system="Mata", is_not_examined=True, is_normal=True),
        make_line("vitals", vital_sign_label="Suhu", vital_sign_value=""),
        make_line(
            "vitals",
            vital_sign_label="Nadi",
            vital_sign_value="80",
            gc_value_type="X103^001",
        ),
        make_line(
            "vitals", 2, vital_sign_label="Nadi", vital_sign_value="90", is_deleted=True
        ),
        make_line("nutrition", is_deleted=True),
        make_line("imaging", 5, item_id=1, test_result="Normal"),
        make_line("imaging", 5, item_id=1),
    ],
    "exam_orders": [
        order("lab", item_name="DL"),
        *[order("lab", 2, item_name="GDS")] * 2,
        *[order("imaging", 3, item_name="Thorax")] * 2,
    ],
    "lab_results": [
        result(
            fraction_name="Hb",
            metric_result_value=Decimal("9.5"),
            metric_unit="g/dL",
            result_flag="L",
            gc_lab_test_result_type="NUMERIC",
            min_metric_normal_value=Decimal(12),
            max_metric_normal_value=Decimal(16),
        )
    ],
    "imaging_headers": [{"result_id": 5, "charge_transaction_id": 3}] * 2,
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_hospital_tables(tmp_path_factory.mktemp("chart"), **CHART_TABLES)


@pytest.fixture(scope="module")
def sections(spark, source):
    charts = Charts(Hospital(spark, source))
    return {
        p.name: collect_records(render_sections(charts, p))
        for p in (HISTORY_V1, HISTORY, EXTRACT)
    }


@pytest.mark.parametrize(
    ("profile", "section_type", "texts"),
    [
        ("v2", "ChiefComplaint", ["Keluhan Utama: Demam | Riwayat Keluarga: DM"]),
        ("v2", "ReviewOfSystem", ["Mata: Not Examined; Paru: Abnormal : ronki"]),
        ("v2", "VitalSign", ["Nadi: 80 ; Suhu: -"]),
        ("v2", "Diagnosis", ["Diagnosis (-): ISPA []"]),
        ("v1", "Diagnosis", ["Diagnosis (-): ISPA [] | Diagnosis Akhir: Flu"]),
        ("v2", "Laboratory", ["DL: Hb = 9.50 g/dL (L) [ref: 12.00 - 16.00]", "GDS: "]),
        ("extract", "Laboratory", ["DL: Hb = 9.50 g/dL (L)", "GDS: "]),
        ("v2", "Imaging", ["Thorax: ; Normal", "Thorax: ; Normal"]),
        (
            "v2",
            "Medication",
            ["Amox 500.00 mg, 3x1, Rute: , Jumlah:  ", "Racikan: Puyer -> A+B"],
        ),
        ("extract", "Medication", ["Amox 500.00 mg, 3x1", "Racikan: Puyer -> A+B"]),
        ("v2", "NursingNote", ["ok"]),
        ("v2", "Procedure", [": "]),
        (
            "v2",
            "Discharge",
            ["Kondisi Keluar: Meninggal | Cara Keluar:  | Meninggal: 2026-01-02 "],
        ),
        ("v1", "FollowUp", ["Kontrol berikutnya: Kontrol dengan "]),
        ("v2", "FollowUp", []),
        ("v2", "Allergy", ["Alergi: Udang"]),
        ("v1", "Allergy", []),
        (
            "v2",
            "Surgery",
            ["Tindakan Operasi: - -> -. Bius: -. Perdarahan: -cc. Laporan: -"],
        ),
        ("v2", "Radiotherapy", ["Radioterapi: Stadium - | Total Dosis: -"]),
        (
            "v2",
            "Hemodialysis",
            ["Hemodialisis: Metode - selama 4.50 jam | Tarikan Cairan (UF): -"],
        ),
        (
            "v2",
            "Nutrition",
            ["Instruksi Gizi: Kalori - kkal, Protein - g | Menu: Makan: -"],
        ),
    ],
)
def test_section_text(sections, profile, section_type, texts):
    actual = [
        s["section_text"]
        for s in sections[profile]
        if s["section_type"] == section_type
    ]
    assert sorted(actual) == texts


def test_dot_separated_times_are_normalized_only_for_procedures(sections):
    times = {s["section_type"]: s["section_time"] for s in sections["v2"]}
    assert times["Procedure"] == "1900-01-01T08:30:00"
    assert times["NursingNote"] is None
    assert times["Discharge"] == "1900-01-01T00:00:00"


def test_v1_profile_preserves_raw_times_and_flags(sections):
    procedure = next(s for s in sections["v1"] if s["section_type"] == "Procedure")
    assert (procedure["section_time"], procedure["is_abnormal"]) == ("08.30", None)


def test_only_flagged_results_are_abnormal(sections):
    assert [
        s["source_id"] for s in sections["v2"] if s["is_abnormal"] is not False
    ] == ["1"]


def test_procedure_keeps_entry_mrn_and_note_uses_visit_mrn(sections):
    mrns = {s["section_type"]: s["mrn"] for s in sections["v2"]}
    assert (mrns["Procedure"], mrns["NursingNote"]) == (8, 7)


def test_site_can_override_codes_and_templates(spark, source):
    hospital = Hospital(
        spark,
        source,
        codes=Codes(cancelled_visit="X020^001"),
        wording=Wording(
            complaint="Complaint: {chief_complaint_text} ({paramedic_name:unsigned})"
        ),
    )
    rendered_df = render_sections(
        Charts(hospital), replace(HISTORY, sections=("chief_complaint",))
    )
    assert collect_sorted_column(rendered_df, "section_text") == [
        "Complaint: cancelled (unsigned)"
    ]


def test_custom_sections_are_included_unless_blank(spark, source):
    custom_sections_df = spark.createDataFrame(
        [
            (1, "Dental", "\t"),
            (1, "Dental", " - "),
            (1, "Dental", None),
            (2, "Dental", "x"),
        ],
        "visit_id long, section_type string, section_text string",
    )
    notes_profile = replace(EXTRACT, sections=("notes",))
    (document,) = collect_records(
        build_documents(
            Charts(Hospital(spark, source)), notes_profile, [custom_sections_df]
        )
    )
    assert [section["section_text"] for section in document["sections"]] == ["\t", "ok"]


def test_rejects_unknown_section(spark, source):
    with pytest.raises(ValueError, match="unknown sections: dental"):
        render_sections(
            Charts(Hospital(spark, source)), replace(HISTORY, sections=("dental",))
        )


def test_bpjs_flag_requires_both_payer_fields_on_same_visit_of_registration(
    spark, hospital_of
):
    insurer = {"business_partner_name": "BPJS Kesehatan"}
    source = hospital_of(
        visits=[
            visit(1, registration_no="A", **insurer),
            visit(2, registration_no="A", customer_type="BPJS"),
            visit(3, registration_no="B"),
            visit(
                4,
                registration_no="B",
                customer_type="bpjs ",
                gc_visit_status=None,
                **insurer
            ),
            visit(5, customer_type="BPJS", **insurer),
        ]
    )
    flags = {
        row["visit_id"]: row["is_bpjs"]
        for row in collect_records(visit_header(spark, source))
    }
    assert flags == {1: 0, 2: 0, 3: 1, 5: None}
