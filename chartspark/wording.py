"""Text templates for clinical sections."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Wording:
    """Templates for every section, in Indonesian; consumers rely on these exact labels.

    ``{column}`` renders a column's value, or an empty string for null; ``{column:x}`` renders ``x``
    for null. ``*_extras`` fields list optional suffixes, added only when their column has a value.
    """

    complaint: str = "Keluhan Utama: {chief_complaint_text}"
    complaint_extras: tuple[str, ...] = (
        " | RPS (HPI): {hpi_summary}",
        " | Riwayat Penyakit Dahulu: {past_medical_history}",
        " | Riwayat Keluarga: {family_history}",
        " | Catatan Hasil Pemeriksaan Penunjang: {diagnostic_result_summary}",
        " | Catatan Tindakan: {planning_summary}",
    )
    fallback_author: str = "{paramedic_name} (Entried By: {created_by_name})"

    finding: str = "{ro_system}: {state}"
    finding_extras: tuple[str, ...] = (" : {remarks}",)
    not_examined: str = "Not Examined"
    normal: str = "Normal"
    other: str = "Other"
    abnormal: str = "Abnormal"

    measurement: str = "{vital_sign_label}: {vital_sign_value}"
    measurement_with_unit: str = "{vital_sign_label}: {vital_sign_value} {value_unit}"
    measurement_missing: str = "{vital_sign_label}: -"

    diagnosis: str = "Diagnosis ({diagnose_type:-}): {diagnosis_text}"
    diagnosis_name: str = " [{diagnose_name}]"
    final_diagnosis_extras: tuple[str, ...] = (
        " | Diagnosis Akhir: {final_diagnosis_text}",
    )

    exam: str = "{item_name}: {lines}"
    lab_result: str = "{fraction_name} = {value} {metric_unit}"
    lab_flag: str = " ({result_flag})"
    lab_reference: str = " [ref: {range}]"
    lab_numeric_range: str = "{min_metric_normal_value} - {max_metric_normal_value}"

    compound_drug: str = "Racikan: {compound_drug_name} -> {medication_line}"
    drug: str = "{drug_name} {dose} {dose_unit}, {dosing_frequency}"
    drug_dispensing: str = ", Rute: {route}, Jumlah: {number_of_dosage} {dosing_unit}"

    procedure: str = "{procedure_name}: {procedure_text}"

    discharge_condition: str = "Kondisi Keluar: {discharge_condition}"
    discharge_method: str = " | Cara Keluar: {discharge_method}"
    discharge_extras: tuple[str, ...] = (" | Keterangan: {discharge_remarks}",)
    death: str = " | Meninggal: {date_of_death} {time_of_death}"

    follow_up: str = "Kontrol berikutnya: {visit_type_name} dengan {paramedic_name}"
    follow_up_extras: tuple[str, ...] = (" - {appointment_notes}",)

    allergy: str = "Alergi: {lines}"
    surgery: str = (
        "Tindakan Operasi: {pre_operative_diagnosis:-} -> {post_operative_diagnosis:-}. "
        "Bius: {anesthesia_type:-}. Perdarahan: {hemorrhage:-}cc. Laporan: {referral_summary:-}"
    )
    radiotherapy: str = (
        "Radioterapi: Stadium {cancer_staging:-} | Total Dosis: {total_dosage:-}"
    )
    hemodialysis: str = (
        "Hemodialisis: Metode {hd_method:-} selama {hd_duration:-} jam"
        " | Tarikan Cairan (UF): {total_uf:-}"
    )
    nutrition: str = (
        "Instruksi Gizi: Kalori {number_of_calories:-} kkal, Protein {number_of_protein:-} g"
        " | Menu: {lines}"
    )
    meal: str = "{meal_time:Makan}: {meal_plan_name:-}"

    line_separator: str = "; "
    meal_separator: str = ", "
