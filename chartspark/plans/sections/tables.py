"""Hospital-wide visit header and section tables, either combined or per clinical domain.

Only visits that took place are included, and duplicate source records produce duplicate sections.
The single-domain tables keep times as entered, without normalization.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from chartspark.operators.charts import Charts
from chartspark.operators.headers import build_visit_headers, with_triage
from chartspark.operators.sections import (
    Style,
    entries,
    exams,
    on_visits,
    render_sections,
)
from chartspark.operators.sections.entries import EntryRule
from chartspark.profiles import EXTRACT, HEADER_FIELDS, HISTORY, HISTORY_V1
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.outputs import Output

_SHARED_COLUMNS = (
    "mrn",
    "visit_id",
    "section_type",
    "source_id",
    "section_date",
    "section_time",
    "author_name",
    "section_text",
)


def visit_header(spark: SparkSession, source: Source) -> DataFrame:
    """Return each visit's wide header, with triage, the state-insurance flag and a timestamp."""
    hospital = Hospital.at(spark, source)
    visits = with_triage(hospital.held_visits(), hospital["registrations"])
    return build_visit_headers(Charts(hospital, visits)).select(
        *HEADER_FIELDS,
        "triage_level",
        "is_pregnant_patient",
        "age_in_year",
        "is_bpjs",
        "registration_date",
    )


def visit_sections(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write all sections of the current history profile to the long-format ``sections`` table."""
    sections = render_sections(Charts(Hospital.at(spark, source)), HISTORY)
    return Output.under(spark, output, "sections").publish(sections)


def visit_sections_v1(spark: SparkSession, source: Source) -> DataFrame:
    """Return all sections of the v1 history profile, with follow-ups and fallback complaints."""
    return render_sections(Charts(Hospital.at(spark, source)), HISTORY_V1)


def section_chief_complaint(spark: SparkSession, source: Source) -> DataFrame:
    """Return each chief complaint, with any recorded histories and plans."""
    return _build_domain_sections(spark, source, "chief_complaint")


def section_complaint_fallback(spark: SparkSession, source: Source) -> DataFrame:
    """Return subjective notes as the fallback for visits without a chief complaint."""
    return _build_domain_sections(spark, source, "complaint_fallback")


def section_review_of_systems(spark: SparkSession, source: Source) -> DataFrame:
    """Return each review of systems that has at least one active finding."""
    return _build_domain_sections(spark, source, "review_of_systems")


def section_vital_signs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each set of vital signs that has at least one active measurement."""
    return _build_domain_sections(spark, source, "vital_signs")


def section_diagnosis(spark: SparkSession, source: Source) -> DataFrame:
    """Return each diagnosis, along with its text and author under the v1 history profile."""
    hospital = Hospital.at(spark, source)
    current_rule, v1_rule = (
        entries.diagnosis(Style.of(hospital, p)) for p in (HISTORY, HISTORY_V1)
    )
    extra_cols = {
        "v1_text": v1_rule.text,
        "v1_author_name": v1_rule.overrides["author_name"],
    }
    return _render_with_variants(hospital, current_rule, extra_cols).select(
        *_SHARED_COLUMNS, "diagnosis_type", *extra_cols
    )


def section_laboratory(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ordered laboratory item and its results, with and without reference ranges."""
    charts = Charts(Hospital.at(spark, source))
    sections = exams.laboratory(charts, Style.of(charts.hospital, HISTORY))
    extra_cols = ("item_id", "is_abnormal", "brief_text")
    return on_visits(sections, charts.visits).select(*_SHARED_COLUMNS, *extra_cols)


def section_imaging(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ordered imaging item with its reports."""
    return _build_domain_sections(spark, source, "imaging")


def section_medication(spark: SparkSession, source: Source) -> DataFrame:
    """Return each prescription, compounded or not, in full and in the extract's brief format."""
    hospital = Hospital.at(spark, source)
    full_rule, brief_rule = (
        entries.medication(Style.of(hospital, p)) for p in (HISTORY, EXTRACT)
    )
    extra_cols = {"brief_text": brief_rule.text}
    return _render_with_variants(hospital, full_rule, extra_cols).select(
        *_SHARED_COLUMNS, *extra_cols
    )


def section_notes(spark: SparkSession, source: Source) -> DataFrame:
    """Return non-empty general notes, classified as physician or nursing notes."""
    return _build_domain_sections(spark, source, "notes")


def section_procedure(spark: SparkSession, source: Source) -> DataFrame:
    """Return each performed procedure."""
    return _build_domain_sections(spark, source, "procedure")


def section_discharge(spark: SparkSession, source: Source) -> DataFrame:
    """Return each discharge, with condition, method, remarks and any recorded death."""
    return _build_domain_sections(spark, source, "discharge")


def section_follow_up(spark: SparkSession, source: Source) -> DataFrame:
    """Return the appointments booked at each visit, excluding cancelled ones."""
    return _build_domain_sections(spark, source, "follow_up")


def section_allergy(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's allergies, repeated for each of their visits."""
    return _build_domain_sections(spark, source, "allergy")


def section_surgery(spark: SparkSession, source: Source) -> DataFrame:
    """Return each surgery report."""
    return _build_domain_sections(spark, source, "surgery")


def section_radiotherapy(spark: SparkSession, source: Source) -> DataFrame:
    """Return each radiotherapy programme."""
    return _build_domain_sections(spark, source, "radiotherapy")


def section_hemodialysis(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pre-dialysis assessment."""
    return _build_domain_sections(spark, source, "hemodialysis")


def section_nutrition(spark: SparkSession, source: Source) -> DataFrame:
    """Return each non-voided nutrition order with its meals."""
    return _build_domain_sections(spark, source, "nutrition")


def _build_domain_sections(
    spark: SparkSession, source: Source, section_name: str
) -> DataFrame:
    profile = replace(HISTORY, sections=(section_name,), as_recorded=True)
    return render_sections(Charts(Hospital.at(spark, source)), profile).select(
        *_SHARED_COLUMNS
    )


def _render_with_variants(
    hospital: Hospital, rule: EntryRule, extra_cols: dict[str, Column]
) -> DataFrame:
    filtered_entries = entries.filter_entries(hospital["chart_entries"], [rule])
    return on_visits(
        entries.render_entries(filtered_entries, [rule], **extra_cols),
        hospital.held_visits(),
    )
