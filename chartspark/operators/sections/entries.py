"""Build sections from chart entries.

Each entry kind has a rule. Any set of rules is applied in a single scan, because chart entries
are by far the largest table.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, isnotnull, isnull, lit, when

from chartspark.functions.clinical import (
    is_active_appointment,
    is_kind,
    is_not_deleted,
    is_not_voided,
)
from chartspark.functions.lists import collect_sorted_list
from chartspark.functions.text import (
    render_optional_fields,
    render_template,
    has_content,
    is_not_blank,
    concat_parts,
)
from chartspark.operators.charts import Charts
from chartspark.operators.sections.style import KEEPS_MRN, Style
from chartspark.operators.skew import join_aggregate


@dataclass(frozen=True)
class LineRule:
    """Filter and format for an entry's detail lines, which are concatenated into ``lines``."""

    keep: Column
    text: Column
    separator: str


@dataclass(frozen=True)
class EntryRule:
    """Filter and format for converting entries of one kind into sections.

    A section takes its date, time and author from the entry unless they are set in ``overrides``.
    """

    kind: str
    keep: Column
    section_type: Column | str
    text: Column
    keeps_mrn: bool = False
    overrides: Mapping[str, Column | None] = field(default_factory=dict)
    lines: LineRule | None = None
    needs_lines: bool = False


def chief_complaint(style: Style) -> EntryRule:
    text = concat_parts(
        render_template(style.wording.complaint),
        render_optional_fields(style.wording.complaint_extras),
    )
    return EntryRule(
        "complaint", is_not_deleted(), "ChiefComplaint", text, keeps_mrn=True
    )


def review_of_systems(style: Style) -> EntryRule:
    wording = style.wording
    state = (
        when(col("is_not_examined"), wording.not_examined)
        .when(col("is_normal"), wording.normal)
        .when(col("is_other"), wording.other)
        .otherwise(wording.abnormal)
    )
    finding = concat_parts(
        render_template(wording.finding, state=state),
        render_optional_fields(wording.finding_extras),
    )
    return _build_line_list_rule("review", "ReviewOfSystem", finding, style)


def vital_signs(style: Style) -> EntryRule:
    wording = style.wording
    has_value = is_not_blank("vital_sign_value")
    has_unit = col("gc_value_type") == style.codes.value_with_unit
    measurement = (
        when(has_value & has_unit, render_template(wording.measurement_with_unit))
        .when(has_value, render_template(wording.measurement))
        .otherwise(render_template(wording.measurement_missing))
    )
    return _build_line_list_rule("vitals", "VitalSign", measurement, style)


def diagnosis(style: Style) -> EntryRule:
    wording = style.wording
    name = when(isnotnull("diagnose_name"), render_template(wording.diagnosis_name))
    text = concat_parts(render_template(wording.diagnosis), name)
    overrides = {"diagnosis_type": col("diagnose_type")}
    if style.profile.final_diagnoses:
        text = concat_parts(
            text, render_optional_fields(wording.final_diagnosis_extras)
        )
        is_early = col("gc_diagnose_type").eqNullSafe(style.codes.early_diagnosis)
        overrides["author_name"] = when(~is_early, col("paramedic_name"))
    return EntryRule(
        "diagnosis",
        is_not_deleted(),
        "Diagnosis",
        text,
        keeps_mrn=True,
        overrides=overrides,
    )


def medication(style: Style) -> EntryRule:
    wording = style.wording
    drug_template = (
        wording.drug if style.profile.brief else wording.drug + wording.drug_dispensing
    )
    text = when(col("is_compound"), render_template(wording.compound_drug)).otherwise(
        render_template(drug_template)
    )
    null_overrides = dict.fromkeys(("section_date", "section_time", "author_name"))
    return EntryRule(
        "prescription", lit(True), "Medication", text, overrides=null_overrides
    )


def notes(style: Style) -> EntryRule:
    is_physician_note = col("gc_paramedic_master_type") == style.codes.physician
    section_type = when(is_physician_note, "PhysicianNote").otherwise("NursingNote")
    predicate = is_not_deleted() & isnull("gc_note_type") & has_content("note_text")
    return EntryRule("note", predicate, section_type, col("note_text"))


def procedure(style: Style) -> EntryRule:
    predicate = is_not_deleted()
    if style.profile.procedures_only_of is not None:
        predicate &= col("visit_id") == style.profile.procedures_only_of
    return EntryRule(
        "procedure",
        predicate,
        "Procedure",
        render_template(style.wording.procedure),
        keeps_mrn=True,
    )


def follow_up(style: Style) -> EntryRule:
    text = concat_parts(
        render_template(style.wording.follow_up),
        render_optional_fields(style.wording.follow_up_extras),
    )
    return EntryRule(
        "appointment", is_active_appointment(style.codes), "FollowUp", text
    )


def surgery(style: Style) -> EntryRule:
    return EntryRule(
        "surgery", is_not_deleted(), "Surgery", render_template(style.wording.surgery)
    )


def radiotherapy(style: Style) -> EntryRule:
    text = render_template(style.wording.radiotherapy)
    overrides = {"author_name": None}
    return EntryRule(
        "radiotherapy", is_not_deleted(), "Radiotherapy", text, overrides=overrides
    )


def hemodialysis(style: Style) -> EntryRule:
    return EntryRule(
        "dialysis",
        is_not_deleted(),
        "Hemodialysis",
        render_template(style.wording.hemodialysis),
    )


def nutrition(style: Style) -> EntryRule:
    meal_rule = LineRule(
        lit(True), render_template(style.wording.meal), style.wording.meal_separator
    )
    text = render_template(style.wording.nutrition)
    return EntryRule("nutrition", is_not_voided(), "Nutrition", text, lines=meal_rule)


ENTRY_RULES: dict[str, Callable[[Style], EntryRule]] = {
    "chief_complaint": chief_complaint,
    "review_of_systems": review_of_systems,
    "vital_signs": vital_signs,
    "diagnosis": diagnosis,
    "medication": medication,
    "notes": notes,
    "procedure": procedure,
    "follow_up": follow_up,
    "surgery": surgery,
    "radiotherapy": radiotherapy,
    "hemodialysis": hemodialysis,
    "nutrition": nutrition,
}


@lru_cache(maxsize=256)
def rule_of(name: str, style: Style) -> EntryRule:
    """Return the named rule, cached because building it takes longer than rendering a page."""
    return ENTRY_RULES[name](style)


def build_entry_sections(charts: Charts, rules: Sequence[EntryRule]) -> list[DataFrame]:
    """Apply rules for distinct entry kinds, keeping long free text out of the detail line join."""
    rules_without_lines = [rule for rule in rules if not rule.lines]
    rules_with_lines = [rule for rule in rules if rule.lines]
    section_dfs = []
    if rules_without_lines:
        section_dfs.append(
            render_entries(
                filter_entries(charts.entries(), rules_without_lines),
                rules_without_lines,
            )
        )
    if rules_with_lines:
        headers = filter_entries(charts.entries(), rules_with_lines)
        section_dfs.append(
            render_entries(
                _join_detail_lines(headers, charts.lines(), rules_with_lines),
                rules_with_lines,
            )
        )
    return section_dfs


def complaint_fallback(charts: Charts, style: Style) -> DataFrame:
    """Build chief complaint sections from subjective notes for visits with no complaint."""
    is_subjective = col("gc_patient_note_type") == style.codes.subjective_note
    rule = EntryRule(
        "note",
        is_not_deleted() & is_subjective & has_content("note_text"),
        "ChiefComplaint",
        col("note_text"),
        overrides={"author_name": render_template(style.wording.fallback_author)},
    )
    entries = charts.entries()
    visits_with_complaint = (
        entries.where(is_kind("complaint") & is_not_deleted())
        .select("visit_id")
        .distinct()
    )
    fallback_notes = join_aggregate(
        filter_entries(entries, [rule]),
        visits_with_complaint,
        ["visit_id"],
        "left_anti",
    )
    return render_entries(fallback_notes, [rule])


def filter_entries(entries: DataFrame, rules: Sequence[EntryRule]) -> DataFrame:
    return entries.where(_matches_any_kind({rule.kind: rule.keep for rule in rules}))


def render_entries(
    entries: DataFrame, rules: Sequence[EntryRule], **extra_columns: Column
) -> DataFrame:
    """Render ``filter_entries`` output as sections, adding ``extra_columns`` computed per entry."""
    metadata_columns = {
        "section_date": col("entry_date").cast("string"),
        "section_time": col("entry_time"),
        "author_name": col("paramedic_name"),
        "diagnosis_type": lit(None).cast("string"),
    }
    for name, default in metadata_columns.items():
        overrides_by_kind = {
            rule.kind: rule.overrides[name] for rule in rules if name in rule.overrides
        }
        if overrides_by_kind:
            metadata_columns[name] = _case_by_kind(overrides_by_kind).otherwise(default)
    return entries.select(
        "mrn",
        is_kind(*(rule.kind for rule in rules if rule.keeps_mrn)).alias(KEEPS_MRN),
        "visit_id",
        _case_by_kind({rule.kind: rule.section_type for rule in rules}).alias(
            "section_type"
        ),
        col("entry_id").cast("string").alias("source_id"),
        _case_by_kind({rule.kind: rule.text for rule in rules}).alias("section_text"),
        *(
            value.alias(name)
            for name, value in (metadata_columns | extra_columns).items()
        ),
    )


def _join_detail_lines(
    headers: DataFrame, lines: DataFrame, rules: Sequence[EntryRule]
) -> DataFrame:
    text = _case_by_kind({rule.kind: rule.lines.text for rule in rules})
    separator = _case_by_kind({rule.kind: rule.lines.separator for rule in rules})
    aggregated_lines = (
        lines.where(_matches_any_kind({rule.kind: rule.lines.keep for rule in rules}))
        .select(col("parent_id").alias("entry_id"), "kind", text.alias("line"))
        .groupBy("entry_id", "kind")
        .agg(
            call_function("array_join", collect_sorted_list("line"), separator).alias(
                "lines"
            )
        )
    )
    needs_lines = is_kind(*(rule.kind for rule in rules if rule.needs_lines))
    # A separate flag column lets Spark prune the list aggregation when the text is not selected.
    flagged_lines = aggregated_lines.withColumn("has_lines", lit(True))
    joined = join_aggregate(headers, flagged_lines, ["entry_id", "kind"])
    return joined.where(isnotnull("has_lines") | ~needs_lines)


def _build_line_list_rule(
    kind: str, section_type: str, line_text: Column, style: Style
) -> EntryRule:
    """Build a rule that renders only non-deleted detail lines and drops entries with none."""
    line_rule = LineRule(is_not_deleted(), line_text, style.wording.line_separator)
    return EntryRule(
        kind,
        is_not_deleted(),
        section_type,
        col("lines"),
        lines=line_rule,
        needs_lines=True,
    )


def _matches_any_kind(predicates: Mapping[str, Column]) -> Column:
    return reduce(
        operator.or_,
        (is_kind(kind) & predicate for kind, predicate in predicates.items()),
    )


def _case_by_kind(values: Mapping[str, Column | str | None]) -> Column:
    kind = col("kind")
    (first_kind, first_value), *remaining = values.items()
    case_expr = when(kind == first_kind, first_value)
    for other_kind, value in remaining:
        case_expr = case_expr.when(kind == other_kind, value)
    return case_expr
