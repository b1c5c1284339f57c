"""Run a profile's section builders and union their results."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from chartspark.functions.clock import (
    BASE_DAY,
    blank_as_midnight,
    clock_text,
    replace_dots_with_colons,
    format_iso_timestamp,
)
from chartspark.functions.text import has_content
from chartspark.operators.charts import Charts
from chartspark.operators.sections import entries, exams, visits
from chartspark.operators.sections.style import KEEPS_MRN, Style
from chartspark.profiles import Profile
from chartspark.sources.schemas import BOOLEAN, ID, TEXT, columns

SECTION_SCHEMA = columns(
    mrn=ID,
    visit_id=ID,
    section_type=TEXT,
    source_id=TEXT,
    section_date=TEXT,
    section_time=TEXT,
    author_name=TEXT,
    diagnosis_type=TEXT,
    is_abnormal=BOOLEAN,
    section_text=TEXT,
)

# Builders for the sections that are not defined by a chart entry rule.
_BUILDERS = {
    "complaint_fallback": entries.complaint_fallback,
    "laboratory": exams.laboratory,
    "imaging": exams.imaging,
    "discharge": visits.discharge,
    "discharge_condition": visits.discharge_condition,
    "allergy": visits.allergy,
}
_VISIT_DERIVED_SECTIONS = {"discharge", "discharge_condition", "allergy"}


def render_sections(
    charts: Charts, profile: Profile, extra_sections: Sequence[DataFrame] = ()
) -> DataFrame:
    """Return the profile's sections for the charts' visits, in ``SECTION_SCHEMA``.

    ``extra_sections`` adds site-specific sections; each needs visit_id, section_type and
    section_text. All sections are joined to the visits in a single join, whose shuffle is reused
    by any later grouping by visit.
    """
    sections = candidate_sections(charts, profile, extra_sections)
    if extra_sections or not _VISIT_DERIVED_SECTIONS.issuperset(profile.sections):
        sections = on_visits(sections, charts.visits)
    sections = sections.select(*SECTION_SCHEMA.names)
    return sections if profile.as_recorded else _normalize_sections(sections)


def candidate_sections(
    charts: Charts, profile: Profile, extra_sections: Sequence[DataFrame] = ()
) -> DataFrame:
    """Return sections before the join to visits; some belong to other visits, and times are raw.

    Jobs that only need per-visit counts should aggregate these first and join afterwards, to avoid
    shuffling the text.
    """
    section_names = profile.sections
    unknown_names = set(section_names) - {*entries.ENTRY_RULES, *_BUILDERS}
    if unknown_names:
        raise ValueError(f"unknown sections: {', '.join(sorted(unknown_names))}")
    style = Style.of(charts.hospital, profile)
    rules = [
        entries.rule_of(name, style)
        for name in entries.ENTRY_RULES
        if name in section_names
    ]
    return stack_sections(
        [
            *entries.build_entry_sections(charts, rules),
            *(
                build(charts, style)
                for name, build in _BUILDERS.items()
                if name in section_names
            ),
            *map(drop_blank_sections, extra_sections),
        ]
    )


def stack_sections(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by name, keeping duplicates; missing section columns are null."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    existing_columns = union_df.columns
    missing_fields = [
        field for field in SECTION_SCHEMA if field.name not in existing_columns
    ]
    return union_df.select(
        "*", *(lit(None).cast(c.dataType).alias(c.name) for c in missing_fields)
    )


def on_visits(sections: DataFrame, visits_to_keep: DataFrame) -> DataFrame:
    """Inner join sections to the given visits, using the visit's mrn unless ``KEEPS_MRN`` is set."""
    visit_mrns_df = visits_to_keep.select("visit_id", col("mrn").alias("visit_mrn"))
    mrn = col("visit_mrn")
    if KEEPS_MRN in sections.columns:
        mrn = when(col(KEEPS_MRN), col("mrn")).otherwise(mrn)
    return (
        sections.join(visit_mrns_df, "visit_id")
        .withColumn("mrn", mrn)
        .drop("visit_mrn", KEEPS_MRN)
    )


def drop_blank_sections(sections: DataFrame) -> DataFrame:
    """Drop sections with blank text; the standard builders never produce these."""
    return sections.where(has_content("section_text"))


def _normalize_sections(sections: DataFrame) -> DataFrame:
    """Normalize section_time to one format and default a null is_abnormal to false.

    Procedure times are commonly entered with dots, and a blank one means unknown. In other sections
    a dotted time is a data entry error, and a blank one means midnight.
    """
    section_time = col("section_time")
    is_procedure = col("section_type") == "Procedure"
    cleaned_time = when(is_procedure, replace_dots_with_colons(section_time)).otherwise(
        blank_as_midnight(section_time)
    )
    return sections.withColumn("section_time", cleaned_time).withColumns(
        {
            "section_time": format_iso_timestamp(
                lit(BASE_DAY), clock_text(section_time)
            ),
            "is_abnormal": coalesce("is_abnormal", lit(False)),
        }
    )
