"""Build sections from visit-level and patient-level data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    flatten,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from chartspark.functions.lists import collect_sorted_list
from chartspark.functions.text import (
    render_optional_fields,
    render_template,
    concat_parts,
)
from chartspark.operators.charts import Charts
from chartspark.operators.sections.style import Style
from chartspark.operators.skew import salted_join


def discharge(charts: Charts, style: Style) -> DataFrame:
    """Build a section per discharged visit with condition, method, remarks and any death record."""
    wording = style.wording
    text = concat_parts(
        render_template(wording.discharge_condition + wording.discharge_method),
        render_optional_fields(wording.discharge_extras),
        when(isnotnull("date_of_death"), render_template(wording.death)),
    )
    return _build_discharge_sections(charts.visits, text)


def discharge_condition(charts: Charts, style: Style) -> DataFrame:
    """Build the additional condition-only discharge section used in legacy extracts."""
    return _build_discharge_sections(
        charts.visits, render_template(style.wording.discharge_condition)
    )


def allergy(charts: Charts, style: Style) -> DataFrame:
    """Build a section per visit listing all of the patient's allergies, regardless of date."""
    separator = style.wording.line_separator
    # Count duplicates instead of collecting them, so a catch-all mrn collects each allergen once.
    allergen_counts = collect_sorted_list(
        when(isnotnull("allergen"), struct("allergen", "count"))
    )
    repeated_allergens = transform(
        allergen_counts, lambda x: array_repeat(x["allergen"], x["count"].cast("int"))
    )
    text = render_template(
        style.wording.allergy, lines=array_join(flatten(repeated_allergens), separator)
    )
    counts = charts.allergies().groupBy("mrn", "allergen").count()
    patient_allergies = counts.groupBy("mrn").agg(text.alias("section_text"))
    visits = charts.visits.select("mrn", "visit_id").where(isnotnull("mrn"))
    visit_allergies = salted_join(
        visits,
        patient_allergies,
        ["mrn"],
        "inner",
        spread_by="visit_id",
        at_most=charts.most_visits,
    )
    return visit_allergies.withColumn("section_type", lit("Allergy"))


def _build_discharge_sections(visits: DataFrame, text: Column) -> DataFrame:
    return visits.where(isnotnull("discharge_date")).select(
        "mrn",
        "visit_id",
        lit("Discharge").alias("section_type"),
        col("visit_id").cast("string").alias("source_id"),
        col("discharge_date").cast("string").alias("section_date"),
        col("discharge_time").alias("section_time"),
        col("physician_discharged_by_name").alias("author_name"),
        text.alias("section_text"),
    )
