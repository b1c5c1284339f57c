"""Build one nested document per visit, with a header and sections in reading order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, lit, struct
from pyspark.sql.types import ArrayType, StructType

from chartspark.functions.lists import collect_sorted_list
from chartspark.operators.charts import CHART_RELATIONS, Charts
from chartspark.operators.headers import RENAMED_FIELDS, build_visit_headers
from chartspark.operators.ordering import number_rows
from chartspark.operators.sections import SECTION_SCHEMA, render_sections
from chartspark.profiles import Profile
from chartspark.sources.schemas import INTEGER, TEXT, columns, get_schema
from chartspark.sources.scratch import materialize

_LEADING_SORT_COLUMNS = (
    "section_type",
    "section_date",
    "section_time",
    "source_id",
    "section_text",
)


def build_documents(
    charts: Charts, profile: Profile, extra_sections: Sequence[DataFrame] = ()
) -> DataFrame:
    """Build one document per visit; ``sections`` is null if the visit has none."""
    charts.hospital.open_all(*CHART_RELATIONS)
    nested_sections = nest_sections(
        render_sections(charts, profile, extra_sections), profile
    )
    headers = build_visit_headers(charts).select(*profile.header_fields)
    return headers.join(nested_sections, "visit_id", "left")


def build_document_parts(
    charts: Charts, profile: Profile, sections_per_part: int
) -> DataFrame:
    """Build documents split into parts of bounded size, each with the header and a part_no.

    This avoids collecting a whole visit into one row, even if it has millions of sections.
    """
    if sections_per_part < 1:
        raise ValueError(f"sections_per_part must be positive, not {sections_per_part}")
    sort_columns = _section_sort_columns(profile)
    sections = materialize(
        render_sections(charts, profile).select("visit_id", *sort_columns), "sections"
    )
    numbered = number_rows(sections, ["visit_id"], sort_columns, "position")
    parts = numbered.withColumn(
        "part_no", expr(f"(position - 1) div {sections_per_part} + 1")
    )
    headers = build_visit_headers(charts).select(*profile.header_fields)
    # Spark can split a skewed visit's parts in an inner join, but not on the right of a left join.
    with_sections = headers.join(
        nest_sections(parts, profile, ["visit_id", "part_no"]), "visit_id"
    )
    without_sections = headers.join(
        sections.select("visit_id").distinct(), "visit_id", "left_anti"
    )
    return with_sections.unionByName(
        without_sections.withColumn("part_no", lit(1)), allowMissingColumns=True
    )


def nest_sections(
    sections: DataFrame, profile: Profile, keys: Sequence[str] = ("visit_id",)
) -> DataFrame:
    """Collect the sections for each key into a sorted array of the profile's section fields."""
    sorted_sections = collect_sorted_list(
        struct(*_section_sort_columns(profile))
    ).alias("all")
    projected = arrays_zip(
        *(col(f"all.{name}").alias(name) for name in profile.section_fields)
    )
    return (
        sections.groupBy(*keys)
        .agg(sorted_sections)
        .select(*keys, projected.alias("sections"))
    )


def has_duplicate_visits(documents: DataFrame) -> bool:
    """Return whether any visit has multiple stored documents; only the ids are shuffled."""
    return not documents.groupBy("visit_id").count().where(col("count") > 1).isEmpty()


def document_schema(profile: Profile) -> StructType:
    """Return the output schema of ``build_documents``, for reading stored documents."""
    types = {column.name: column.dataType for column in get_schema("visits")}
    types |= {name: types[column] for name, column in RENAMED_FIELDS.items()}
    types |= {"registration_date": TEXT, "is_bpjs": INTEGER}
    section_schema = StructType(
        [SECTION_SCHEMA[name] for name in profile.section_fields]
    )
    header_types = {name: types[name] for name in profile.header_fields}
    return columns(**header_types, sections=ArrayType(section_schema))


def _section_sort_columns(profile: Profile) -> list[str]:
    """Return sort columns covering every output field, so order is independent of partitioning."""
    return list(dict.fromkeys([*_LEADING_SORT_COLUMNS, *profile.section_fields]))
