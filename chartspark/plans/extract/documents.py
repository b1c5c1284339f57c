"""Full and paginated extracts of visit documents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring

from chartspark.functions.clinical import is_valid_visit
from chartspark.operators.charts import SELECTION_KEYS, Charts, load_charts
from chartspark.operators.documents import (
    build_document_parts,
    build_documents,
    document_schema,
)
from chartspark.operators.replies import json_schema, to_json_struct
from chartspark.operators.selection import get_page_after
from chartspark.profiles import EXTRACT, LEGACY_EXTRACT
from chartspark.sources.files import TEXT_CODEC, validate_format
from chartspark.sources.folders import find
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.outputs import Output
from chartspark.sources.scratch import materialize

# Clients start from this cursor, so visits with lower ids are never part of an extract.
INITIAL_CURSOR = 0


@dataclass(frozen=True)
class Page:
    """A page of documents and the cursor for the next page."""

    documents: DataFrame
    next_cursor: int


def extract_visit_documents(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    file_format: str = "parquet",
    legacy: bool = False,
) -> DataFrame:
    """Write one compact document per visit to ``documents``, as Parquet or JSON Lines.

    The table is partitioned by the year of registration_date. ``legacy`` reproduces the behavior
    of older extracts: procedures for a single visit only, and a second discharge section.
    """
    validate_format(file_format, ("parquet", "json"))
    charts = load_extract_charts(Hospital.at(spark, source))
    documents = build_documents(charts, LEGACY_EXTRACT if legacy else EXTRACT)
    return _publish_documents(
        documents, Output.under(spark, output, "documents", file_format)
    )


def extract_documents_legacy(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the extract as JSON Lines with legacy behavior, for backward compatibility."""
    return extract_visit_documents(spark, source, output, "json", legacy=True)


def extract_document_parts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    sections_per_part: int = 20,
) -> DataFrame:
    """Write the extract to ``document_parts``, splitting large documents into numbered parts.

    Use this when a consumer limits document size or a visit is too large for a single row. Ordered
    by part_no, a visit's parts contain exactly the sections of its full document.
    """
    charts = load_extract_charts(Hospital.at(spark, source))
    parts = build_document_parts(charts, EXTRACT, sections_per_part)
    return Output.under(spark, output, "document_parts").publish(parts)


def extract_visit_page(
    spark: SparkSession,
    source: Source,
    limit: int | None = 100,
    last_visit_id: int = 123,
) -> DataFrame:
    """Return one page of documents for a polling client, with the next cursor on every row."""
    page = extract_page(spark, source, limit, last_visit_id)
    return page.documents.withColumn("next_cursor", lit(page.next_cursor).cast("long"))


def extract_page(
    spark: SparkSession,
    source: Source,
    limit: int | None = None,
    last_visit_id: int = INITIAL_CURSOR,
    legacy: bool = False,
) -> Page:
    """Return documents for the next ``limit`` visits after the cursor, or all if there is no limit.

    Cancelled visits count towards the limit but have no document, so a page can be short or
    empty while visits remain. The cursor still advances; it is unchanged only when none remain.
    """
    hospital = Hospital.at(spark, source)
    visits = hospital["visits"].select(*SELECTION_KEYS, "gc_visit_status")
    page = materialize(get_page_after(visits, last_visit_id, limit), "page")
    (max_visit_id,) = page.agg(F.max("visit_id")).first()
    charts = load_charts(hospital, page.where(is_valid_visit(hospital.codes)))
    documents = build_documents(charts, LEGACY_EXTRACT if legacy else EXTRACT)
    return Page(documents, last_visit_id if max_visit_id is None else max_visit_id)


def read_extract(spark: SparkSession, output: str) -> DataFrame:
    """Read the Parquet or JSON Lines documents that ``extract_visit_documents`` wrote to ``output``."""
    version_path = Output.under(spark, output, "documents").require_current()
    if find(spark, version_path, "*/*.json"):
        return _restore_documents(
            spark.read.json(version_path, json_schema(EXTRACT), mode="FAILFAST")
        )
    return _restore_documents(
        spark.read.schema(document_schema(EXTRACT)).parquet(version_path)
    )


def load_extract_charts(hospital: Hospital) -> Charts:
    """Load the charts of all visits eligible for extraction."""
    return Charts(hospital, filter_extractable_visits(hospital["visits"], hospital))


def filter_extractable_visits(visits: DataFrame, hospital: Hospital) -> DataFrame:
    return get_page_after(visits, INITIAL_CURSOR, None).where(
        is_valid_visit(hospital.codes)
    )


def _publish_documents(documents: DataFrame, table: Output) -> DataFrame:
    if table.file_format == "json":
        documents = documents.select(to_json_struct(EXTRACT).alias("json")).select(
            "json.*"
        )
    year = coalesce(substring("registration_date", 1, 4), lit("unknown"))
    codec = TEXT_CODEC if table.file_format == "parquet" else None
    return _restore_documents(
        table.publish(documents.withColumn("year", year), ["year"], codec)
    )


def _restore_documents(stored: DataFrame) -> DataFrame:
    sections = col("sections").cast(document_schema(EXTRACT)["sections"].dataType)
    return stored.select(*EXTRACT.header_fields, sections.alias("sections"))
