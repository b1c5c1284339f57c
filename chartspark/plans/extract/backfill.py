"""Resumable backfill of the full extract as numbered pages.

Building pages one by one would scan the clinical tables once per page. Instead, all remaining
visits are paginated up front, and pages are built and committed in batches. Source rows are
partitioned by commit in a single pass, so each commit reads only its own partition.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from chartspark.functions.clinical import is_valid_visit
from chartspark.functions.lists import count_items
from chartspark.operators.charts import SELECTION_KEYS, Charts, load_charts
from chartspark.operators.documents import build_documents, document_schema
from chartspark.operators.lots import LOT, ChartLots
from chartspark.operators.selection import paginate_visits
from chartspark.plans.extract.documents import INITIAL_CURSOR
from chartspark.profiles import EXTRACT
from chartspark.sources.hospital import Hospital, Source
from chartspark.sources.outputs import BatchedOutputTable, resolve_output_folder
from chartspark.sources.schemas import ID, columns
from chartspark.sources.scratch import materialize, scratch_step

MANIFEST_SCHEMA = columns(
    page_no=ID,
    last_visit_id=ID,
    next_cursor=ID,
    visit_count=ID,
    document_count=ID,
    section_count=ID,
)

# Commits run sequentially and each triggers dozens of Spark jobs, so keep the default count low.
_DEFAULT_COMMITS = 8
_MIN_DEFAULT_PAGES = 200


@dataclass(frozen=True)
class Backfill:
    """A backfill's output tables. Both use a batch's first page number as the batch number."""

    documents: BatchedOutputTable
    manifest: BatchedOutputTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Backfill":
        documents = BatchedOutputTable(spark, f"{folder}/documents")
        return cls(documents, BatchedOutputTable(spark, f"{folder}/manifest"))

    def read_manifest(self) -> DataFrame:
        return self.manifest.read(MANIFEST_SCHEMA)

    def read_documents(self) -> DataFrame:
        """Read the documents of all committed pages, including their page_no."""
        schema = document_schema(EXTRACT).add("page_no", ID)
        return self.documents.read(schema, only=self.manifest.complete())

    def position(self) -> tuple[int, int]:
        """Return the last committed page number and its next cursor."""
        last_batch = self.manifest.last()
        if last_batch is None:
            return 0, INITIAL_CURSOR
        pages = self.manifest.read(MANIFEST_SCHEMA, only=[last_batch])
        return tuple(pages.agg(F.max("page_no"), F.max("next_cursor")).first())


def extract_paged_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    limit: int = 100,
    pages_per_commit: int | None = None,
    max_commits: int | None = None,
) -> DataFrame:
    """Write the extract in pages of ``limit`` visits and return the manifest of page cursors.

    A page is added to the manifest only after its documents are written, and each run resumes
    after the last committed page. An interruption loses at most ``pages_per_commit`` pages, which
    defaults to an eighth of all pages with a minimum of 200. A run scans the sources once and
    stages the rows for its commits in the scratch folder. Use ``max_commits`` to stop early, to
    fit a maintenance window or the available scratch space.
    """
    if pages_per_commit is not None and pages_per_commit <= 0:
        raise ValueError(f"pages_per_commit must be positive, not {pages_per_commit}")
    hospital = Hospital.at(spark, source)
    backfill = Backfill.at(spark, resolve_output_folder(spark, output))
    last_page, cursor = backfill.position()
    visit_keys = hospital["visits"].select(*SELECTION_KEYS, "gc_visit_status")
    visits = materialize(
        paginate_visits(visit_keys, cursor, limit, first_page=last_page + 1), "pages"
    )
    page_count = math.ceil(visits.count() / limit)
    default_pages = max(
        _MIN_DEFAULT_PAGES, math.ceil((last_page + page_count) / _DEFAULT_COMMITS)
    )
    commit_starts = range(
        last_page + 1, last_page + page_count + 1, pages_per_commit or default_pages
    )[:max_commits]
    with scratch_step(spark):
        read_batch = _commit_reader(hospital, visits, commit_starts, limit)
        for first_page in commit_starts:
            with scratch_step(spark):
                charts, visit_pages = read_batch(first_page)
                documents = build_documents(charts, EXTRACT).join(
                    visit_pages, "visit_id"
                )
                _commit_pages(
                    backfill,
                    first_page,
                    documents,
                    _compute_page_bounds(visit_pages, cursor),
                )
                (cursor,) = visit_pages.agg(F.max("visit_id")).first()
    return backfill.read_manifest()


def _commit_reader(
    hospital: Hospital, visits: DataFrame, commit_starts: range, limit: int
) -> Callable[[int], tuple[Charts, DataFrame]]:
    """Return a function that loads a commit's charts and visit page numbers by its first page.

    The page numbers cover visits of every status.
    """
    page_no = col("page_no")
    visits = visits.where(page_no < commit_starts.stop)
    visit_pages = visits.select("visit_id", "page_no")
    if len(commit_starts) < 2:
        return lambda _: (
            load_charts(hospital, visits.where(is_valid_visit(hospital.codes))),
            visit_pages,
        )
    first_page = page_no - (page_no - commit_starts.start) % commit_starts.step
    partitions = ChartLots.deal(hospital, visit_pages.withColumn(LOT, first_page))
    batch_size = commit_starts.step * limit
    return lambda start: (
        partitions.charts(start, batch_size),
        partitions.visits.lot(start)["visit_id", "page_no"],
    )


def _compute_page_bounds(visits: DataFrame, cursor: int) -> DataFrame:
    pages = visits.groupBy("page_no").agg(
        F.max("visit_id").alias("next_cursor"), count("*").alias("visit_count")
    )
    page_starts = pages.select(col("page_no") + 1, "next_cursor").toDF(
        "page_no", "last_visit_id"
    )
    start_cursor = coalesce("last_visit_id", lit(cursor))
    return pages.join(page_starts, "page_no", "left").withColumn(
        "last_visit_id", start_cursor
    )


def _commit_pages(
    backfill: Backfill, first_page: int, documents: DataFrame, pages: DataFrame
) -> None:
    published = backfill.documents.batch(first_page).publish(
        documents.sortWithinPartitions("visit_id")
    )
    counts = published.groupBy("page_no").agg(
        count("*").alias("document_count"),
        F.sum(count_items("sections.section_type")).alias("section_count"),
    )
    manifest = pages.join(counts, "page_no", "left").fillna(
        0, ["document_count", "section_count"]
    )
    backfill.manifest.batch(first_page).publish(manifest.select(*MANIFEST_SCHEMA.names))
