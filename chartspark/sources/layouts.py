"""Secondary layouts: copies of source rows sorted by a lookup key.

A source can be sorted by at most one key, so looking up a few patients' allergies or a few names
requires a full scan, which a streaming job would repeat for every micro-batch. A layout scans once
and writes small files with known key ranges, so lookups can prune files that cannot match.

The files form a few sorted runs, and each row records the version of its source file. New source
files add a small run. Rows from modified or deleted files are tombstoned: lookups filter them out,
and their run is compacted only once half of it is tombstoned. The amortized cost of a refresh is
therefore proportional to the changed data, regardless of the relation's size.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    isnull,
    lit,
    split_part,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from chartspark.codes import Codes
from chartspark.operators.id_sets import IdSet
from chartspark.session import run_concurrently
from chartspark.sources.folders import (
    escape_glob,
    find,
    get_file_stats,
    read_text,
    write_text,
)
from chartspark.sources.hospital import Hospital
from chartspark.sources.ledger import Ledger, parts_to_keep
from chartspark.sources.scratch import materialize, new_scratch_folder

# Session config for the number of rows per layout file, which bounds the cost of finding one key.
ROWS_PER_FILE_CONF = "spark.chartspark.layoutFileRows"
_DEFAULT_ROWS_PER_FILE = 100_000
# Above this file count, files get larger instead. This bounds the key ranges collected and serialized.
_MOST_FILES = 65_536
_PAGE_ROWS = 2_000
_SOURCE_VERSION_COLUMN = "source_version"
_SOURCES_SCHEMA = (
    f"file long, size long, modified timestamp, {_SOURCE_VERSION_COLUMN} long"
)
# A run is compacted once this fraction of its source files, by size, has been tombstoned.
_MAX_TOMBSTONE_RATIO = 0.5


@dataclass(frozen=True)
class Lookup:
    """Defines rows derived from a relation and indexed by an integer or string ``key``.

    ``derive`` receives the relation a few files at a time. It must preserve the lineage column (see
    ``origin``) and derive each output row from a single file. If ``is_costly`` is set, its output
    is materialized before sampling and sorting so that it is evaluated only once.
    """

    name: str
    relation: str
    key: str
    derive: Callable[[DataFrame, Codes], DataFrame] = lambda rows, codes: rows
    is_costly: bool = False


def origin(rows: DataFrame) -> list[str]:
    """Return a list with the source file lineage column, or an empty list outside a layout build."""
    return [name for name in rows.columns if name == _SOURCE_VERSION_COLUMN]


class Layout:
    """Serves lookups from sorted copies where available, falling back to the source relation."""

    def __init__(
        self, hospital: Hospital, stored: dict[Lookup, "_Sorted"] | None = None
    ) -> None:
        self.hospital = hospital
        self._stored = stored or {}

    @classmethod
    def refreshed(
        cls, hospital: Hospital, folder: str, lookups: Sequence[Lookup]
    ) -> "Layout":
        """Incrementally refresh the sorted copies under ``folder`` from their source files.

        Each relation is listed once, and its rows are read only if the listing has changed.
        Relations supplied as DataFrames are skipped because their changes cannot be detected.
        """
        file_lookups = [
            lookup for lookup in lookups if lookup.relation not in hospital.tables
        ]
        relations = sorted({lookup.relation for lookup in file_lookups})
        listing_steps = (
            partial(_Listing.of, hospital, relation) for relation in relations
        )
        listings = dict(
            zip(relations, run_concurrently(hospital.spark, *listing_steps))
        )

        def refresh(lookup: Lookup) -> _Sorted:
            ledger = Ledger(hospital.spark, f"{folder}/{lookup.name}")
            return _refresh_lookup(hospital, lookup, ledger, listings[lookup.relation])

        refresh_steps = (partial(refresh, lookup) for lookup in file_lookups)
        return cls(
            hospital,
            dict(zip(file_lookups, run_concurrently(hospital.spark, *refresh_steps))),
        )

    def stores(self, lookup: Lookup) -> bool:
        return lookup in self._stored

    def rows(self, lookup: Lookup, ids: IdSet) -> DataFrame:
        """Return the rows whose lookup key is in ``ids``."""
        if self.stores(lookup):
            return ids.keep(self._stored[lookup].near(ids), lookup.key)
        derived = lookup.derive(self.hospital[lookup.relation], self.hospital.codes)
        return ids.keep(derived, lookup.key)

    def rows_of(self, lookup: Lookup, keys: DataFrame) -> DataFrame:
        """Return the rows whose key appears in the same-named column of the materialized ``keys``."""
        return self.rows(lookup, IdSet.of(keys.select(lookup.key)))


def find_unused_runs(spark: SparkSession, folder: str) -> list[str]:
    """Return the merged, compacted or orphaned layout directories that are no longer referenced."""
    unused = []
    for ledger in _list_ledgers(spark, folder):
        state = ledger.state()
        referenced = {
            run.get(field)
            for run in state.get("runs", [])
            for field in ("name", "sources")
        }
        unused += ledger.unused(referenced.union(state.get("withdrawn", [])))
    return unused


def purge_runs(spark: SparkSession, folder: str) -> dict[str, int]:
    """Rewrite runs to remove tombstoned rows, and return the number of rows purged per lookup."""
    ledgers = _list_ledgers(spark, folder)
    purged_counts = run_concurrently(
        spark, *(partial(_purge_ledger, ledger) for ledger in ledgers)
    )
    return {
        ledger.folder.rpartition("/")[2]: count
        for ledger, count in zip(ledgers, purged_counts)
    }


def _list_ledgers(spark: SparkSession, folder: str) -> list[Ledger]:
    return [
        Ledger(spark, manifest.rpartition("/")[0])
        for manifest in find(spark, folder, "*/_manifest")
    ]


@dataclass(frozen=True)
class _Sorted:
    """Index over a lookup's sorted runs, holding the path, min key and max key of each file."""

    runs: "_Runs"
    files: list[tuple]

    def near(self, ids: IdSet) -> DataFrame:
        return self.runs.current_rows(_find_files_for_ids(self.files, ids)).drop(
            _SOURCE_VERSION_COLUMN
        )


def _find_files_for_ids(file_ranges: list[tuple], ids: IdSet) -> list[str]:
    if len(file_ranges) < 2:
        return [path for path, _, _ in file_ranges]
    paths, min_keys, max_keys = np.array(file_ranges, object).T

    # Nested functions are pickled by value, so executors do not need this package installed.
    def find_file_indices(keys: list) -> np.ndarray:
        sorted_keys = np.array(sorted(keys), object)
        return np.flatnonzero(
            sorted_keys.searchsorted(min_keys)
            < sorted_keys.searchsorted(max_keys, "right")
        )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [find_file_indices(batch[0].drop_null().to_pylist())], ["number"]
            )

    if ids.is_listed:
        return list(paths[find_file_indices(ids.listed)])
    file_indices = ids.unlisted.mapInArrow(match_batches, "number long").distinct()
    return [paths[index] for (index,) in file_indices.collect()]


@dataclass(frozen=True)
class _Listing:
    """A relation's file listing and its digest, built from metadata without opening any files."""

    files: DataFrame
    digest: str

    @classmethod
    def of(cls, hospital: Hospital, relation: str) -> "_Listing":
        location = hospital.location(relation)
        binary_files = hospital.spark.read.load(
            location, "binaryFile", recursiveFileLookup="true"
        )
        metadata_exprs = "xxhash64(file_path)", "file_size", "file_modification_time"
        files = (
            binary_files.select("_metadata.*")
            .selectExpr(*metadata_exprs)
            .toDF("file", "size", "modified")
        )
        files = files.withColumn(_SOURCE_VERSION_COLUMN, xxhash64(*files.columns))
        count, checksum = files.agg(
            F.count("*"), bit_xor(_SOURCE_VERSION_COLUMN)
        ).first()
        return cls(files, f"{count}:{checksum}")


def _refresh_lookup(
    hospital: Hospital, lookup: Lookup, ledger: Ledger, listing: _Listing
) -> _Sorted:
    state, codes = ledger.state(), repr(hospital.codes)
    is_compatible = state.get("codes") == codes and "withdrawn" in state
    if not is_compatible or state["digest"] != listing.digest:
        runs = state["runs"] if is_compatible else []
        updates = _update_runs(hospital, lookup, ledger, runs, listing.files)
        state = {"codes": codes, "digest": listing.digest, "key": lookup.key, **updates}
        ledger.commit(lambda _: state)
    run_paths = (ledger.part(run["name"]) for run in state["runs"])
    file_ranges = [
        file
        for path in run_paths
        for file in _list_file_key_ranges(hospital.spark, path)
    ]
    return _Sorted(_Runs.of(ledger, state), file_ranges)


def _update_runs(
    hospital: Hospital,
    lookup: Lookup,
    ledger: Ledger,
    runs: list[dict],
    files: DataFrame,
) -> dict:
    """Tombstone source file versions that are no longer listed, and write a new run.

    The new run merges the new files, the live rows of runs that reached the tombstone threshold,
    and any runs that are small relative to those two. Only the new files are read from the source.
    """
    new_files = materialize(
        files.subtract(_read_source_listing(ledger, runs)) if runs else files,
        "new-files",
    )
    # Reopen the source after listing the files, so that it includes all of them.
    rows, size_bytes = _derive_lookup_rows(hospital.reopened(), lookup, new_files)
    runs, tombstones = _tombstone_files(ledger, runs, files)
    stale_runs = [run for run in runs if run["lost"] >= _MAX_TOMBSTONE_RATIO]
    healthy_runs = sorted(
        (run for run in runs if run not in stale_runs),
        key=itemgetter("rows"),
        reverse=True,
    )

    live_row_estimate = sum(
        math.ceil(run["rows"] * (1 - run["lost"])) for run in stale_runs
    )
    # Counting costs an extra pass. It is only needed to compare sizes with other runs, or when an
    # estimate of one row per byte would exceed the file count limit.
    needs_count = bool(
        healthy_runs
    ) or size_bytes + live_row_estimate > _MOST_FILES * _get_rows_per_file(
        hospital.spark
    )
    row_counts = [
        *(run["rows"] for run in healthy_runs),
        (rows.count() if needs_count else 0) + live_row_estimate,
    ]
    retained_runs = healthy_runs[: parts_to_keep(row_counts)]
    runs_to_merge = [
        run
        for run in healthy_runs[len(retained_runs) :] + stale_runs
        if run["lost"] < 1
    ]
    store = _Runs(ledger, lookup.key, rows.schema, tombstones)
    if runs_to_merge:
        live_rows, live_files = store.rest_of(runs_to_merge)
        rows = rows.union(live_rows)
        new_files = new_files.union(live_files)
    return {
        "schema": store.schema.jsonValue(),
        "runs": [
            *retained_runs,
            store.write(rows, new_files, sum(row_counts[len(retained_runs) :])),
        ],
        "withdrawn": tombstones if any(run["lost"] for run in retained_runs) else [],
    }


def _derive_lookup_rows(
    hospital: Hospital, lookup: Lookup, files: DataFrame
) -> tuple[DataFrame, int]:
    """Return the lookup's rows for a materialized file listing, and the size in bytes of their files.

    Filtering on modification time prunes older files without opening them.
    """
    min_modified, size_bytes = (
        files.agg(F.min(unix_micros("modified")), F.sum("size")).fillna(0).first()
    )
    source = hospital[lookup.relation]
    recent_rows = source.where(
        f"_metadata.file_modification_time >= timestamp_micros({min_modified})"
    )
    with_file_hash = recent_rows.withColumn("file", xxhash64("_metadata.file_path"))
    versioned_rows = with_file_hash.join(
        files.select("file", _SOURCE_VERSION_COLUMN), "file"
    ).drop("file")
    rows = lookup.derive(versioned_rows, hospital.codes)
    if not origin(rows):
        raise ValueError(
            f"the lookup {lookup.name} does not keep the origin of its rows"
        )
    keyed_rows = rows.dropna(subset=lookup.key)
    if not lookup.is_costly:
        return keyed_rows, size_bytes
    location = new_scratch_folder(hospital.spark, lookup.name)
    keyed_rows.write.parquet(location)
    _, size_bytes = get_file_stats(hospital.spark, location, "part-*")
    return _read(hospital.spark, keyed_rows.schema, [location]), size_bytes


def _tombstone_files(
    ledger: Ledger, runs: list[dict], files: DataFrame
) -> tuple[list[dict], list[str]]:
    """Return the runs with updated tombstone ratios (``lost``), and any tombstone part written."""
    if not runs:
        return [], []
    current_versions = files.select(
        _SOURCE_VERSION_COLUMN, lit(True).alias("is_listed")
    )
    part_name = split_part("_metadata.file_path", lit("/"), lit(-2))
    sources = (
        _read_source_listing(ledger, runs)
        .withColumn("part", part_name)
        .join(current_versions, _SOURCE_VERSION_COLUMN, "left")
    )
    is_removed = isnull("is_listed")
    weight = col("size") + 1
    tombstone_ratio = F.sum(when(is_removed, weight).otherwise(0)) / F.sum(weight)
    ratio_by_part = dict(sources.groupBy("part").agg(tombstone_ratio).collect())
    runs = [run | {"lost": ratio_by_part.get(run["sources"], 1)} for run in runs]
    if all(run["lost"] in (0, 1) for run in runs):
        return runs, []
    name, location = ledger.new_part("withdrawn")
    sources.where(is_removed).select(_SOURCE_VERSION_COLUMN).write.parquet(location)
    return runs, [name]


def _purge_ledger(ledger: Ledger) -> int:
    """Purge tombstoned rows, retrying from the latest state if a concurrent refresh commits first."""
    while (state := ledger.state()).get("withdrawn"):
        store, runs = _Runs.of(ledger, state), state["runs"]
        dirty_runs, clean_runs = [run for run in runs if run["lost"]], [
            run for run in runs if not run["lost"]
        ]
        count_before = sum(run["rows"] for run in dirty_runs)
        compacted_run = store.write(*store.rest_of(dirty_runs), count_before)
        new_state = state | {"runs": [*clean_runs, compacted_run], "withdrawn": []}
        if ledger.commit(
            lambda latest_state: new_state if latest_state == state else None
        ):
            return count_before - compacted_run["rows"]
    return 0


@dataclass(frozen=True)
class _Runs:
    """Reads and writes one lookup's runs, excluding files tombstoned in the ``withdrawn`` parts.

    Each run has a ``name``, a source listing (``sources``), a row count (``rows``) and a tombstone
    ratio (``lost``).
    """

    ledger: Ledger
    key: str
    schema: StructType
    withdrawn: list[str]

    @classmethod
    def of(cls, ledger: Ledger, state: dict) -> "_Runs":
        return cls(
            ledger,
            state["key"],
            StructType.fromJson(state["schema"]),
            state["withdrawn"],
        )

    def current_rows(self, paths: list[str]) -> DataFrame:
        return self._current(_read(self.ledger.spark, self.schema, paths))

    def rest_of(self, runs: list[dict]) -> tuple[DataFrame, DataFrame]:
        """Return the rows and source files of ``runs`` that have not been tombstoned."""
        rows = self.current_rows([self.ledger.part(run["name"]) for run in runs])
        return rows, self._current(_read_source_listing(self.ledger, runs))

    def write(self, rows: DataFrame, files: DataFrame, expected_rows: int) -> dict:
        (name, location), (sources_name, sources_location) = map(
            self.ledger.new_part, ("rows", "sources")
        )
        count = _write_run(rows, expected_rows, self.key, location)
        files.write.parquet(sources_location)
        return {"name": name, "sources": sources_name, "rows": count, "lost": 0}

    def _current(self, rows: DataFrame) -> DataFrame:
        if not self.withdrawn:
            return rows
        tombstones = _read(
            self.ledger.spark,
            f"{_SOURCE_VERSION_COLUMN} long",
            map(self.ledger.part, self.withdrawn),
        )
        return rows.join(tombstones, _SOURCE_VERSION_COLUMN, "left_anti").select(
            *rows.columns
        )


def _read_source_listing(ledger: Ledger, runs: list[dict]) -> DataFrame:
    return _read(
        ledger.spark, _SOURCES_SCHEMA, (ledger.part(run["sources"]) for run in runs)
    )


def _read(
    spark: SparkSession, schema: StructType | str, paths: Iterable[str]
) -> DataFrame:
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


def _get_rows_per_file(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_FILE_CONF, str(_DEFAULT_ROWS_PER_FILE)))


def _write_run(rows: DataFrame, expected_rows: int, key: str, location: str) -> int:
    """Write a sorted run and return its row count. Salting by row hash spreads hot keys over tasks and files."""
    spark = rows.sparkSession
    options = {
        "maxRecordsPerFile": max(
            _get_rows_per_file(spark), math.ceil(expected_rows / _MOST_FILES)
        ),
        "parquet.page.row.count.limit": _PAGE_ROWS,
    }
    partitioned = rows.repartitionByRange(key, F.hash(*rows.columns))
    # Sort by key only: including the hash would recompute it for both rows on every tie.
    partitioned.sortWithinPartitions(key).write.options(**options).parquet(location)
    by_file = _read(spark, rows.schema, [location]).groupBy("_metadata.file_name")
    file_stats = by_file.agg(F.min(key), F.max(key), F.count("*")).collect()
    write_text(
        spark,
        f"{location}/_ranges.json",
        json.dumps([file_range for *file_range, _ in file_stats]),
    )
    return sum(count for *_, count in file_stats)


def _list_file_key_ranges(spark: SparkSession, location: str) -> list[tuple]:
    ranges = json.loads(read_text(spark, f"{location}/_ranges.json"))
    return [
        (f"{location}/{name}", min_key, max_key) for name, min_key, max_key in ranges
    ]
