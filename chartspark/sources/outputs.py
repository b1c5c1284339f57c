"""Versioned outputs that a rerun replaces only after it succeeds.

Every run writes a new numbered version, which is committed once Spark writes its ``_SUCCESS``
marker. A failed run therefore has no effect on readers, and no job ever deletes or overwrites
anything under an output folder. Each table supports only one writer at a time.
"""

import json
import logging
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartspark.sources.files import write_files
from chartspark.sources.folders import find, find_descending, move, write_text
from chartspark.sources.scratch import new_scratch_folder

log = logging.getLogger(__name__)

_VERSION_PARTITION_PREFIX = "output_version="
# Maximum number of batches to look up by name; above this, listing all batches is faster.
_PROBED_BATCHES = 64


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, defaulting to a scratch folder that is deleted by application exit."""
    return output or new_scratch_folder(spark, "output")


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of versions (``v000001``, ``v000002``, ...); the latest committed one is current."""

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        output: str | None,
        name: str,
        file_format: str = "parquet",
    ) -> Self:
        return cls(spark, f"{resolve_output_folder(spark, output)}/{name}", file_format)

    def current(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        success_markers = find(self.spark, self.folder, "v[0-9]*/_SUCCESS")
        return max(
            (_parent_path(marker) for marker in success_markers),
            key=_parse_folder_number,
            default=None,
        )

    def next_version(self) -> str:
        """Return a version path numbered after all earlier attempts, committed or not."""
        existing_numbers = [
            _parse_folder_number(version)
            for version in find(self.spark, self.folder, "v[0-9]*")
        ]
        return f"{self.folder}/v{max(existing_numbers, default=0) + 1:06d}"

    def publish(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        codec: str | None = None,
    ) -> DataFrame:
        """Write ``rows`` as the new current version and return them read back from storage."""
        version = self.next_version()
        write_files(rows, version, self.file_format, partition_by, codec)
        version = self._make_current(version)
        log.info("published %s", version)
        return self.spark.read.load(version, self.file_format, rows.schema)

    def read(self, schema: StructType | None = None) -> DataFrame:
        return self.spark.read.load(self.require_current(), self.file_format, schema)

    def require_current(self) -> str:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing has been published to {self.folder}")
        return version

    def report(self, **metrics: object) -> None:
        """Log a run's metrics and write them to ``_report.json`` in the current version."""
        version = self.require_current()
        report_json = json.dumps(metrics)
        log.info("%s: %s", version, report_json)
        write_text(self.spark, f"{version}/_report.json", report_json + "\n")

    def _make_current(self, version: str) -> str:
        return version


class Output(VersionedFolder):
    """A table whose folder holds only the current version, so any reader can load it directly.

    Rows are stored in the partition ``output_version=N``. Versions are staged in the sibling folder
    ``_versions/<table>`` and swapped in with two renames; the replaced version is moved back there.
    """

    def current(self) -> str | None:
        """Return the published version, or the latest committed one if a swap was interrupted."""
        return (
            max(self._shown(), key=_parse_folder_number, default=None)
            or self._aside().current()
        )

    def next_version(self) -> str:
        staging = self._aside()
        number = max(
            [
                _parse_folder_number(staging.next_version()),
                *(_parse_folder_number(v) + 1 for v in self._shown()),
            ]
        )
        return f"{staging.folder}/v{number:06d}"

    def _make_current(self, version: str) -> str:
        for old_version in self._shown():
            move(
                self.spark,
                old_version,
                f"{self._aside().folder}/v{_parse_folder_number(old_version):06d}",
            )
        published_path = (
            f"{self.folder}/{_VERSION_PARTITION_PREFIX}{_parse_folder_number(version)}"
        )
        move(self.spark, version, published_path)
        return published_path

    def _shown(self) -> list[str]:
        return [
            _parent_path(marker)
            for marker in find(
                self.spark, self.folder, f"{_VERSION_PARTITION_PREFIX}[0-9]*/_SUCCESS"
            )
        ]

    def _aside(self) -> VersionedFolder:
        parent, separator, name = self.folder.rstrip("/").rpartition("/")
        return VersionedFolder(self.spark, f"{parent}{separator}_versions/{name}")


@dataclass(frozen=True)
class BatchedOutputTable:
    """A Parquet table of numbered batches, each stored in its own ``VersionedFolder``.

    Rewriting a batch replaces its earlier attempt, so retries do not create duplicates.
    """

    spark: SparkSession
    folder: str

    def batch(self, number: int) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.folder}/batch{number:09d}")

    def last(self, before: int | None = None) -> int | None:
        """Return the latest committed batch number without opening older batches."""
        numbers = map(
            _parse_folder_number,
            find_descending(self.spark, self.folder, "batch[0-9]*"),
        )
        candidates = (number for number in numbers if before is None or number < before)
        return next(
            (number for number in candidates if self.batch(number).current()), None
        )

    def complete(self, only: Collection[int] | None = None) -> dict[int, str]:
        """Map committed batch numbers (all, or ``only`` these) to current paths, in batch order."""
        lookup_by_name = only is not None and len(only) <= _PROBED_BATCHES
        suffixes = (
            [f"{number:09d}" for number in only] if lookup_by_name else ["[0-9]*"]
        )
        patterns = (f"batch{suffix}/v[0-9]*/_SUCCESS" for suffix in suffixes)
        versions = [
            _parent_path(marker)
            for p in patterns
            for marker in find(self.spark, self.folder, p)
        ]
        oldest_first = sorted(
            (_parse_folder_number(_parent_path(v)), _parse_folder_number(v), v)
            for v in versions
        )
        return {
            n: version for n, _, version in oldest_first if only is None or n in only
        }

    def read(
        self, schema: StructType, only: Collection[int] | None = None
    ) -> DataFrame:
        """Read all committed batches, or ``only`` these; the result is empty if there are none."""
        return self.spark.read.load(
            list(self.complete(only).values()), "parquet", schema
        )


def _parent_path(path: str) -> str:
    return path.rsplit("/", 1)[0]


def _parse_folder_number(folder: str) -> int:
    return int(re.search(r"[0-9]+", folder.rsplit("/", 1)[-1]).group())
