"""Access to one hospital's source tables and its code and wording configuration."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartspark.codes import Codes
from chartspark.functions.clinical import is_kind, is_not_deleted, is_valid_visit
from chartspark.functions.requests import targets_endpoint
from chartspark.session import run_concurrently
from chartspark.sources.files import read_relation
from chartspark.sources.schemas import conform_to_schema
from chartspark.wording import Wording


@dataclass(frozen=True, eq=False)
class Hospital:
    """Source relations, loaded lazily from ``<folder>/<relation>.<file_format>``.

    Use ``tables`` to supply relations from other sources, such as a catalog or a database.
    """

    spark: SparkSession
    folder: str | None = None
    file_format: str = "parquet"
    codes: Codes = field(default_factory=Codes)
    wording: Wording = field(default_factory=Wording)
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def at(cls, spark: SparkSession, source: "Source") -> "Hospital":
        """Resolve a job's source, which is a directory of Parquet tables or an existing Hospital."""
        return source if isinstance(source, cls) else cls(spark, str(source))

    def __getitem__(self, relation: str) -> DataFrame:
        if relation not in self._opened:
            self._opened[relation] = self._open(relation)
        return self._opened[relation]

    def open_all(self, *relations: str) -> None:
        """Open several relations concurrently instead of listing each one's files on first use."""
        unopened = set(relations) - {*self._opened, *self.tables}
        run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in sorted(unopened))
        )

    def with_tables(self, **tables: DataFrame) -> "Hospital":
        return replace(self, tables={**self.tables, **tables})

    def reopened(self) -> "Hospital":
        """Return a copy with no cached file listings, so that newly added files are picked up."""
        return replace(self)

    def held_visits(self) -> DataFrame:
        """Return visits that have a status and were not cancelled."""
        return self["visits"].where(is_valid_visit(self.codes))

    def entries(self, kind: str) -> DataFrame:
        return self["chart_entries"].where(is_kind(kind))

    def live_entries(self, kind: str) -> DataFrame:
        return self["chart_entries"].where(is_kind(kind) & is_not_deleted())

    def requests(self, *endpoints: str) -> DataFrame:
        return self["api_requests"].where(targets_endpoint(*endpoints))

    def location(self, relation: str) -> str:
        if self.folder is None:
            raise ValueError(
                f"{relation} was not supplied and there is no folder to read it from"
            )
        return f"{self.folder}/{relation}.{self.file_format}"

    def _open(self, relation: str) -> DataFrame:
        if relation in self.tables:
            return conform_to_schema(self.tables[relation], relation)
        return read_relation(
            self.spark, relation, self.location(relation), self.file_format
        )


Source = str | Hospital
