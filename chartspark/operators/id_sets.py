"""Filter a large table by a set of ids, using predicate pushdown where possible."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Session config for the maximum number of ids inlined into a query plan as an IN list.
MAX_LISTED_IDS_CONF = "spark.chartspark.listedIds"
_DEFAULT_MAX_LISTED_IDS = 2_000

_MAX_RANGES = 32
_CELL_COUNT = 4_096
_NARROW_GAP_CELLS = 8
# Maximum number of 64-bit words in a bitmap, which caps the broadcast size for any id set.
_MAX_BITMAP_WORDS = 1 << 19


@dataclass(frozen=True, eq=False)
class IdSet:
    """The distinct non-null integer or string ids in a column of a materialized table.

    A small set becomes an IN predicate, which lets Parquet skip row groups with no matching ids.
    This avoids a full table scan when reading one patient's history. A larger set becomes range
    predicates that exclude the widest gaps between ids, followed by a broadcast bitmap. Other rows
    are therefore dropped in the scan stage, even when the ids are too many to broadcast.
    """

    size: int
    _tests: list[str]
    listed: list | None = None
    unlisted: DataFrame | None = None
    # Maximum minus minimum of the unlisted ids; None for string ids.
    _span: int | None = None

    @classmethod
    def of(cls, ids: DataFrame) -> "IdSet":
        """Build an IdSet from a single-column DataFrame."""
        return next(cls.per_column(ids))

    @classmethod
    def if_few(cls, ids: DataFrame) -> "IdSet | None":
        """Like ``of``, but return None if there are too many rows for an IN list."""
        rows = _collect_if_small(ids)
        return None if rows is None else cls._listed({row[0] for row in rows})

    @classmethod
    def per_column(cls, df: DataFrame) -> Iterator["IdSet"]:
        """Lazily build one IdSet per column; a small DataFrame needs only one Spark job."""
        df = df.toDF(*(f"id{i}" for i in range(len(df.columns))))
        if (rows := _collect_if_small(df)) is not None:
            return (cls._listed({row[name] for row in rows}) for name in df.columns)
        return (cls._measured(df.select(name).toDF("id")) for name in df.columns)

    @property
    def is_listed(self) -> bool:
        return self.unlisted is None

    def near(self, column: str) -> Column:
        """Return the pushdown predicate, which may have false positives, for use before a join."""
        return expr(
            " OR ".join(f"{column} {predicate}" for predicate in self._tests) or "false"
        )

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` value is in this set."""
        prefiltered = df.where(self.near(column))
        if self.is_listed:
            return prefiltered
        if self._span is not None and self._span < 64 * (_MAX_BITMAP_WORDS - 1):
            return _filter_by_bitmap(
                prefiltered, column, self.unlisted, lambda key: key.cast("long")
            )
        # Hash collisions cause a few false positives, which the semi join removes.
        candidates = _filter_by_bitmap(
            prefiltered, column, self.unlisted, self._hashed_bit
        )
        return candidates.join(
            self.unlisted.toDF("_id"), col(column) == col("_id"), "left_semi"
        )

    def _hashed_bit(self, key: Column) -> Column:
        hashed = xxhash64(key if self._span is None else key.cast("long"))
        return pmod(hashed, lit(min(16 * self.size, 64 * _MAX_BITMAP_WORDS)))

    @classmethod
    def _listed(cls, ids: set) -> "IdSet":
        sorted_ids = sorted(ids - {None})
        predicates = (
            [f"IN ({', '.join(map(_to_sql_literal, sorted_ids))})"]
            if sorted_ids
            else []
        )
        return cls(len(sorted_ids), predicates, sorted_ids)

    @classmethod
    def _measured(cls, ids: DataFrame) -> "IdSet":
        distinct_ids = ids.dropna().distinct()
        size, min_id, max_id = distinct_ids.agg(
            count("*"), F.min("id"), F.max("id")
        ).first()
        if size <= _get_max_listed_ids(ids):
            return cls._listed({row.id for row in distinct_ids.collect()})
        span = None if isinstance(min_id, str) else max_id - min_id
        ranges = [(min_id, max_id)] if span is None else _compute_id_ranges(ids, span)
        predicates = [
            f"BETWEEN {_to_sql_literal(low)} AND {_to_sql_literal(high)}"
            for low, high in ranges
        ]
        return cls(size, predicates, unlisted=ids, _span=span)


def _filter_by_bitmap(
    df: DataFrame, column: str, ids: DataFrame, to_bit_index: Callable[[Column], Column]
) -> DataFrame:
    """Keep rows whose ``column`` maps to a set bit in the ids' bitmap, without shuffling ``df``."""

    def get_word_and_mask(name: str) -> tuple[Column, Column]:
        bit_index = to_bit_index(col(name))
        mask = call_function(
            "shiftleft", lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
        )
        return shiftright(bit_index, 6), mask

    word, mask = get_word_and_mask("id")
    bitmap = ids.dropna().groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    word, mask = get_word_and_mask(column)
    is_set = (word == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def _get_max_listed_ids(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_LISTED_IDS_CONF, str(_DEFAULT_MAX_LISTED_IDS))
    )


def _collect_if_small(df: DataFrame) -> list[Row] | None:
    max_rows = _get_max_listed_ids(df)
    rows = df.orderBy(df.columns[0]).take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def _compute_id_ranges(ids: DataFrame, span: int) -> list[tuple[int, int]]:
    """Return inclusive ranges that cover the ids, split at the widest gaps.

    Each range adds a predicate to evaluate per row, so gaps of only a few cells are ignored.
    """
    cell_width = span // _CELL_COUNT + 1
    cell = expr(f"id div {cell_width}").alias("cell")
    cell_bounds = sorted(
        ids.dropna().groupBy(cell).agg(F.min("id"), F.max("id")).drop("cell").collect()
    )
    gaps = {
        i: cell_bounds[i][0] - cell_bounds[i - 1][1] for i in range(1, len(cell_bounds))
    }
    wide_gap_indices = (
        i for i, gap in gaps.items() if gap > _NARROW_GAP_CELLS * cell_width
    )
    splits = nlargest(_MAX_RANGES - 1, wide_gap_indices, key=gaps.get)
    return [
        (cell_bounds[a][0], cell_bounds[b - 1][1])
        for a, b in pairwise([0, *sorted(splits), len(cell_bounds)])
    ]


def _to_sql_literal(value: int | str) -> str:
    """Format an id as a SQL literal, hex-encoding strings to prevent SQL injection."""
    return (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value:d}"
    )
