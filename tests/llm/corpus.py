"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Callable, Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chartspark.statements import load_statement
from tests.support.compare import assert_same_rows

SYLLABLES_BY_LANGUAGE = {
    "north": "ka lo mi ten sur vai ko nen hel ja ri tu".split(),
    "south": "za bre que ño ci ll ado ción gu por es da".split(),
    "east": "жи ло ва ст ни ко пр ем ду ра бы че".split(),
    "west": "wy dd ch gw yn ff rh th aw oe wch ym".split(),
}

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "a b bucket class_id component fingerprint item kept key leaks length n notices offset owner "
    "p prediction rank row s score secrets size slot start v"
).split()


def generate_words(rng: Random, length: int, language: str = "north") -> list[str]:
    """Generate words in a synthetic language where short words are more frequent than long ones."""
    syllable_counts = rng.choices((1, 2, 3, 4), (4, 3, 3, 2), k=length)
    return [
        "".join(rng.choices(SYLLABLES_BY_LANGUAGE[language], k=count))
        for count in syllable_counts
    ]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[index : index + num_removed] = generate_words(rng, num_added)
    return words


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) or (doc_id, text, lang) tuples.

    Also adds a constant column for each name in ``CONFLICTING_COLUMN_NAMES``.
    """
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    df = spark.createDataFrame(table).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int | None, dict]:
    return {row[id_col]: row for row in df.toArrow().to_pylist()}


def assert_matches_statement(
    job: Callable, spark: SparkSession, data_dir: Path, table_name: str
) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        expected = pa.table(connection.sql(load_statement(job.__name__)))
    result_df = job(spark, str(data_dir))
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using naive set merging."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_lcs_length(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for a_item in a:
        prev_row, row = row, [0]
        for j, b_item in enumerate(b):
            row.append(
                prev_row[j] + 1 if a_item == b_item else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def reference_edit_distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for a_item in a:
        prev_row, row = row, [row[0] + 1]
        for j, b_item in enumerate(b):
            row.append(
                min(prev_row[j] + (a_item != b_item), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]
