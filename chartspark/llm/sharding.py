"""Shard rows with Maglev consistent hashing (Eisenbud et al., 2016).

Shards fill a lookup table in round-robin order, so their slot counts differ by at most one. Adding
or removing a shard reassigns little more than that shard's share of the slots. The table depends
only on the parameters, and rows are assigned by hashing their key and applying a broadcast join.
"""

import math
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

from chartspark.llm.tables import unique_column_name
from chartspark.sources.outputs import Output

TABLE_SIZE = 65_537
# Caps the broadcast size while allowing 100 slots per shard for 10,000 shards.
MAX_TABLE_SIZE = 1_048_583


def fill_slots(shards: Iterable[int], table_size: int = TABLE_SIZE) -> list[int]:
    """Return the shard for each slot. Shards take turns claiming their next preferred free slot."""
    shards = sorted(set(shards))
    if not 2 <= table_size <= MAX_TABLE_SIZE or not _is_prime(table_size):
        raise ValueError(f"table_size must be a prime of at most {MAX_TABLE_SIZE}")
    if not 1 <= len(shards) <= table_size:
        raise ValueError("there must be at least one shard, and at most one per slot")
    permutations = {shard: _slot_permutation(shard, table_size) for shard in shards}
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(shards), table_size):
        slot_to_shard[
            next(slot for slot in permutations[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(table_size)]


def build_lookup_table(
    spark: SparkSession, shards: int | Iterable[int], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Build the ``slot`` to ``shard`` lookup table from a shard count or explicit shard ids."""
    slot_to_shard = fill_slots(
        range(shards) if isinstance(shards, int) else shards, table_size
    )
    shard_array = split(lit(",".join(map(str, slot_to_shard))), ",").cast("array<int>")
    return spark.range(0, 1, 1, 1).select(
        posexplode(shard_array).alias("slot", "shard")
    )


def assign_shards(
    df: DataFrame,
    shards: int | Iterable[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add or replace the ``shard`` column without a shuffle.

    The shard depends only on the key's string representation, so it is stable across column type
    changes. Rows with equal keys, including nulls, go to the same shard and are all kept. Other
    columns are unrestricted, and empty input produces empty output.
    """
    df = df if key == "shard" else df.drop("shard")
    slot_column = unique_column_name(df, "slot")
    shard_column = unique_column_name(df, "owner")
    lookup = build_lookup_table(df.sparkSession, shards, table_size).toDF(
        slot_column, shard_column
    )
    hashed = df.withColumn(
        slot_column, pmod(xxhash64(col(key).cast("string")), lit(table_size))
    )
    joined = hashed.join(broadcast(lookup), slot_column)
    return joined.withColumn("shard", col(shard_column)).drop(slot_column, shard_column)


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Publish a new table version as Parquet partitioned by ``shard``, and return its rows.

    A rerun supersedes the previous version only on success and deletes no files. Spark splits
    large or skewed shards across multiple tasks and files.
    """
    table = Output(sharded.sparkSession, folder)
    return table.publish(sharded.hint("rebalance", "shard"), partition_by=["shard"])


def _slot_permutation(shard: int, table_size: int) -> Iterator[int]:
    """Return the shard's slot preference order. A prime size lets any stride visit every slot."""
    digest = sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % table_size
    stride = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return ((offset + i * stride) % table_size for i in range(table_size))


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))
