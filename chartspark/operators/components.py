"""Connected components of a graph of any size and diameter."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from chartspark.operators.skew import join_aggregate
from chartspark.sources.schemas import columns
from chartspark.sources.scratch import materialize

# Target task size. Once all cores are in use, tasks grow up to _MAX_TASK_SIZE_FACTOR times this.
EDGES_PER_TASK = 25_000
_MAX_TASK_SIZE_FACTOR = 40


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every ``node`` of the undirected edges (a, b) with a representative ``component`` node.

    Each iteration splits the edges into partitions of bounded size and finds the local components
    of each. A node that appears in several partitions links their components, and those links form
    the contracted graph for the next iteration. New pseudo-random ranks in every iteration shrink
    even a long chain by a constant factor, so the iteration count is logarithmic in the graph size.
    Every iteration is materialized, so losing an executor recomputes at most one.
    """
    edges = materialize(edges.where(col("a") != col("b")).select("a", "b"), "edges")
    contractions = []
    for seed in count():
        num_tasks = _task_count(edges, edges_per_task)
        local_components = materialize(
            _find_local_components(_partition_edges(edges, num_tasks, seed)), "groups"
        )
        if num_tasks == 1:
            break
        leader = min_by(
            "component", struct(xxhash64("component", lit(seed)), "component")
        )
        leaders = local_components.groupBy("node").agg(leader.alias("leader"))
        links = local_components.join(leaders, "node").where(
            col("component") != col("leader")
        )
        edges = materialize(
            links.select("component", "leader").toDF("a", "b").distinct(), "edges"
        )
        contractions.append(leaders)

    labels = local_components
    for leaders in reversed(contractions):
        joined = join_aggregate(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"]
        )
        component = coalesce("component", "leader").alias("component")
        labels = materialize(joined.select("node", component), "labels")
    return labels


def _task_count(edges: DataFrame, edges_per_task: int) -> int:
    target_tasks = math.ceil(edges.count() / edges_per_task)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(target_tasks, parallelism),
        math.ceil(target_tasks / _MAX_TASK_SIZE_FACTOR),
    )


def _partition_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Range-partition edges by their lower-ranked node, splitting nodes too large for one task."""
    ranked = edges.withColumns(
        {f"{endpoint}_rank": xxhash64(endpoint, lit(seed)) for endpoint in "ab"}
    )
    if num_partitions == 1:
        return ranked.coalesce(1)
    min_rank = least("a_rank", "b_rank")
    max_rank = greatest("a_rank", "b_rank")
    return ranked.repartitionByRange(num_partitions, min_rank, max_rank)


def _find_local_components(edges: DataFrame) -> DataFrame:
    """Within each partition, label every node with the lowest-ranked node it is connected to."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        edges_pdf = pd.concat(frames)
        endpoints = pd.concat([edges_pdf["a"], edges_pdf["b"]])
        ranks = np.concatenate([edges_pdf["a_rank"], edges_pdf["b_rank"]])
        nodes = pd.Index(endpoints.iloc[ranks.argsort()].unique())
        a, b = np.split(nodes.get_indexer(endpoints), 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame({"node": nodes, "component": nodes[root]})

    node_type = edges.schema["a"].dataType
    return edges.mapInPandas(
        label_partition, columns(node=node_type, component=node_type)
    )
