"""Connected components of a graph with 64-bit integer node ids."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import mix64
from gaugeline.llm.corpus import get_partition_count
from gaugeline.operators.groups import salted_join
from gaugeline.session import materialize, materialize_and_measure

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its connected ``component``.

    The ``(source, target)`` edges are hash-partitioned evenly across tasks, regardless of node
    degree. Each task runs union-find on its edges, and every node merges into the lowest-ranked
    node that any task connected it to, with new pseudo-random ranks each iteration. This contracts
    the graph by at least a constant factor and repeats until the remaining edges fit in one task.
    Every iteration is materialized.
    """
    min_id = F.least("source", "target")
    max_id = F.greatest("source", "target")
    merge_history = []
    for seed in count():
        normalized = edges.filter(min_id != max_id).select(
            min_id.alias("source"), max_id.alias("target")
        )
        edges, num_edges = materialize_and_measure(normalized.distinct(), F.count("*"))
        num_tasks = get_partition_count(num_edges, links_per_task)
        merge_history.append(materialize(_compute_merges(edges, num_tasks, seed)))
        if num_tasks == 1:
            break
        source_relabelled = materialize(
            _relabel_nodes(edges, "source", merge_history[-1], "target")
        )
        edges = _relabel_nodes(source_relabelled, "target", merge_history[-1], "source")

    labels = merge_history.pop()
    for merges in reversed(merge_history):
        labels = materialize(_relabel_nodes(merges, "component", labels, "node"))
    return labels


def _compute_merges(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    def union_find(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["source"].to_numpy(), partition["target"].to_numpy()]
        )
        hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(
            np.int64
        )
        ranks, first_idx, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        roots = _find_roots(len(ranks), *inverse.reshape(2, -1))
        return pa.table({"node": nodes, "root": nodes[roots], "rank": ranks[roots]})

    bucketed = edges.withColumn(
        "task", F.pmod(F.xxhash64("source", "target"), F.lit(num_tasks))
    )
    roots_df = bucketed.groupBy("task").applyInArrow(
        union_find, "node long, root long, rank long"
    )
    return roots_df.groupBy("node").agg(F.min_by("root", "rank").alias("component"))


def _find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using hooking and pointer jumping."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent


def _relabel_nodes(
    df: DataFrame, node_col: str, merges: DataFrame, salt_col: str
) -> DataFrame:
    mapping_df = merges.select(
        F.col("node").alias(node_col), F.col("component").alias("merged")
    )
    joined_df = salted_join(df, mapping_df, [node_col], [salt_col], "left")
    return joined_df.withColumn(node_col, F.coalesce("merged", node_col)).drop("merged")
