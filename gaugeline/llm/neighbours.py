"""Approximate nearest neighbour search by inner product, with a vantage-point tree per shard.

Rows have a ``vec_id`` and an ``embedding``. A row is dropped if its id or vector is null, or if
its vector is zero or has a null or non-finite component. Rows are deduplicated by id, keeping the
lexicographically smallest vector. Only vectors of the same dimensionality are compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import lengths_to_offsets, concat_ranges
from gaugeline.llm.corpus import get_partition_count
from gaugeline.llm.vantage_tree import VantageTree, build_tree, search_tree
from gaugeline.operators.groups import top_per_group
from gaugeline.session import materialize, materialize_and_measure

_QUERY_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 1 << 14

_TREE_SCHEMA = (
    "dimensions int, shard int, vectors array<double>, pivots array<double>, radii array<double>,"
    " ids array<long>, copies array<long>"
)


def build_index(
    embeddings: DataFrame, shard_size: int = 8192, leaf_size: int = 128
) -> DataFrame:
    """Index all valid rows, returning a materialized row per tree of about ``shard_size`` vectors.

    Rows are hash-partitioned into shards by id, so duplicate vectors are spread evenly; within a
    tree they are stored as one point. The result can be saved as Parquet and searched later.
    """
    if leaf_size < 2:
        raise ValueError("leaf_size must be at least 2")

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        unique_vectors, inverse = np.unique(
            _to_matrix(shard), axis=0, return_inverse=True
        )
        tree, order = build_tree(unique_vectors, leaf_size)
        point_indices = np.argsort(order)[inverse.ravel()]
        id_fields = {
            "ids": ids[np.lexsort((ids, point_indices))],
            "copies": np.bincount(point_indices),
        }
        arrays = {
            name: [values.ravel()]
            for name, values in (tree._asdict() | id_fields).items()
        }
        return pa.table(
            {name: shard[name][:1] for name in ("dimensions", "shard")} | arrays
        )

    num_shards = get_partition_count(embeddings.count(), shard_size)
    sharded = _get_valid_embeddings(embeddings).withColumn(
        "shard", _hash_partition_id(num_shards)
    )
    return materialize(
        sharded.groupBy("dimensions", "shard").applyInArrow(
            build_shard_tree, _TREE_SCHEMA
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    count: int = 20,
    relaxation: float = 2.0,
    block_size: int = 8192,
) -> DataFrame:
    """Return the top ``count`` neighbours per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A ``relaxation`` of 1 gives exact results, and larger values prune more. The score is always the
    exact inner product in double precision; ties are broken by smaller id. A query's own id is
    excluded, and fewer rows are returned if there are too few candidates. Each task processes one
    tree and one block of about ``block_size`` queries, so neither side has to fit in memory.
    """
    if count < 1 or relaxation < 1:
        raise ValueError("count and relaxation must be at least 1")

    def search_block(trees: pa.Table, block: pa.Table) -> pa.Table:
        results = [
            _search_shard(tree, batch, count, relaxation)
            for tree in trees.to_struct_array()
            for batch in block.to_batches(_QUERY_BATCH_SIZE)
        ]
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        return pa.Table.from_batches(results, schema)

    queries, num_queries = materialize_and_measure(
        _get_valid_embeddings(queries), F.count("*")
    )
    num_blocks = get_partition_count(num_queries, block_size)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    trees = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    replicated_queries = queries.withColumn(
        "block", _hash_partition_id(num_blocks)
    ).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard))))

    group_keys = ["dimensions", "shard", "block"]
    cogrouped = trees.groupBy(*group_keys).cogroup(
        replicated_queries.groupBy(*group_keys)
    )
    candidates = cogrouped.applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )
    ranked = top_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _get_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists(vector, lambda value: value != 0)
    return (
        embeddings.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("embedding"))
        .withColumn("dimensions", F.size(vector))
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _to_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pa.table(batch)["embedding"].combine_chunks().flatten()
    return values.to_numpy().astype(np.float64).reshape(batch.num_rows, -1)


def _search_shard(
    tree_row: pa.StructScalar, batch: pa.RecordBatch, count: int, relaxation: float
) -> pa.RecordBatch:
    vectors, pivots, radii, ids, id_counts = (
        tree_row[name].values.to_numpy()
        for name in (*VantageTree._fields, "ids", "copies")
    )
    queries = _to_matrix(batch)
    dimensions = queries.shape[1]
    tree = VantageTree(
        vectors.reshape(-1, dimensions), pivots.reshape(-1, dimensions + 1), radii
    )
    # Fetch one extra neighbour at each step, since a query may match itself.
    query_indices, point_indices = search_tree(tree, queries, count + 1, relaxation)
    chunks = (
        slice(start, start + _PAIR_BATCH_SIZE)
        for start in range(0, len(query_indices), _PAIR_BATCH_SIZE)
    )
    scores = np.concatenate(
        [
            (queries[query_indices[chunk]] * tree.vectors[point_indices[chunk]]).sum(
                axis=1
            )
            for chunk in chunks
        ]
    )

    repeats = np.minimum(id_counts[point_indices], count + 1)
    candidate_ids = ids[
        concat_ranges(lengths_to_offsets(id_counts)[point_indices], repeats)
    ]
    query_ids = batch["vec_id"].to_numpy()[query_indices].repeat(repeats)
    scores = scores.repeat(repeats)
    order = np.lexsort((candidate_ids, -scores, query_ids))
    order = order[candidate_ids[order] != query_ids[order]]
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    top_k = order[ranks < count]
    return pa.record_batch(
        {
            "query_id": query_ids[top_k],
            "vec_id": candidate_ids[top_k],
            "score": scores[top_k],
        }
    )
