"""Graph algorithms over a DataFrame of distinct (``source``, ``target``) edges.

Each iteration materializes the result of a join and an aggregation. A lost executor therefore costs
at most one iteration, and Spark knows the size of both join sides and broadcasts only a small one.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.session import cached, materialize, materialize_and_measure, release

EDGES_PER_BUNDLE = 100_000

_BUNDLE_KEYS = ["source", "bundle"]
# BFS materializes the union of its levels once it has more than this many, to keep plans short.
_MAX_LEVEL_GAP = 8


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-4,
    bundle_size: int = EDGES_PER_BUNDLE,
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``, to within a relative ``tolerance``.

    Every node starts with a delta of 1, and each iteration propagates the previous deltas along the
    edges. A node's score is the sum of its deltas. Dangling nodes need no special handling:
    redistributing their score evenly would only scale all scores, which are normalised anyway.

    Edges are shuffled once, with a hub's edges split into bundles; iterations shuffle only scores.
    ``edges`` is read twice.
    """
    endpoints = F.stack(F.lit(2), "source", F.lit(1), "target", F.lit(0)).alias(
        "node", "leaving"
    )
    out_degrees = (
        edges.select(endpoints).groupBy("node").agg(F.sum("leaving").alias("leaving"))
    )
    state = materialize(
        out_degrees.withColumns({"score": F.lit(1.0), "arrived": F.lit(1.0)})
    )

    source = F.col("node").alias("source")
    num_bundles = F.ceil(F.col("leaving") / bundle_size)
    hubs = state.filter(num_bundles > 1).select(source, num_bundles.alias("bundles"))
    bundle_id = F.zeroifnull(F.pmod(F.xxhash64("target"), "bundles")).alias("bundle")
    bundled_edges = edges.join(hubs, "source", "left").select(
        "source", bundle_id, "target"
    )

    all_bundle_ids = F.explode(F.sequence(F.lit(0), num_bundles - 1)).alias("bundle")
    contribution_cols = [
        source,
        all_bundle_ids,
        (F.col("arrived") * damping / F.col("leaving")).alias("share"),
    ]
    sums = [F.sum(name).alias(name) for name in ("leaving", "score", "arrived")]
    with cached(
        bundled_edges.repartition(*_BUNDLE_KEYS).sortWithinPartitions(*_BUNDLE_KEYS)
    ) as cached_edges:
        # Spark only knows the partitioning of cached data once the cache is populated.
        cached_edges.count()
        for iteration in count(1):
            contributions = cached_edges.join(
                state.filter("leaving > 0").select(contribution_cols), _BUNDLE_KEYS
            )
            current_scores = state.selectExpr(
                "node", "leaving", "score", "0D AS arrived"
            )
            combined_df = current_scores.union(
                contributions.selectExpr("target", "0", "share", "share")
            )
            next_state = combined_df.groupBy("node").agg(*sums)
            previous_state = state
            state, error_bound = materialize_and_measure(
                next_state, _residual_error_bound(iteration)
            )
            release(previous_state)
            if error_bound <= tolerance:
                break

    total_score = state.agg(F.sum("score")).scalar()
    return state.select("node", (F.col("score") / total_score).alias("score"))


def compute_bfs_depths(edges: DataFrame, start_node: str) -> DataFrame:
    """Return each ``node`` reachable from ``start_node`` with its shortest path length as ``depth``.

    Each iteration follows the outgoing edges of the frontier. The frontier is materialized
    separately, so while it is small enough to broadcast, the edges are scanned without a shuffle.
    """
    edges = materialize(edges)
    start_row = F.struct(F.lit(start_node).alias("node"), F.lit(0).alias("depth"))
    frontier = edges.sparkSession.tvf.inline(F.array(start_row))
    levels = [frontier]
    for depth in count(1):
        visited = reduce(DataFrame.union, levels)
        if len(levels) > _MAX_LEVEL_GAP:
            visited = materialize(visited)
            levels = [visited]
        frontier_edges = edges.join(
            frontier.selectExpr("node AS source"), "source", "left_semi"
        )
        new_nodes = (
            frontier_edges.selectExpr("target AS node")
            .distinct()
            .join(visited, "node", "left_anti")
        )
        frontier, frontier_size = materialize_and_measure(new_nodes, F.count("*"))
        if not frontier_size:
            return visited
        levels.append(frontier.withColumn("depth", F.lit(depth)))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the ID of its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into its
    lowest-ranked neighbour under a new pseudo-random order. The graph shrinks by a constant
    factor per iteration, so even a long chain takes only a logarithmic number of iterations.
    """
    lower = F.least("source", "target")
    upper = F.greatest("source", "target")
    mappings, previous_edges = [], None
    for iteration in count():
        canonical_edges = edges.filter(lower != upper).select(
            lower.alias("source"), upper.alias("target")
        )
        edges, num_edges = materialize_and_measure(
            canonical_edges.distinct(), F.count("*")
        )
        if previous_edges is not None:
            release(previous_edges)
        if not num_edges:
            break
        previous_edges = edges
        mappings.append(materialize(_find_min_neighbours(edges, iteration)))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "source", mappings[-1]), "target", mappings[-1]
        )

    labelled_nodes = nodes.withColumn("component", F.col("node"))
    return reduce(
        lambda rows, mapping: _relabel_nodes(rows, "component", mapping),
        mappings,
        labelled_nodes,
    )


def _residual_error_bound(iterations: int) -> Column:
    """Return an upper bound on the fraction of any node's final score not yet propagated.

    If the latest deltas are at most some fraction of the initial scores, all further contributions
    are at most that fraction of the final scores. Relative to the current scores, the same bound
    applies once per accumulated iteration; this second bound does not grow with a hub's degree.
    """
    relative_bound = (iterations + 1) * F.max(F.col("arrived") / F.col("score"))
    return F.zeroifnull(F.least(F.max("arrived"), relative_bound))


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("rank"),
            F.col(node_col).alias("node"),
        )

    min_endpoint = F.least(rank_node("source"), rank_node("target")).alias("first")
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("_old"), min_endpoint
    )
    return candidates.groupBy("_old").agg(F.min("first")["node"].alias("_new"))


def _relabel_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined_df = rows.join(mapping, F.col(column) == F.col("_old"), "left")
    return joined_df.withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")
