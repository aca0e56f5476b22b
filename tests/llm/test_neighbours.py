"""Tests comparing vantage-point tree nearest-neighbour search with brute force."""

import numpy as np
import pytest

from gaugeline.llm import plans
from gaugeline.llm.corpus import read_corpus_table
from gaugeline.llm.neighbours import build_index, search_index
from gaugeline.llm.vantage_tree import build_tree, search_tree
from tests.comparison import assert_rows_equal
from tests.llm.made_up import with_conflicting_columns
from tests.made_up import make_dataframe

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-float(np.dot(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
        ]
        neighbours = [
            (vec_id, -score) for score, vec_id in sorted(scores) if vec_id != query_id
        ]
        yield from (
            (query_id, rank, *neighbour)
            for rank, neighbour in enumerate(neighbours[:k], 1)
        )


@pytest.mark.parametrize("dimensions", [2, 24])
def test_unrelaxed_search_is_exact_with_varying_norms_ties_and_duplicates(
    spark, dimensions
):
    rng = np.random.default_rng(dimensions)
    points = (
        rng.integers(-9, 10, (600, dimensions)) * rng.integers(1, 30, (600, 1)) + 0.5
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = make_dataframe(spark, VECTORS_SCHEMA, vectors.items())
    index = build_index(df, shard_size=250, leaf_size=4)
    neighbours_df = search_index(
        index, df.filter("vec_id % 10 = 0"), 7, relaxation=1, block_size=25
    )
    assert_rows_equal(
        neighbours_df, brute_force_neighbours(vectors, range(0, 600, 10), 7)
    )


def test_higher_relaxation_trades_recall_for_pruning():
    points = np.random.default_rng(0).normal(size=(4200, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    queries, (tree, _) = points[:200], build_tree(points[200:], 16)
    top_k = np.argsort(-queries @ tree.vectors.T, axis=1)[:, :10]
    expected = {(query, row) for query in range(200) for row in top_k[query]}

    def recall(relaxation):
        return (
            len(
                expected
                & set(zip(*search_tree(tree, queries, 10, relaxation), strict=True))
            )
            / 2000
        )

    assert 1 == recall(1) > recall(2) > recall(50) and recall(2) > 0.9


def test_nearest_neighbours_plan_meets_recall_target(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    rows = read_corpus_table(spark, data_dir, "embeddings").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    ground_truth = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    expected = {(query_id, vec_id) for query_id, _, vec_id, _ in ground_truth}
    actual = set(
        plans.nearest_neighbours(spark, data_dir).select("query_id", "vec_id").collect()
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.99 * len(
        expected
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (10, [1.0, 2.0]),
        (10, [1.0, 2.0]),
        (11, [-3.0, 0.0]),
        (12, [1.0, 1.0, 1.0]),
    ]
    rows = [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])]
    df = with_conflicting_columns(make_dataframe(spark, VECTORS_SCHEMA, rows))
    index = build_index(df)
    assert_rows_equal(search_index(index, df), [(10, 1, 11, -3.0), (11, 1, 10, -3.0)])
    assert search_index(index, df.limit(0)).isEmpty()
    assert search_index(build_index(df.limit(0)), df).isEmpty()
