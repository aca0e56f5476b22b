"""Test the graph, correlation and clustering operators against brute-force references."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeline.operators.correlation import find_correlated_pairs
from gaugeline.operators.graphs import (
    connected_components,
    compute_bfs_depths,
    page_rank,
)
from gaugeline.operators.kmeans import fit_kmeans
from tests.brute_force import reference_depths, reference_page_rank
from tests.comparison import assert_rows_equal
from tests.made_up import make_dataframe

EDGES_SCHEMA = "source string, target string"


def make_chain_edges(prefix, n_nodes):
    return list(pairwise(f"{prefix}{i}" for i in range(n_nodes)))


def test_page_rank_with_split_hub_cycle_and_dangling_nodes(spark):
    edges = [
        *(("hub", f"leaf{n}") for n in range(20)),
        ("leaf0", "hub"),
        *make_chain_edges("leaf", 4),
    ]
    scores = page_rank(make_dataframe(spark, EDGES_SCHEMA, edges), bundle_size=3)
    assert dict(scores.collect()) == pytest.approx(reference_page_rank(edges), rel=5e-4)


def test_bfs_finds_shortest_paths_without_depth_limit(spark):
    edges = [*make_chain_edges("p", 16), ("p2", "p6"), ("p9", "p0"), ("island", "p3")]
    assert_rows_equal(
        compute_bfs_depths(make_dataframe(spark, EDGES_SCHEMA, edges), "p0"),
        reference_depths("p0", edges).items(),
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    edges = [
        *make_chain_edges("c", 150),
        *(("s", f"s{n}") for n in range(50)),
        ("s1", "s"),
        ("x", "x"),
    ]
    nodes = make_dataframe(
        spark, "node string", zip({node for edge in edges for node in edge} | {"loner"})
    )
    components = connected_components(
        nodes, make_dataframe(spark, EDGES_SCHEMA, edges)
    ).groupBy("component")
    actual = components.agg(F.min("node"), F.count("*")).drop("component")
    assert_rows_equal(actual, [("c0", 150), ("s", 51), ("x", 1), ("loner", 1)])


@pytest.mark.parametrize("group_size", [2, 512])
def test_correlations_use_exactly_the_shared_steps(spark, group_size):
    rng = random.Random(0)
    base_signal = {step: rng.gauss(0, 1) for step in range(-600, 700)}

    def make_noisy_series(noise_std, n_steps, offset=0.0):
        sampled_steps = rng.sample(list(base_signal), n_steps)
        return {
            step: offset + base_signal[step] + rng.gauss(0, noise_std)
            for step in sampled_steps
        }

    series = {
        f"s{n}": make_noisy_series(n / 4, rng.randrange(100, 900)) for n in range(9)
    }
    series |= {
        "": make_noisy_series(0.1, 800, offset=1e6),
        "short": make_noisy_series(0, 14),
    }
    series["flat"] = dict.fromkeys(base_signal, 0.1)
    series["spiked"] = {-700: 1e12, **make_noisy_series(0.1, 900)}
    series["flat but once"] = {-700: 7.0, **dict.fromkeys(base_signal, 0.3)}

    expected = []
    for first, second in combinations(sorted(series), 2):
        shared_steps = series[first].keys() & series[second].keys()
        values = np.array(
            [[series[name][step] for step in shared_steps] for name in (first, second)]
        )
        if len(shared_steps) >= 15 and np.ptp(values, axis=1).all():
            expected.append(
                (first, second, len(shared_steps), float(np.corrcoef(values)[0, 1]))
            )

    points = [
        (name, *point) for name, values in series.items() for point in values.items()
    ]
    series_df = make_dataframe(
        spark, "series string, step bigint, value double", points
    )
    assert_rows_equal(
        find_correlated_pairs(series_df, 15, 0.5, group_size),
        [row for row in expected if row[3] >= 0.5],
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_kmeans_fits_one_cluster_per_distinct_point(spark, distinct):
    points = [(i / 1000, 0.0) for i in range(distinct)]
    clusters = fit_kmeans(make_dataframe(spark, "x double, y double", points * 4), 4)
    assert sorted(map(tuple, clusters.means)) == points
