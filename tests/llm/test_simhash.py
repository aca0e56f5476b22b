"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from gaugeline.llm import plans
from gaugeline.llm.components import find_connected_components
from gaugeline.llm.corpus import read_corpus_table
from gaugeline.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
    simhash,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import make_documents, generate_text
from tests.made_up import make_dataframe


def reference_simhash(text):
    words = text.encode().lower().split()
    starts = range(max(1, len(words) - 2) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups_of(edges):
    groups = {}
    for source, target in edges:
        merged = groups.get(source, frozenset([source])) | groups.get(
            target, frozenset([target])
        )
        groups |= dict.fromkeys(merged, merged)
    return groups


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("text", ["", "One", "É b\x0bC", "a b c d", "a b " * 20_000])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_edges_are_within_radius_and_connect_all_close_pairs(spark, radius):
    rng, fingerprints = random.Random(radius), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]:
        for n_flips in [0, *rng.choices(range(1, 6), k=3)]:
            value = centre ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
            fingerprints.add(value - (value >> 63 << 64))
    edges = collect_sorted_rows(
        build_fingerprint_edges(
            make_dataframe(spark, "fingerprint long", zip(fingerprints)), radius
        )
    )
    close_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert all(hamming_distance(*edge) <= radius for edge in edges)
    assert groups_of(set(edges)) == groups_of(close_pairs)


def test_connected_components_of_chain_and_star_split_across_tasks(spark):
    edges = [
        *pairwise(range(-150, 150)),
        *((1000, n) for n in range(1001, 1200)),
        (7000, 7001),
    ]
    components_df = find_connected_components(
        make_dataframe(spark, "source long, target long", edges), links_per_task=60
    )
    assert groups_of(collect_sorted_rows(components_df)) == groups_of(edges)


def test_plan_matches_brute_force(spark, corpus):
    rows = read_corpus_table(spark, corpus, "documents").collect()
    fingerprints = {row.doc_id: reference_simhash(row.text) for row in rows}
    pairs = combinations(fingerprints, 2)
    groups = groups_of(
        (a, b)
        for a, b in pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    )
    expected = [
        (id_, f"{value:016x}", min(groups.get(id_, [id_])))
        for id_, value in fingerprints.items()
    ]
    assert groups
    assert_rows_equal(plans.simhash_dedup(spark, corpus), expected)


def test_deduplication_keeps_lowest_id_per_group(spark):
    text = generate_text("original", 3000)
    texts = [
        generate_text("other"),
        f"{text} ka",
        text.replace(" ", "\n"),
        *[text] * 40,
        generate_text("last"),
    ]
    assert_rows_equal(
        drop_near_duplicates(make_documents(spark, texts)).select("doc_id"),
        zip([0, 1, 43]),
    )


def test_edge_case_rows_are_grouped_and_deduplicated(odd, empty):
    expected = [
        (1, 1),
        (2, 1),
        (3, 1),
        (None, 1),
        (4, 4),
        (4, 4),
        (None, None),
        (-5, -5),
        (6, 6),
    ]
    assert_rows_equal(find_near_duplicates(odd).drop("fingerprint"), expected)
    deduplicated_df = drop_near_duplicates(odd)
    assert deduplicated_df.dtypes == odd.dtypes
    assert_rows_equal(deduplicated_df.select("doc_id"), zip([1, 4, None, -5, 6]))
    assert find_near_duplicates(empty).isEmpty()
