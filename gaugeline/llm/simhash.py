"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within the Hamming radius share a bit-flipped variant about half the radius from
each. Every fingerprint is expanded into these variants, and only fingerprints that share a variant
are compared.
"""

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gaugeline.llm.components import find_connected_components
from gaugeline.llm.corpus import (
    IDENTITY_COLUMNS,
    shuffle_cleanup,
    identity_columns,
    get_partition_count,
    select_texts,
    row_struct,
)
from gaugeline.operators.groups import salted_join, top_per_group, with_group_totals
from gaugeline.session import materialize

_FINGERPRINT_BITS = 64
_SEED = 42
_MAX_HAMMING_RADIUS = 5
_VARIANTS_PER_TASK = 1_250_000
_HASH_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit fingerprint of a UTF-8 text, or zero if it has no words.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only A-Z are
    lowercased, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)

    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the connected component's lowest id.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Returns one
    row per input row, including duplicates. Texts are never truncated; null and empty texts have
    fingerprint zero and are clustered like any other. Rows with a null id are included, but
    ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance)
    aggregations = {"component_id": F.min("least_id")}
    components = with_group_totals(
        clusters, ["component"], aggregations, ["fingerprint"]
    )
    joined = salted_join(
        fingerprints,
        components["fingerprint", "component_id"],
        ["fingerprint"],
        IDENTITY_COLUMNS,
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one unmodified row per connected component from :func:`find_near_duplicates`.

    The row with the lowest id is kept, with nulls ordered last. Duplicate rows are reduced to one,
    and all null and empty texts are treated as duplicates of each other.
    """
    clusters = _cluster_fingerprints(
        _compute_fingerprints(documents, shingle_words), max_distance
    )
    representatives = (
        clusters.groupBy("component")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    rows = documents.select(row_struct(), *identity_columns())
    deduplicated = top_per_group(
        rows, IDENTITY_COLUMNS, [F.xxhash64(F.col("row").cast("string"))], 1
    )
    return deduplicated.join(representatives, IDENTITY_COLUMNS, "left_semi").select(
        "row.*"
    )


def build_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges so that any two distinct fingerprints within ``max_distance`` are connected.

    Fingerprints that share a variant are linked to the one nearest that variant, not pairwise.
    Each variant's group is bounded by the Hamming ball size, regardless of how many duplicate
    documents there are. The result may contain duplicate edges.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_RADIUS:
        raise ValueError(f"max_distance must be between 0 and {_MAX_HAMMING_RADIUS}")
    half_radius, extra_bit = divmod(max_distance, 2)
    ball_size = sum(
        comb(_FINGERPRINT_BITS, bits) for bits in range(half_radius + 1)
    ) + extra_bit * comb(_FINGERPRINT_BITS // 2, half_radius + 1)
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism,
        get_partition_count(fingerprints.count() * ball_size // 2, _VARIANTS_PER_TASK),
    )

    fingerprint = F.col("fingerprint")
    flip_mask = F.col("flips")
    variant = F.col("variant")
    # At an odd distance, one of the two fingerprints has most of the differing bits set and can
    # cover the larger half by clearing bits. Beyond half_radius, only those variants are needed.
    is_needed = (F.bit_count(flip_mask) <= half_radius) | (
        fingerprint.bitwiseAND(flip_mask) == flip_mask
    )
    variants = (
        fingerprints.select(fingerprint)
        .repartition(num_partitions, fingerprint)
        .withColumn("flips", F.explode(_flip_masks(half_radius + extra_bit)))
        .filter(is_needed)
        .select(fingerprint.bitwiseXOR(flip_mask).alias("variant"), flip_mask)
    )
    variant_window = Window.partitionBy(variant).orderBy(
        F.bit_count(flip_mask), flip_mask
    )
    nearest_mask = F.first(flip_mask).over(
        variant_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    endpoints = variant.bitwiseXOR(nearest_mask).alias("source"), variant.bitwiseXOR(
        flip_mask
    ).alias("target")
    distance = F.bit_count(F.col("source").bitwiseXOR(F.col("target")))

    def build_edges_for_parity(parity: int) -> DataFrame:
        partitioned = variants.filter(F.bit_count(variant) % 2 == parity).repartition(
            num_partitions, variant
        )
        return materialize(
            partitioned.select(*endpoints).filter(distance.between(1, max_distance))
        )

    # Variants dominate the job's data volume. Processing them in two passes halves their disk usage.
    with shuffle_cleanup(fingerprints.sparkSession):
        return build_edges_for_parity(0).union(build_edges_for_parity(1))


def _flip_masks(max_bits: int) -> Column:
    bit_combinations = (
        bits
        for size in range(max_bits + 1)
        for bits in combinations(range(_FINGERPRINT_BITS), size)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)
    return F.split(F.lit(",".join(map(str, masks))), ",").cast("array<long>")


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch["text"].cast(pa.large_binary())
            fingerprints = [simhash(text.as_py(), shingle_words) for text in encoded]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, "int64")
            )

    schema = "doc_id long, place long, version long, fingerprint long"
    return materialize(
        select_texts(documents, *identity_columns()).mapInArrow(hash_texts, schema)
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per distinct fingerprint with its connected ``component``."""
    aggregations = [
        F.min("doc_id").alias("least_id"),
        F.min(F.struct(*IDENTITY_COLUMNS)).alias("first"),
    ]
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(*aggregations)
    )
    components = find_connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance)
    )
    joined = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "fingerprint"))
