"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

A chunk ends wherever a rolling hash of the last few bytes falls in the lowest ``1 / block_size`` of
its range, so an edit changes only the chunks it touches. Each chunk contributes one character to a
signature. The fingerprint format is ``block size:signature:signature at twice the block size``.

In repetitive text, the same window may trigger many times. To keep it from dominating the
signature, dense triggers are downsampled and each run of previously seen chunks is hashed as one.
"""

import string
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import eight_byte_windows, mix64
from gaugeline.llm.corpus import select_texts

_BASE64_ALPHABET = (
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
)
_WINDOW_SIZE = 7
_MIN_BLOCK_SIZE = 3
# The block size is chosen to target between _TARGET_CHUNKS / 2 and _TARGET_CHUNKS chunks.
_TARGET_CHUNKS = 64
_MIN_CHUNKS = 16
# Only repetitive text exceeds this limit; the whole text is then re-split into longer chunks.
_MAX_CHUNKS = 128


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each document, without a shuffle.

    Each input row produces one output row, including duplicates and rows with a null id. Texts are
    hashed in full regardless of length; a null or empty text yields ``3::``.
    """
    return select_texts(documents).select(
        "doc_id", fingerprint(F.col("text")).alias("fingerprint")
    )


def fingerprint(text: Column) -> Column:
    """Return the fingerprint of a text column, treating null as empty."""

    @F.arrow_udf("string")
    def hash_texts(column: pa.Array) -> pa.Array:
        return pa.array(
            [piecewise_hash(value.as_py() or b"") for value in column], pa.string()
        )

    return hash_texts(text.cast("binary"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    Similarity is one minus the signatures' edit distance normalized by the longer one's length,
    maximized over their common block sizes. It is 0 if they have no block size in common.
    """
    left_parts = F.split(left, ":")
    right_parts = F.split(right, ":")

    def score_at(left_scale: int, right_scale: int) -> Column:
        left_sig = left_parts[left_scale]
        right_sig = right_parts[right_scale]
        max_length = F.greatest(F.length(left_sig), F.length(right_sig), F.lit(1))
        sizes_match = (
            left_parts[0].cast("long") * left_scale
            == right_parts[0].cast("long") * right_scale
        )
        return F.when(
            sizes_match, 1 - F.levenshtein(left_sig, right_sig) / max_length
        ).when(~sizes_match, 0.0)

    return F.greatest(score_at(1, 1), score_at(2, 2), score_at(1, 2), score_at(2, 1))


def piecewise_hash(data: bytes) -> str:
    """Return the fingerprint of a byte string."""
    block_size = _MIN_BLOCK_SIZE
    while block_size * _TARGET_CHUNKS < len(data):
        block_size *= 2
    window_hashes = _rolling_hashes(data)
    while (
        len(_find_trigger_points(window_hashes, block_size)) + 1 < _MIN_CHUNKS
        and block_size > _MIN_BLOCK_SIZE
    ):
        block_size //= 2
    return f"{block_size}:{_compute_signature(data, window_hashes, block_size)}:{_compute_signature(data, window_hashes, 2 * block_size)}"


def _rolling_hashes(data: bytes) -> np.ndarray:
    """Hash the sliding window at each byte offset, excluding the final window."""
    windows = eight_byte_windows(np.frombuffer(data, np.uint8))[
        : max(0, len(data) - _WINDOW_SIZE)
    ]
    hashes = (windows & np.uint64(256**_WINDOW_SIZE - 1)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)


def _find_trigger_points(window_hashes: np.ndarray, block_size: int) -> np.ndarray:
    return np.flatnonzero(window_hashes < np.uint64(2**64 // block_size)) + _WINDOW_SIZE


def _compute_signature(data: bytes, window_hashes: np.ndarray, block_size: int) -> str:
    triggers = _find_trigger_points(window_hashes, block_size)
    strengths = _trigger_strengths(data, triggers)
    spacing = block_size / 4
    while (
        len(hashes := _chunk_hashes(data, triggers[strengths >= spacing])) > _MAX_CHUNKS
    ):
        spacing *= 2
    # CRC is linear, so without mixing its low bits could miss a change repeated on every line.
    return "".join(
        [
            _BASE64_ALPHABET[value % 64]
            for value in mix64(np.array(hashes, np.uint64)).tolist()
        ]
    )


def _trigger_strengths(data: bytes, triggers: np.ndarray) -> np.ndarray:
    """Score the triggers so that those with strength at least ``s`` are about ``s`` bytes apart.

    Strength depends only on the bytes since the previous trigger, so an edit does not shift later
    chunk boundaries.
    """
    boundaries = np.append(0, triggers)
    hashes = [
        zlib.crc32(data[start:end]) for start, end in pairwise(boundaries.tolist())
    ]
    uniform_samples = (mix64(np.array(hashes, np.uint64)) + 1.0) / 2.0**64
    return np.diff(boundaries) / uniform_samples


def _chunk_hashes(data: bytes, boundaries: np.ndarray) -> list[int]:
    """Return one hash for each new chunk and one for each run of previously seen chunks."""
    hashes, seen, in_run = [], set(), False
    for start, end in pairwise([0, *boundaries.tolist(), len(data)] if data else []):
        chunk = data[start:end]
        is_duplicate = chunk in seen
        hashes.append(zlib.crc32(chunk, hashes.pop() if is_duplicate and in_run else 0))
        seen.add(chunk)
        in_run = is_duplicate
    return hashes
