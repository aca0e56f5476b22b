"""Document packing into training sequences, ordered by a space-filling curve.

Each document's token counts are feature-hashed into a vector and projected to a few dimensions.
Sorting by the Hilbert key of that point places similar documents next to each other. The sorted
token stream is then split into fixed-length sequences; only the last may be shorter.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from gaugeline.llm.corpus import select_texts
from gaugeline.llm.hilbert import hilbert_keys
from gaugeline.llm.tokenizing import Encoder, make_encoder_factory
from gaugeline.operators.sequences import (
    with_balanced_blocks,
    with_preceding_aggregates,
)
from gaugeline.session import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_NUM_BUCKETS = 1024
_DIMENSIONS = 5
_BITS_PER_DIMENSION = 12
_MAX_SLICE_BYTES = 2 << 20

_TOKENIZED_SCHEMA = "doc_id long, curve_key long, doc_tokens long, ids binary"
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " curve_key long, ids binary"
)


def pack_documents(
    documents: DataFrame,
    sequence_length: int = 1024,
    tokenizer_file: str | None = None,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece of a document within a sequence.

    A document is encoded as its token ids followed by ``separator_id``, ``doc_tokens`` in total. A
    piece holds ``length`` tokens beginning at ``start``, as little-endian unsigned 32-bit ``ids``,
    and is located at ``offset`` in ``sequence_id``. ``tokenizer_file`` is read on the driver and
    defaults to ``DEFAULT_TOKENIZER`` under the ``TOKENIZER_DIR`` environment variable's path.

    Every input row is packed, including duplicates and rows with a null id. A null or empty text
    yields only the separator, and a long text spans sequences. Ties on ``curve_key`` are broken
    by id.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = path.read_text(encoding="utf-8")
    token_dtype = np.min_scalar_type(
        max(Encoder(tokenizer_json).id_limit - 1, separator_id)
    )
    get_encoder = make_encoder_factory(documents.sparkSession, tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in slice_batches(batches, max_bytes=_MAX_SLICE_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            ids_with_separators = np.insert(
                ids.astype(token_dtype), offsets[1:], separator_id
            )
            lengths = np.diff(offsets) + 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "curve_key": _compute_curve_keys(ids, offsets),
                    "doc_tokens": lengths,
                    "ids": to_binary_array(
                        ids_with_separators, lengths_to_offsets(lengths)
                    ),
                }
            )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield _split_into_pieces(batch, token_dtype, sequence_length)

    tokenized = select_texts(documents).mapInArrow(tokenize, _TOKENIZED_SCHEMA)
    materialized = materialize(
        tokenized.withColumn("row_id", F.monotonically_increasing_id())
    )
    return materialized.join(_compute_token_offsets(materialized), "row_id").mapInArrow(
        split_documents, _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into a row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _compute_curve_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each document's Hilbert key from a random projection of its hashed token counts."""
    num_docs = len(offsets) - 1
    buckets = (ids * np.uint32(0x9E3779B1)) // np.uint32(2**32 // _NUM_BUCKETS)
    flat_indices = (
        np.repeat(np.arange(num_docs) * _NUM_BUCKETS, np.diff(offsets)) + buckets
    )
    counts = np.bincount(flat_indices, minlength=num_docs * _NUM_BUCKETS).reshape(
        num_docs, _NUM_BUCKETS
    )
    # Round to integers so the sums are exact and keys do not depend on batching.
    vectors = np.rint(16 * np.sqrt(counts))

    # Each projection has equally many +1 and -1 entries, so an offset common to all buckets cancels.
    hashes = mix64(np.arange(_NUM_BUCKETS * _DIMENSIONS, dtype=np.uint64)).reshape(
        _NUM_BUCKETS, _DIMENSIONS
    )
    signs = np.argsort(hashes, axis=0) % 2 * 2.0 - 1
    points = (
        vectors @ signs / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    )

    grid_size = 2**_BITS_PER_DIMENSION
    cells = np.minimum((np.tanh(points) + 1) / 2 * grid_size, grid_size - 1)
    return hilbert_keys(cells, _BITS_PER_DIMENSION)


def _compute_token_offsets(tokenized: DataFrame) -> DataFrame:
    """Compute each row's token offset in curve order. Only keys and lengths are range-sorted."""
    sort_keys = ["curve_key", "doc_id", "doc_tokens", "row_id"]
    blocks = with_balanced_blocks(tokenized.select(sort_keys), sort_keys)
    aggregates = {"position": (F.sum, F.col("doc_tokens"))}
    cumulative = with_preceding_aggregates(
        blocks, [], sort_keys, F.col("block"), aggregates
    )
    return cumulative.select("row_id", F.zeroifnull("position").alias("position"))


def _split_into_pieces(
    batch: pa.RecordBatch, token_dtype: np.dtype, sequence_length: int
) -> pa.RecordBatch:
    doc_starts = batch["position"].to_numpy()
    doc_ends = doc_starts + batch["doc_tokens"].to_numpy()
    first_sequence_ids = doc_starts // sequence_length
    piece_counts = (doc_ends - 1) // sequence_length - first_sequence_ids + 1

    row_indices = np.repeat(np.arange(batch.num_rows), piece_counts)
    sequence_ids = concat_ranges(first_sequence_ids, piece_counts)
    piece_starts = np.maximum(doc_starts[row_indices], sequence_ids * sequence_length)
    piece_ends = np.minimum(doc_ends[row_indices], (sequence_ids + 1) * sequence_length)
    ids = flatten_bytes(batch["ids"])[0].view(token_dtype).astype("<u4")
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": piece_starts - doc_starts[row_indices],
            "length": piece_ends - piece_starts,
            "doc_tokens": batch["doc_tokens"].take(row_indices),
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "curve_key": batch["curve_key"].take(row_indices),
            "ids": to_binary_array(ids, lengths_to_offsets(piece_ends - piece_starts)),
        }
    )
