"""NumPy helpers for Arrow string columns, which are stored as contiguous UTF-8 bytes."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_MAX_SLICE_BYTES = 1 << 20
_MAX_SLICE_ROWS = 2048
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def build_byte_classes(*groups: str) -> bytes:
    """Map each byte to the index of the first ASCII group containing it, else ``len(groups)``."""
    return bytes(
        next(
            (index for index, group in enumerate(groups) if chr(byte) in group),
            len(groups),
        )
        for byte in range(256)
    )


# Tokenization schemes: a token is a run of bytes of the same class, and class 0 marks delimiters.
WHITESPACE_SPLIT_CLASSES = build_byte_classes(string.whitespace)
PUNCTUATION_SPLIT_CLASSES = build_byte_classes(string.whitespace + string.punctuation)
WORD_PUNCT_CLASSES = build_byte_classes(string.whitespace, string.punctuation)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = _MAX_SLICE_BYTES,
    max_rows: int = _MAX_SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Slice batches to bound memory use. An oversized text is yielded intact in its own slice."""
    for batch in batches:
        _, offsets = flatten_bytes(batch[column])
        start = 0
        while start < batch.num_rows:
            capacity = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
                - 1
                - start
            )
            num_rows = min(max(capacity, 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's data buffer and value offsets. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at the given element offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def classify_bytes(data: np.ndarray, classes: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(classes), np.uint8)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every n-gram in a sequence of token hashes."""
    num_ngrams = max(0, len(hashes) - n + 1)
    ngrams = np.zeros(num_ngrams, np.uint64)
    for shift in range(n):
        ngrams *= _GOLDEN_RATIO
        ngrams += hashes[shift : shift + num_ngrams]
    return mix64(ngrams)


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return a sliding view of eight-byte windows as little-endian integers, zero-padded."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class Tokens:
    """A tokenized text column, with tokens indexed consecutively across all rows."""

    def __init__(self, column: pa.Array, classes: bytes) -> None:
        self.data, self._text_offsets = flatten_bytes(column)
        class_ids = classify_bytes(self.data, classes)
        is_boundary = np.ones(len(class_ids) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[self._text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(class_ids[boundaries[:-1]])

        self.starts = boundaries[token_runs]
        self.ends = boundaries[token_runs + 1]
        self.offsets = np.searchsorted(self.starts, self._text_offsets)
        self.counts = np.diff(self.offsets)
        self.rows = np.repeat(np.arange(len(column)), self.counts)
        self._windows = eight_byte_windows(self.data)

    def hashes(self) -> np.ndarray:
        """Hash each full token in eight-byte chunks."""
        lengths = self.ends - self.starts
        hashes = mix64(self.prefixes(8)) + lengths.view(np.uint64)
        long_tokens = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_tokens] - 1) // 8
        idx = np.repeat(long_tokens, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        chunks = self._bytes_at(
            self.starts[idx] + offsets, np.minimum(lengths[idx] - offsets, 8)
        )
        np.add.at(hashes, idx, mix64(mix64(chunks) + offsets.view(np.uint64)))
        return mix64(hashes)

    def prefixes(self, length: int) -> np.ndarray:
        """Return up to ``length`` (at most eight) leading bytes of each token as an integer."""
        return self._bytes_at(self.starts, np.minimum(self.ends - self.starts, length))

    def starts_gram(self, n: int) -> np.ndarray:
        """Return a mask of the n-grams that do not cross a document boundary."""
        end_rows = self.rows[n - 1 :]
        return self.rows[: len(end_rows)] == end_rows

    def code_points(self, byte_offsets: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the given rows."""
        continuation = np.flatnonzero(self.data >> 6 == 0b10)
        row_starts = self._text_offsets[rows]
        extra_bytes = np.searchsorted(continuation, byte_offsets) - np.searchsorted(
            continuation, row_starts
        )
        return byte_offsets - row_starts - extra_bytes

    def _bytes_at(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._windows[starts] << (64 - 8 * lengths).view(np.uint64)
