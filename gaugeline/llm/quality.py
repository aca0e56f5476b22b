"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeline.llm.arrays import WORD_PUNCT_CLASSES, Tokens, ngram_hashes, slice_batches
from gaugeline.llm.corpus import select_texts
from gaugeline.llm.training import (
    MAX_TRAINING_ROWS,
    Ftrl,
    FtrlSettings,
    fit_weights,
    sample_labelled_documents,
    sigmoid,
)

_FTRL_SETTINGS = FtrlSettings(alpha=2.0, beta=0.3, l1=0.01, l2=0.01)


class QualityModel(NamedTuple):
    """Weights for ``2 ** hash_bits`` n-gram buckets, a repetition rate per length, and the bias."""

    weights: np.ndarray
    hash_bits: int
    longest_gram: int


class _SparseRows(NamedTuple):
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each row's dot product, given one weight per sparse entry."""
        return sigmoid(np.bincount(self.rows, self.values * weights))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    hash_bits: int = 20,
    longest_gram: int = 2,
) -> QualityModel:
    """Train a binary classifier for ``label`` on at most ``max_rows`` labelled documents.

    Rows with a null id or label are skipped, and duplicate ids count once. With no labelled
    documents, the model scores every text 0.5.
    """

    def train_batch(optimizer: Ftrl, batch: pa.RecordBatch) -> None:
        matrix = _extract_ngram_features(batch["text"], hash_bits, longest_gram)
        features, inverse = np.unique(matrix.features, return_inverse=True)
        errors = (
            matrix.probabilities(optimizer.weights(features)[inverse])
            - batch["label"].to_numpy()
        )
        optimizer.update(
            features, np.bincount(inverse, errors[matrix.rows] * matrix.values)
        )

    sample = sample_labelled_documents(documents, labels, label, max_rows)
    weights = fit_weights(
        sample, 2**hash_bits + longest_gram + 1, _FTRL_SETTINGS, train_batch
    )
    return QualityModel(weights, hash_bits, longest_gram)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, without a shuffle.

    Returns one row per input row, including duplicates and rows with a null id. Texts are never
    truncated. A null or empty text is scored using only the bias term.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    hash_bits = model.hash_bits
    longest_gram = model.longest_gram

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            matrix = _extract_ngram_features(batch["text"], hash_bits, longest_gram)
            scores = matrix.probabilities(broadcast_weights.value[matrix.features])
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return select_texts(documents).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def _extract_ngram_features(
    texts: pa.Array, hash_bits: int, longest_gram: int
) -> _SparseRows:
    """Encode texts as square roots of relative n-gram frequencies, one unit vector per length.

    Case is preserved and consecutive punctuation forms a token, since both help separate junk from
    prose. Each n-gram length also has a repetition rate feature, the fraction of n-grams that
    duplicate an earlier one, so repetition is detected regardless of the words involved.
    """
    tokens = Tokens(texts, WORD_PUNCT_CLASSES)
    all_rows = np.arange(len(texts))
    token_hashes = tokens.hashes()
    num_buckets = 2**hash_bits
    feature_blocks = [
        (all_rows, np.full(len(texts), num_buckets + longest_gram), np.ones(len(texts)))
    ]
    for length in range(1, longest_gram + 1):
        ngram_starts = np.flatnonzero(tokens.starts_gram(length))
        bucket_ids = (
            ngram_hashes(token_hashes, length)[ngram_starts]
            >> np.uint64(64 - hash_bits)
        ).view(np.int64)
        keys, counts = np.unique(
            tokens.rows[ngram_starts] << hash_bits | bucket_ids, return_counts=True
        )

        rows = keys >> hash_bits
        totals = np.maximum(tokens.counts - length + 1, 1)
        repetition_rates = np.bincount(rows, counts - 1, len(texts)) / totals
        feature_blocks.append(
            (rows, keys & (num_buckets - 1), np.sqrt(counts / totals[rows]))
        )
        feature_blocks.append(
            (all_rows, np.full(len(texts), num_buckets + length - 1), repetition_rates)
        )
    return _SparseRows(*map(np.concatenate, zip(*feature_blocks, strict=True)))
