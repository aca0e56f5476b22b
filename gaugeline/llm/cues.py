"""Derive token-level labels from document-level labels.

Annotators label whole documents, but the tagger trains on tokens. A *cue* is a word or word prefix
that occurs in positive documents far more often than expected by chance. In a positive document,
words that match a cue are assumed to be the reason for the label.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import (
    PUNCTUATION_SPLIT_CLASSES,
    Tokens,
    ngram_hashes,
    mix64,
    slice_batches,
)
from gaugeline.session import materialize

_PREFIX_BYTES = (4, 5, 6, 7, 8)
_SKETCH_SIZE = 4
_MIN_DOCUMENTS = 3
_MIN_PRECISION = 0.6
# A prefix gets one vote per distinct matching word, capped so a long document cannot dominate.
_VOTES_PER_DOCUMENT = 3


def extract_word_features(column: pa.Array) -> tuple[Tokens, np.ndarray]:
    """Return lowercased tokens and a matrix of word and prefix hashes, one column per token."""
    words = Tokens(pc.utf8_lower(column), PUNCTUATION_SPLIT_CLASSES)
    prefixes = [
        mix64(words.prefixes(length) + np.uint64(length)) for length in _PREFIX_BYTES
    ]
    return words, np.stack([words.hashes(), *prefixes]).view(np.int64)


def deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop documents that share a MinHash value with a lower-id document of the same label.

    Otherwise every rare word in a heavily duplicated positive document would look like a cue.
    """

    def minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Tokens(batch["text"], PUNCTUATION_SPLIT_CLASSES)
            starts = np.flatnonzero(words.starts_gram(5))
            shingles = ngram_hashes(words.hashes(), 5)[starts]
            for seed in range(_SKETCH_SIZE):
                min_hashes = np.full(batch.num_rows, np.iinfo(np.int64).max)
                np.minimum.at(
                    min_hashes,
                    words.rows[starts],
                    mix64(shingles + seed).view(np.int64),
                )
                values = pa.array(min_hashes, mask=words.counts < 5)
                yield batch.select(["doc_id", "label"]).append_column("least", values)

    sketches = materialize(
        sample.mapInArrow(minhash, "doc_id long, label int, least long").dropna()
    )
    min_doc_ids = sketches.groupBy("label", "least").agg(
        F.min("doc_id").alias("doc_id")
    )
    duplicate_ids = sketches.join(min_doc_ids, sketches.columns, "left_anti").select(
        "doc_id"
    )
    # The sample size is bounded, so the duplicate ids are safe to broadcast.
    return materialize(sample.join(F.broadcast(duplicate_ids), "doc_id", "left_anti"))


def find_cues(sample: DataFrame) -> np.ndarray:
    """Return the hashes of word features that are predictive of ``label`` 1.

    A feature is a cue if most of its votes come from positive documents and its likelihood ratio
    against the sample's base rate exceeds the number of candidate features.
    """
    num_docs, num_positive = sample.agg(F.count("*"), F.sum("label")).first()
    if not num_positive or num_positive == num_docs:
        return np.zeros(0, np.int64)

    counts = sample.mapInArrow(
        _count_votes, "trait long, documents long, marked long, found long"
    )
    totals = counts.groupBy("trait").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    candidates = materialize(totals.filter(F.col("documents") >= _MIN_DOCUMENTS))

    base_rate = num_positive / num_docs
    precision = F.col("marked") / F.col("found")
    negative_term = (F.col("found") - F.col("marked")) * F.log(
        (1 - precision) / (1 - base_rate)
    )
    llr = F.col("marked") * F.log(precision / base_rate) + F.zeroifnull(negative_term)
    llr_threshold = candidates.agg(F.log1p(F.count("*"))).scalar()
    cues = candidates.filter(
        (precision >= max(base_rate, _MIN_PRECISION)) & (llr > llr_threshold)
    )
    return np.array(
        sorted(row.trait for row in cues.select("trait").collect()), np.int64
    )


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count positive documents, positive votes and total votes for each feature."""
    for batch in slice_batches(batches):
        words, features = extract_word_features(batch["text"])
        _, word_idx = np.unique(features[0] + words.rows, return_index=True)
        features, rows = features[:, word_idx].ravel(), np.tile(
            words.rows[word_idx], len(features)
        )
        _, first_idx, counts = np.unique(
            features + rows, return_index=True, return_counts=True
        )

        votes = np.minimum(counts, _VOTES_PER_DOCUMENT)
        labels = batch["label"].to_numpy()[rows[first_idx]]
        unique_features, inverse = np.unique(features[first_idx], return_inverse=True)
        weights = {"documents": labels, "marked": votes * labels, "found": votes}
        sums = {
            name: np.bincount(inverse, w).astype(np.int64)
            for name, w in weights.items()
        }
        yield pa.record_batch({"trait": unique_features, **sums})
