"""Score text toxicity from the per-word marginals of a linear-chain conditional random field (CRF)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.arrays import Tokens, slice_batches
from gaugeline.llm.chain import compute_marginals
from gaugeline.llm.corpus import sanitized_text
from gaugeline.llm.cues import find_cues, deduplicate_sample, extract_word_features
from gaugeline.llm.training import (
    MAX_TRAINING_ROWS,
    Ftrl,
    FtrlSettings,
    fit_weights,
    sample_labelled_documents,
    sigmoid,
)

# Weight layout: hashed word feature buckets, then the toxic tag's bias and self-transition.
_NUM_BUCKETS = 1 << 20
_BIAS = _NUM_BUCKETS
_TRANSITION = _NUM_BUCKETS + 1
# Toxic words are rare. A low prior stops the weights of common words from absorbing the bias.
_PRIOR_LOG_ODDS = -9.0
_FTRL_SETTINGS = FtrlSettings(alpha=1.0, beta=0.3, l1=0.01, l2=0.05)
# Smaller marginals are noise that would add up to a false positive in a long enough text.
_MIN_MARGINAL = 0.01
_CALIBRATION_RIDGE = 0.1
_NEWTON_STEPS = 30

_TAGGING_SCHEMA = (
    "n_words long, toxic_words double, excess double,"
    " spans array<struct<start: long, end: long, probability: double>>"
)


class ToxicityModel(NamedTuple):
    """CRF weights and the logistic calibration that maps marginals to a document score.

    The log-odds are ``base + slope * log(1 + excess)``, where ``excess`` is the expected number of
    toxic words above ``clean_rate``, the per-word baseline in clean texts. It is maximised over
    contiguous spans, so surrounding clean words do not dilute a toxic passage.
    """

    weights: np.ndarray
    base: float = _PRIOR_LOG_ODDS
    slope: float = 0.0
    clean_rate: float = 0.0


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Train the word tagger on at most ``max_rows`` labelled documents.

    A word is labelled toxic if its document is toxic and it matches a cue (see ``cues``). Training
    maximises the conditional likelihood of these tags. Null ids and labels are dropped and ids are
    deduplicated. If no cues are found, the model flags nothing as toxic.
    """
    sample = deduplicate_sample(
        sample_labelled_documents(documents, labels, label_col, max_rows)
    )
    cues = find_cues(sample)
    if not len(cues):
        return ToxicityModel(np.zeros(_TRANSITION + 1, np.float32))

    def train_step(optimizer: Ftrl, batch: pa.RecordBatch) -> None:
        words, feature_hashes = extract_word_features(batch["text"])
        tags = np.isin(feature_hashes, cues).any(axis=0) & (
            batch["label"].to_numpy()[words.rows] == 1
        )
        buckets, indices = np.unique(
            feature_hashes & (_NUM_BUCKETS - 1), return_inverse=True
        )
        features = np.append(buckets, [_BIAS, _TRANSITION])
        marginals, pair_marginals = _infer_marginals(
            words, indices.reshape(feature_hashes.shape), optimizer.weights(features)
        )

        errors = marginals - tags
        pair_errors = (pair_marginals - (tags & np.roll(tags, 1))) * _has_predecessor(
            words
        )
        gradient = np.bincount(indices.ravel(), np.tile(errors, len(feature_hashes)))
        optimizer.update(
            features, np.append(gradient, [errors.sum(), pair_errors.sum()])
        )

    return _calibrate_model(
        sample, fit_weights(sample, _TRANSITION + 1, _FTRL_SETTINGS, train_step)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``n_words``, ``toxic_words`` and ``spans``, without a shuffle.

    ``toxic_words`` is the sum of the word marginals of at least 1%. A span is a run of words with
    marginals of at least 50%, given as code-point offsets (end exclusive) and its highest marginal.

    Each input row produces one output row, including duplicates and rows with a null id. Texts are
    never truncated; a null or empty text has no spans and scores 0.
    """
    tagging = _build_tagging_column(documents.sparkSession, model).alias("tagging")
    tagged = documents.select(F.col("doc_id").cast("long"), tagging)
    score = _score(F.col("tagging"), model).alias("score")
    return tagged.select("doc_id", score, "tagging.*").drop("excess")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Null and empty texts score 0."""
    tagging = _build_tagging_column(documents.sparkSession, model)
    return documents.filter(_score(tagging, model) < threshold)


def _score(tagging: Column, model: ToxicityModel) -> Column:
    log_odds = model.base + model.slope * F.log1p(tagging["excess"])
    return F.when(tagging["n_words"] > 0, 1 / (1 + F.exp(-log_odds))).otherwise(0.0)


def _build_tagging_column(spark: SparkSession, model: ToxicityModel) -> Column:
    weights_broadcast = spark.sparkContext.broadcast(model.weights)
    clean_rate = model.clean_rate

    @F.arrow_udf(_TAGGING_SCHEMA)
    def tag(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        tagged = [
            _tag_texts(batch["text"], weights_broadcast.value, clean_rate)
            for batch in batches
        ]
        return pa.concat_arrays(tagged)

    return tag(sanitized_text())


def _tag_texts(
    texts: pa.Array, weights: np.ndarray, clean_rate: float
) -> pa.StructArray:
    words, feature_hashes = extract_word_features(texts)
    marginals, _ = _infer_marginals(words, feature_hashes & (_NUM_BUCKETS - 1), weights)
    thresholded = marginals * (marginals >= _MIN_MARGINAL)
    # Round because the last digits depend on which texts share the batch.
    toxic_words = (
        np.bincount(words.rows, thresholded, len(texts)).astype(np.float64).round(9)
    )
    excess = _max_subarray_excess(words, thresholded, clean_rate).round(9)
    fields = [words.counts, toxic_words, excess, _extract_spans(words, marginals)]
    return pa.StructArray.from_arrays(
        fields, ["n_words", "toxic_words", "excess", "spans"]
    )


def _max_subarray_excess(
    words: Tokens, marginals: np.ndarray, clean_rate: float
) -> np.ndarray:
    """Return the maximum subarray sum of ``marginals - clean_rate`` for each text."""
    max_excess = np.zeros(len(words.counts))
    for row in np.unique(words.rows[marginals > clean_rate]):
        row_marginals = marginals[words.offsets[row] : words.offsets[row + 1]].astype(
            np.float64
        )
        prefix_sums = np.append(0.0, np.cumsum(row_marginals - clean_rate))
        max_excess[row] = (prefix_sums - np.minimum.accumulate(prefix_sums)).max()
    return max_excess


def _infer_marginals(
    words: Tokens, indices: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward. ``indices`` point into ``weights``, which ends with bias and transition."""
    bias, transition = weights[-2:]
    emissions = _PRIOR_LOG_ODDS + bias + weights[indices].sum(axis=0)
    return compute_marginals(emissions, transition * _has_predecessor(words))


def _has_predecessor(words: Tokens) -> np.ndarray:
    return np.diff(words.rows, prepend=-1) == 0


def _extract_spans(words: Tokens, marginals: np.ndarray) -> pa.ListArray:
    is_toxic = marginals >= 0.5
    continues_span = is_toxic & np.roll(is_toxic, 1) & _has_predecessor(words)
    first_words = np.flatnonzero(is_toxic & ~continues_span)
    last_words = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    rows = words.rows[first_words]
    fields = {
        "start": words.code_points(words.starts[first_words], rows),
        "end": words.code_points(words.ends[last_words], rows),
        "probability": np.maximum.reduceat(marginals, first_words).round(9),
    }
    offsets = np.searchsorted(first_words, words.offsets).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def _calibrate_model(sample: DataFrame, weights: np.ndarray) -> ToxicityModel:
    """Estimate ``clean_rate``, then fit a logistic regression on document excess by Newton's method."""

    def collect_stats(df: DataFrame, clean_rate: float, *fields: str) -> np.ndarray:
        tagging = _build_tagging_column(
            df.sparkSession, ToxicityModel(weights, clean_rate=clean_rate)
        )
        rows = sorted(df.select("label", *(tagging[name] for name in fields)).collect())
        return np.array(rows, np.float64).reshape(-1, 1 + len(fields)).T

    _, toxic_counts, word_counts = collect_stats(
        sample.filter("label = 0"), 0.0, "toxic_words", "n_words"
    )
    clean_rate = float(toxic_counts.sum() / max(word_counts.sum(), 1))
    labels, excess = collect_stats(sample, clean_rate, "excess")
    inputs = np.stack([np.ones(len(labels)), np.log1p(excess)], axis=1)

    ridge = _CALIBRATION_RIDGE * np.eye(2)
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + ridge
        coefficients -= np.linalg.solve(
            hessian, inputs.T @ (predicted - labels) + ridge @ coefficients
        )
    return ToxicityModel(weights, *coefficients.tolist(), clean_rate)
