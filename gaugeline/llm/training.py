"""Train sparse linear models on a bounded sample of labelled documents."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import slice_batches
from gaugeline.llm.corpus import get_partition_count, select_texts
from gaugeline.session import materialize

MAX_TRAINING_ROWS = 20_000

_NUM_SHARDS = 6
_NUM_EPOCHS = 3
_MINI_BATCH_SIZE = 8
_STATE_PARTITIONS = 64
# Smaller samples are repeated within each epoch so that they still get enough updates.
_MIN_EXAMPLES_PER_EPOCH = 6_000


def is_held_out() -> Column:
    """Flag a deterministic 20% of document ids as the held-out test set."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by hash and materialize ``doc_id``, ``text`` and ``label``.

    Null ids and labels are dropped. Ids are deduplicated using the maximum label and minimum text.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
    )
    sampled_labels = (
        typed_labels.dropna()
        .groupBy("doc_id")
        .agg((F.max("label") > 0).cast("int").alias("label"))
        .join(select_texts(documents).select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sample = select_texts(documents).join(F.broadcast(sampled_labels), "doc_id")
    return materialize(
        sample.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class FtrlSettings:
    """Settings for the per-coordinate learning rate ``alpha / (beta + sqrt(n))`` and L1/L2 penalties."""

    alpha: float
    beta: float
    l1: float
    l2: float


class Ftrl:
    """Follow-the-regularised-leader (FTRL-Proximal) optimizer (McMahan et al., 2013).

    ``state`` has two rows: each coordinate's adjusted gradient sum and its sum of squared gradients.
    """

    def __init__(self, settings: FtrlSettings, state: np.ndarray) -> None:
        self._settings = settings
        self.state = state

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        settings = self._settings
        grad_sums, grad_sq_sums = self.state[:, features]
        thresholded = np.sign(grad_sums) * np.maximum(
            np.abs(grad_sums) - settings.l1, 0
        )
        return -thresholded / (
            (settings.beta + np.sqrt(grad_sq_sums)) / settings.alpha + settings.l2
        )

    def update(self, features: np.ndarray, gradient: np.ndarray) -> None:
        """Apply one gradient update. ``features`` must not contain duplicate indices."""
        grad_sums, grad_sq_sums = self.state
        old_sq_sums = grad_sq_sums[features]
        new_sq_sums = old_sq_sums + gradient**2
        sigma = (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)) / self._settings.alpha
        grad_sums[features] += gradient - sigma * self.weights(features)
        grad_sq_sums[features] = new_sq_sums


def fit_weights(
    sample: DataFrame,
    num_features: int,
    settings: FtrlSettings,
    train_step: Callable[[Ftrl, pa.RecordBatch], None],
) -> np.ndarray:
    """Fit weights by iterative parameter mixing (McDonald et al., 2010).

    In each epoch, a fixed number of tasks call ``train_step`` on the mini-batches of their shard,
    and their states are averaged. Sharding and ordering are hash-based, so task retries are
    deterministic. An empty sample gives all-zero weights.
    """
    state = np.zeros((2, num_features), np.float32)
    if sample_size := sample.count():
        repeats = F.sequence(
            F.lit(1), F.lit(get_partition_count(_MIN_EXAMPLES_PER_EPOCH, sample_size))
        )
        examples = sample.select(
            "doc_id", "text", "label", F.explode(repeats).alias("showing")
        )
        for epoch in range(_NUM_EPOCHS):
            shuffle_key = F.xxhash64("doc_id", "showing", F.lit(epoch))
            shards = examples.repartitionById(
                _NUM_SHARDS, F.pmod(shuffle_key, F.lit(_NUM_SHARDS)).cast("int")
            )
            state = _train_epoch(
                shards.sortWithinPartitions(shuffle_key), settings, state, train_step
            )
    return Ftrl(settings, state).weights()


def _train_epoch(
    shards: DataFrame,
    settings: FtrlSettings,
    state: np.ndarray,
    train_step: Callable[[Ftrl, pa.RecordBatch], None],
) -> np.ndarray:
    state_broadcast = shards.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = Ftrl(settings, state_broadcast.value.copy())
        for mini_batch in slice_batches(batches, max_rows=_MINI_BATCH_SIZE):
            train_step(optimizer, mini_batch)
        for part, values in enumerate(
            np.array_split(optimizer.state.ravel(), _STATE_PARTITIONS)
        ):
            yield pa.record_batch({"part": [part], "state": [values.tobytes()]})

    def average_states(group: pa.Table) -> pa.Table:
        # Sum in a fixed order so that floating-point rounding is reproducible.
        values = [
            np.frombuffer(buffer, np.float32)
            for buffer in sorted(group["state"].to_pylist())
        ]
        return pa.table(
            {"part": group["part"][:1], "state": [np.mean(values, axis=0).tobytes()]}
        )

    shard_states = shards.mapInArrow(train_shard, "part long, state binary")
    averaged_rows = (
        shard_states.groupBy("part")
        .applyInArrow(average_states, shard_states.schema)
        .collect()
    )
    state_broadcast.destroy()
    parts = [np.frombuffer(row.state, np.float32) for row in sorted(averaged_rows)]
    return np.concatenate(parts).reshape(state.shape)
