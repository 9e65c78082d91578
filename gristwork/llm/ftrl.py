"""Train sparse linear text models with follow-the-regularised-leader (FTRL; McMahan et al. 2013).

Examples are sharded by content hash. In each round, every shard resumes training from the global state, and Spark
averages each parameter over the shards that updated it. Sharding depends only on the data, not on the cluster.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristwork.llm.arrays import list_sums, run_length_encode
from gristwork.operators.batches import ArrowColumn, list_parent_indices, to_numpy
from gristwork.workspace import repartition_by_keys

_SHARD_BYTES = 8 << 20
_BATCH_ROWS = 16


@dataclass(frozen=True)
class SparseRows:
    """A CSR-like sparse matrix stored as flattened column indices and values, plus row lengths."""

    columns: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each row of ``weights``."""
        return np.column_stack(
            [
                list_sums(row[self.columns] * self.values, self.lengths)
                for row in weights
            ]
        )


def count_features(keys: np.ndarray, n_rows: int, feature_bits: int) -> SparseRows:
    """Count feature occurrences per row from keys packed as ``(row << feature_bits) | feature``."""
    keys, counts = run_length_encode(np.sort(keys))
    row_ends = (keys >> feature_bits).searchsorted(
        np.arange(n_rows, dtype=keys.dtype), "right"
    )
    return SparseRows(
        (keys & ((1 << feature_bits) - 1)).astype(np.intp),
        counts.astype(np.float32),
        np.diff(row_ends, prepend=0),
    )


class Loss(Protocol):
    """A loss function over ``n_scores`` linear scores per example and ``n_offsets`` unregularized parameters."""

    n_scores: int
    n_offsets: int

    def gradients(
        self, scores: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the summed loss with respect to the scores and the offsets."""


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer. ``l1`` and ``l2`` are elastic-net penalties relative to one epoch's loss on a shard.

    In each of the ``rounds``, every shard runs enough full epochs to reach about ``steps`` updates.
    """

    rate: float
    l1: float
    l2: float
    smoothing: float = 1.0
    rounds: int = 3
    steps: int = 300

    def _solve(self, state: np.ndarray, epochs: float, n_offsets: int) -> np.ndarray:
        """Return the parameters that minimize the cumulative linearized loss plus penalties. Offsets come first."""
        linear, grad_sq_sum = state
        penalty_scale = np.full(len(linear), float(epochs))
        penalty_scale[:n_offsets] = 0
        thresholded = np.maximum(np.abs(linear) - self.l1 * penalty_scale, 0)
        return (
            -np.sign(linear)
            * thresholded
            / (
                (self.smoothing + np.sqrt(grad_sq_sum)) / self.rate
                + self.l2 * penalty_scale
            )
        )

    def _step(
        self,
        state: np.ndarray,
        rows: SparseRows,
        labels: np.ndarray,
        loss: Loss,
        epochs: float,
    ) -> np.ndarray:
        """Run one mini-batch update and return the new optimizer state of the batch's active parameters."""
        parameters = self._solve(state, epochs, loss.n_offsets)
        offsets, weights = _split_parameters(parameters, loss)
        score_grads, offset_grads = loss.gradients(rows.times(weights), offsets, labels)
        row_indices = list_parent_indices(rows.lengths)
        weight_grads = (
            np.bincount(rows.columns, rows.values * grad[row_indices], weights.shape[1])
            for grad in score_grads.T
        )
        gradient = np.concatenate([offset_grads, *weight_grads])
        linear, grad_sq_sum = state
        new_sq_sum = grad_sq_sum + gradient**2
        return np.stack(
            [
                linear
                + gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(grad_sq_sum)) / self.rate * parameters,
                new_sq_sum,
            ]
        )

    def _train_shard(
        self,
        shard: pa.Table,
        state: np.ndarray,
        featurize: Callable,
        loss: Loss,
        epochs: range,
    ) -> pa.Table:
        shard = shard.sort_by([("key", "ascending"), ("text", "ascending")])
        state = state.astype(np.float64)
        n_features = (state.shape[1] - loss.n_offsets) // loss.n_scores
        weight_starts = loss.n_offsets + n_features * np.arange(loss.n_scores)[:, None]
        batches = []
        is_active = np.zeros(state.shape[1], bool)
        for start in range(0, len(shard), _BATCH_ROWS):
            batch = shard.slice(start, _BATCH_ROWS)
            rows = featurize(batch["text"])
            columns, local_columns = np.unique(rows.columns, return_inverse=True)
            indices = np.append(np.arange(loss.n_offsets), weight_starts + columns)
            is_active[indices] = True
            batches.append(
                (
                    indices,
                    SparseRows(local_columns, rows.values, rows.lengths),
                    to_numpy(batch["label"]),
                )
            )
        for epoch in epochs:
            for step, batch_index in enumerate(
                np.random.default_rng(epoch).permutation(len(batches))
            ):
                indices, rows, labels = batches[batch_index]
                state[:, indices] = self._step(
                    state[:, indices],
                    rows,
                    labels,
                    loss,
                    max(1, epoch + step / len(batches)),
                )
        linear, grad_sq_sum = state[:, is_active].astype(np.float32)
        return pa.table(
            {"place": np.flatnonzero(is_active), "pull": linear, "squares": grad_sq_sum}
        )

    def fit(
        self,
        examples: DataFrame,
        featurize: Callable[[ArrowColumn], SparseRows],
        n_features: int,
        loss: Loss,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on a materialized ``(key, text, label)`` table and return the offsets and one weight row per score.

        ``key`` is a hash used to shard and sort the examples. If there are no examples, all parameters are zero.
        """
        n_rows, n_bytes = examples.agg(
            F.count("*"), F.sum(F.octet_length("text") + 16)
        ).first()
        n_shards = math.ceil((n_bytes or 0) / _SHARD_BYTES)
        n_epochs = math.ceil(
            self.steps * _BATCH_ROWS * n_shards / max(n_rows, _BATCH_ROWS)
        )
        shards = repartition_by_keys(
            examples.withColumn("shard", F.pmod("key", F.lit(n_shards))), "shard"
        ).groupBy("shard")

        def run_round(state: np.ndarray, epochs: range) -> pa.Table:
            shard_states = shards.applyInArrow(
                lambda shard: self._train_shard(shard, state, featurize, loss, epochs),
                "place long, pull float, squares float",
            )
            return shard_states.groupBy("place").avg("pull", "squares").toArrow()

        state = np.zeros((2, loss.n_offsets + loss.n_scores * n_features), np.float32)
        for round_index in range(self.rounds if n_rows else 0):
            indices, *means = map(
                to_numpy,
                run_round(
                    state, range(round_index * n_epochs, (round_index + 1) * n_epochs)
                ).columns,
            )
            state[:, indices] = means
        offsets, weights = _split_parameters(
            self._solve(state, self.rounds * n_epochs, loss.n_offsets), loss
        )
        return offsets, weights.astype(np.float32)


def _split_parameters(
    parameters: np.ndarray, loss: Loss
) -> tuple[np.ndarray, np.ndarray]:
    weights = parameters[loss.n_offsets :]
    return parameters[: loss.n_offsets], weights.reshape(
        loss.n_scores, len(weights) // loss.n_scores
    )
