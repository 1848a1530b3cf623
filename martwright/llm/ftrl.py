"""Logistic regression with FTRL-proximal (McMahan et al., 2013), trained by parameter mixing.

Each coordinate has its own learning rate, which decays as gradients accumulate, and its weight
stays exactly zero until its adjusted gradient sum exceeds the L1 penalty. In each round, every
shard trains from the shared state, and Spark averages the results to produce the next state.

On small datasets, the many features that occur in only one example would overfit its label before
the informative ones are learned. Each feature is therefore first scaled by the significance of its
association with the label, using Dunning's log-likelihood ratio on its counts across all shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, pmod, xxhash64

from martwright.llm.arrays import pack, unpack
from martwright.llm.tasks import ship_package, staged

# Decodes a serialized example into its distinct coordinates and their values.
Decoder = Callable[[bytes], tuple[np.ndarray, np.ndarray]]

_SHARD_BYTES = 32 << 20
# Log-likelihood ratio at which a feature's scale reaches 1 (a p-value of about 1e-5).
_FULL_SCALE_LLR = 20.0
_MIN_SCALE = 0.15
# Counts are shuffled and summed in compressed blocks of this many coordinates.
_BLOCK_SIZE = 1 << 18


@dataclass(frozen=True)
class FtrlLearner:
    """An FTRL trainer. The per-coordinate learning rate is `alpha` / (`beta` + gradient norm)."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.01
    rounds: int = 3
    shard_examples: int = 5000

    def fit(
        self, examples: DataFrame, decode: Decoder, num_features: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train the model and return the coordinates and values of its non-zero weights.

        `examples` has binary `features` and a 0 or 1 `label`, and is read once for the scales and
        once per round. The last coordinate, `num_features` - 1, is the bias and is not scaled. The
        weights apply to unscaled values. At most `num_features` rows are collected and broadcast.
        The result does not depend on how the examples are partitioned or ordered.
        """
        ship_package(examples.sparkSession)
        aggregates = count("*"), count_if(col("label") == 1), F.sum(length("features"))
        num_examples, num_positive, total_bytes = examples.select(*aggregates).first()
        num_shards = max(
            1,
            math.ceil(
                max(
                    num_examples / self.shard_examples,
                    (total_bytes or 0) / _SHARD_BYTES,
                )
            ),
        )
        label_counts = np.array([num_examples - num_positive, num_positive])
        coordinates, scales = _compute_feature_scales(
            examples, num_shards, decode, num_features, label_counts
        )
        z, n = np.zeros((2, len(coordinates)), np.float32)
        for seed in range(self.rounds):
            train_shard = partial(
                self._learn_shard,
                decode,
                num_features,
                (coordinates, scales, z, n),
                seed,
            )
            _, z, n = _average_over_shards(examples, num_shards, train_shard, "z", "n")
        weights = self.weights(z, n) * scales
        return coordinates[weights != 0], weights[weights != 0]

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from adjusted gradient sums `z` and squared gradient sums `n`."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def _learn_shard(
        self,
        decode: Decoder,
        num_features: int,
        state: tuple[np.ndarray, ...],
        seed: int,
        shard: pa.Table,
    ) -> pa.Table:
        scales, z, n = np.zeros((3, num_features), np.float32)
        coordinates = state[0]
        scales[coordinates], z[coordinates], n[coordinates] = state[1:]
        examples = sorted(_iter_examples(shard))
        # Make multiple passes over a small shard so that every round performs enough updates.
        num_steps = len(examples) * math.ceil(self.shard_examples / 2 / len(examples))
        for step in np.random.default_rng(seed).permutation(num_steps):
            features, label = examples[step % len(examples)]
            indices, values = decode(features)
            values = values * scales[indices]
            indices = indices[values != 0]
            values = values[values != 0]
            z_before, n_before = z[indices], n[indices]
            weights = self.weights(z_before, n_before)
            gradient = (sigmoid((weights * values).sum()) - label) * values
            n[indices] = n_after = n_before + gradient**2
            sigma = (np.sqrt(n_after) - np.sqrt(n_before)) / self.alpha
            z[indices] = z_before + gradient - sigma * weights
        return pa.table(
            {"coordinate": coordinates, "z": z[coordinates], "n": n[coordinates]}
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def log_likelihood_ratios(
    feature_counts: np.ndarray, label_counts: np.ndarray
) -> np.ndarray:
    """Return each feature's log-likelihood ratio (G-test) against independence from the label.

    `feature_counts[label, feature]` is the number of examples with that label and feature, and
    `label_counts[label]` is the total number of examples with that label.
    """
    observed = np.stack([feature_counts, label_counts[:, None] - feature_counts])
    expected = (
        observed.sum(axis=1, keepdims=True)
        * (label_counts / label_counts.sum())[:, None]
    )
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    return 2 * (observed * np.log(ratios)).sum(axis=(0, 1))


def _average_over_shards(
    examples: DataFrame,
    num_shards: int,
    shard_fn: Callable[[pa.Table], pa.Table],
    *value_columns: str,
) -> list[np.ndarray]:
    """Apply `shard_fn` to each shard; return sorted coordinates and their mean `value_columns`."""
    broadcast_fn = examples.sparkSession.sparkContext.broadcast(shard_fn)
    schema = ", ".join(
        ["coordinate bigint", *(f"{name} float" for name in value_columns)]
    )
    shard_results = _group_by_shard(examples, num_shards).applyInArrow(
        lambda shard: broadcast_fn.value(shard), schema
    )
    means = [
        (F.sum(name) / num_shards).cast("float").alias(name) for name in value_columns
    ]
    arrays = _collect_arrays(shard_results.groupBy("coordinate").agg(*means))
    broadcast_fn.destroy()
    return arrays


def _compute_feature_scales(
    examples: DataFrame,
    num_shards: int,
    decode: Decoder,
    num_features: int,
    label_counts: np.ndarray,
) -> list[np.ndarray]:
    """Return the sorted coordinates and scales of features that are significant over all shards."""
    counts = _group_by_shard(examples, num_shards).applyInArrow(
        lambda shard: _count_shard(decode, num_features, shard),
        "start bigint, counts binary",
    )
    scales = counts.groupBy("start").applyInArrow(
        lambda block: _scale_block(num_features, label_counts, block),
        "coordinate bigint, scale float",
    )
    return _collect_arrays(scales)


def _count_shard(decode: Decoder, num_features: int, shard: pa.Table) -> pa.Table:
    feature_counts = np.zeros((2, num_features), np.int32)
    for features, label in _iter_examples(shard):
        feature_counts[label, decode(features)[0]] += 1
    starts = np.arange(0, num_features, _BLOCK_SIZE)
    packed_counts = [
        pack(feature_counts[:, start : start + _BLOCK_SIZE].ravel()) for start in starts
    ]
    return pa.table({"start": starts, "counts": packed_counts})


def _scale_block(
    num_features: int, label_counts: np.ndarray, block: pa.Table
) -> pa.Table:
    feature_counts = sum(unpack(packed.as_py()) for packed in block["counts"]).reshape(
        2, -1
    )
    coordinates = block["start"][0].as_py() + np.arange(feature_counts.shape[1])
    is_observed = feature_counts.any(axis=0)
    scales = np.zeros(len(coordinates), np.float32)
    scales[is_observed] = (
        log_likelihood_ratios(feature_counts[:, is_observed], label_counts)
        / _FULL_SCALE_LLR
    )
    scales[coordinates == num_features - 1] = 1
    is_significant = scales >= _MIN_SCALE
    return pa.table(
        {
            "coordinate": coordinates[is_significant],
            "scale": np.minimum(scales[is_significant], 1),
        }
    )


def _group_by_shard(examples: DataFrame, num_shards: int) -> GroupedData:
    return examples.groupBy(pmod(xxhash64("features"), num_shards))


def _collect_arrays(df: DataFrame) -> list[np.ndarray]:
    with staged(df) as staged_df:
        return [
            column.to_numpy()
            for column in staged_df.toArrow().sort_by("coordinate").columns
        ]


def _iter_examples(shard: pa.Table) -> Iterator[tuple[bytes, int]]:
    return zip(shard["features"].to_pylist(), shard["label"].to_pylist(), strict=True)
