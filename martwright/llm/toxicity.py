"""Score toxicity with a sparse logistic model over hashed word n-grams and skip-grams.

The features are words, word stems of several lengths, and word pairs with up to two words skipped
between them. Features record presence rather than frequency, so a few insults carry the same weight
in a long text as in a short one. FTRL's L1 penalty leaves a few hundred nonzero weights, which are
broadcast, so scoring needs no shuffle. The text is the only model input; a null or empty text gets
the baseline (bias-only) score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from martwright.llm.arrays import mix64, pack_sorted, run_start_mask, unpack_sorted
from martwright.llm.ftrl import FtrlLearner, sigmoid
from martwright.llm.tasks import staged, make_text_udf
from martwright.llm.words import ALPHANUMERIC_LOWER_TABLE, WordBatch

# Words and the far more numerous pairs hash into separate ranges, and the bias comes after both.
_HASH_RANGE_SIZE = 1 << 22
_BIAS_INDEX = 2 * _HASH_RANGE_SIZE
_NUM_COORDINATES = _BIAS_INDEX + 1
_RANGE_VALUES = np.array([1.0, 0.5, 4.0], np.float32)
_STEM_BYTES = range(3, 9)
_PAIR_DISTANCES = (1, 2, 3)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic model, stored as its nonzero weights and their coordinates."""

    coordinates: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return make_text_udf(
            lambda texts: broadcast_model.value.score_texts(texts), "double"
        )(text)

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Score a batch of texts."""
        active_features = [
            (text_indices[nonzero], coordinates[nonzero])
            for text_indices, coordinates in _extract_features(texts)
            for nonzero in [np.flatnonzero(self._dense_weights[coordinates])]
        ]
        text_indices, coordinates = _deduplicate_features(active_features)
        terms = self._dense_weights[coordinates] * _feature_values(coordinates)
        return pa.array(sigmoid(np.bincount(text_indices, terms, len(texts))))

    @cached_property
    def _dense_weights(self) -> np.ndarray:
        weights = np.zeros(_NUM_COORDINATES, np.float32)
        weights[self.coordinates] = self.weights
        return weights


def train_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    learner: FtrlLearner = FtrlLearner(),
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    At most `max_examples` labels are used, sampled by a hash of the id. Null ids and null labels
    are ignored, and examples are deduplicated. With no training examples, every score is 0.5.
    """
    label = col("toxic").cast("int").alias("label")
    valid_labels = labels.select("doc_id", label).filter(col("label").isin(0, 1))
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "label").limit(
        max_examples
    )
    labelled_docs = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    features = make_text_udf(_encode, "binary")("text").alias("features")
    with staged(labelled_docs.select(features, "label").distinct()) as examples:
        return ToxicityModel(*learner.fit(examples, _decode_features, _NUM_COORDINATES))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Keep the rows whose text scores below `threshold`."""
    return documents.filter(model.score("text") < threshold)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and coordinates of all occurrences of each feature type."""
    words = WordBatch(texts, ALPHANUMERIC_LOWER_TABLE)
    for hashes in chain([words.hashes], map(words.stem_hashes, _STEM_BYTES)):
        yield words.owners, hashes.view(np.int64) & (_HASH_RANGE_SIZE - 1)
    for distance in _PAIR_DISTANCES:
        starts = words.windows(distance + 1)
        hashes = mix64(
            words.hashes[starts] * (2 * distance + 1) + words.hashes[starts + distance]
        )
        yield words.owners[starts], _HASH_RANGE_SIZE + (
            hashes.view(np.int64) & (_HASH_RANGE_SIZE - 1)
        )
    yield np.arange(len(texts)), np.full(len(texts), _BIAS_INDEX)


def _deduplicate_features(
    features: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(
        np.concatenate(
            [
                text_indices * _NUM_COORDINATES + coords
                for text_indices, coords in features
            ]
        )
    )
    return np.divmod(keys[run_start_mask(keys)], _NUM_COORDINATES)


def _feature_values(coordinates: np.ndarray) -> np.ndarray:
    return _RANGE_VALUES[coordinates // _HASH_RANGE_SIZE]


def _encode(texts: pa.Array) -> pa.Array:
    text_indices, coordinates = _deduplicate_features(list(_extract_features(texts)))
    coordinates_by_text = np.split(
        coordinates, np.flatnonzero(run_start_mask(text_indices))
    )[1:]
    return pa.array(list(map(pack_sorted, coordinates_by_text)), pa.binary())


def _decode_features(features: bytes) -> tuple[np.ndarray, np.ndarray]:
    coordinates = unpack_sorted(features)
    return coordinates, _feature_values(coordinates)
