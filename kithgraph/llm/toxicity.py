"""Toxicity scoring with logistic regression, trained with FTRL-proximal (McMahan et al., KDD 2013).

Features are hashed unigrams, bigrams and skip-grams. Word stems are also included, so that weights learned
for one form of a word generalize to its inflections and compounds.

All features are hashed into `NUM_SLOTS` weights, regardless of vocabulary size. Each slot has its own
learning rate, and L1 regularization keeps nearly all weights at exactly 0, so the model is small enough to broadcast.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.documents import doc_id, sample_per_label, text_bytes
from kithgraph.llm.tasks import (
    map_text_to_columns,
    run_start_indices,
    stage_with_shuffle_cleanup,
)

# Words and stems share one slot range, and word pairs use another. The last slot holds the intercept.
_SLOT_BITS = 21
NUM_SLOTS = 2 * 2**_SLOT_BITS + 1
# A slot's weight applies only to features seen in training, identified by a 40-bit hash, so collisions are
# unlikely even in book-length texts. Word pairs set an additional flag bit.
_HASH_BITS = 40
_PAIR_FLAG = 1 << _HASH_BITS
_INTERCEPT = 2 << _HASH_BITS
_PREFILTER_SIZE = 1 << 20
# Distances between the words of a pair: bigrams, and skip-grams that skip one or two words.
_PAIR_DISTANCES = (1, 2, 3)
# Stems are word prefixes of these byte lengths, which avoids language-specific stemming rules.
_STEM_BYTES = (4, 5, 6, 7)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Pairs far outnumber words and are mostly noise, so a pair needs more evidence to gain weight.
_PAIR_VALUE = 0.3
# Additive smoothing: treat each feature as occurring in this many extra texts of average toxicity.
_SMOOTHING_TEXTS = 30
_PUNCTUATION = re.compile(r"[^\w ]+")


def hashed_features(text: bytes) -> np.ndarray:
    """Return a hash for every feature occurrence in the full text, ignoring case and punctuation."""
    words = (
        _PUNCTUATION.sub(" ", text.decode(errors="replace").lower()).encode().split()
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    pairs = [
        hashes[:-distance] * np.uint64(2**17 * distance + 3) + hashes[distance:]
        for distance in _PAIR_DISTANCES
    ]
    unigrams = np.concatenate([hashes, *_stem_hashes(words)])
    features = (np.concatenate([unigrams, *pairs]) >> np.uint64(64 - _HASH_BITS)).view(
        np.int64
    )
    features[len(unigrams) :] += _PAIR_FLAG
    return np.append(features, _INTERCEPT)


def _stem_hashes(words: list[bytes]) -> list[np.ndarray]:
    """Return one array of stem hashes per stem length, skipping words shorter than that length."""
    prefixes = np.array(words, "S8").view("<u8")
    return [
        (prefixes[prefixes >= 256 ** (size - 1)] & (256**size - 1)) * _HASH_MULTIPLIER
        for size in _STEM_BYTES
    ]


def feature_slots(features: np.ndarray) -> np.ndarray:
    """Map each feature to a slot using the leading bits of its hash."""
    return (features >> (_HASH_BITS - _SLOT_BITS)).astype(np.int32)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_indices(values)]


def _find_known_indices(vocab: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the indices of ``features`` in the sorted ``vocab``, skipping unknown features."""
    indices = np.searchsorted(vocab, features)
    in_bounds = indices < len(vocab)
    return indices[in_bounds][vocab[indices[in_bounds]] == features[in_bounds]]


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)


class FtrlProximal:
    """Online logistic regression with per-weight learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    def __init__(self, size: int, alpha: float, beta: float, l1: float, l2: float):
        self._alpha = alpha
        self._beta = beta
        self._l1 = l1
        self._l2 = l2
        self._pull = np.zeros(size, np.float32)
        self._squares = np.zeros(size, np.float32)

    def _solve(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self._l1, self._l1) - z) / (
            (self._beta + sqrt_n) / self._alpha + self._l2
        )

    def weights(self) -> np.ndarray:
        return self._solve(self._pull, np.sqrt(self._squares))

    def update(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the FTRL accumulators ``z`` and ``n`` from one example's distinct ``features`` and ``values``."""
        z = self._pull[features]
        n = self._squares[features]
        sqrt_n = np.sqrt(n)
        weights = self._solve(z, sqrt_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n += gradient**2
        self._pull[features] = (
            z + gradient - (np.sqrt(n) - sqrt_n) / self._alpha * weights
        )
        self._squares[features] = n


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model holding sorted ``features`` and their non-zero log-odds ``weights``."""

    features: np.ndarray
    weights: np.ndarray


def fit_toxicity_model(
    training_df: DataFrame,
    documents_per_label: int = 4_000,
    epochs: int = 2,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 1.0,
    l2: float = 0.0,
) -> ToxicityModel:
    """Train a model on the ``text`` and ``toxic`` columns, where 0 means clean and any other number toxic.

    FTRL is sequential, so training uses a bounded sample of at most ``documents_per_label`` distinct texts
    per class, untruncated and with all their features. Spark hashes the features, and the driver streams
    the examples one partition at a time in constant memory.

    Rows with a null label are ignored and null text is treated as empty. With no training rows, every score is 0.5.
    """
    label = (F.col("toxic").cast("double") != 0).cast("int").alias("label")
    sample = sample_per_label(training_df.select(label, "text"), documents_per_label)

    def extract_slots(texts: list[bytes]) -> list:
        return [
            [
                _distinct(feature_slots(hashed_features(text))).tobytes()
                for text in texts
            ]
        ]

    staged = stage_with_shuffle_cleanup(
        map_text_to_columns(sample, extract_slots, "slots binary")
    )
    shuffled = staged.rows.orderBy("draw", "label")

    def iter_examples() -> Iterator[tuple[np.ndarray, int]]:
        for example in shuffled.toLocalIterator(prefetchPartitions=True):
            yield np.frombuffer(example.slots, np.int32), example.label

    ratios = slot_log_count_ratios(iter_examples())
    learner = FtrlProximal(NUM_SLOTS, alpha, beta, l1, l2)
    for _ in range(epochs):
        for slots, is_toxic in iter_examples():
            learner.update(slots, ratios[slots], is_toxic)
    staged.release()
    return _expand_slot_weights(sample, learner.weights() * ratios)


def slot_log_count_ratios(examples: Iterable[tuple[np.ndarray, int]]) -> np.ndarray:
    """Compute each slot's smoothed absolute log-count ratio from ``(distinct slots, label)`` examples.

    Scaling by this ratio (Wang and Manning, ACL 2012) prevents the many neutral words in a long text from
    outweighing the few discriminative ones.
    """
    clean, toxic = counts = np.zeros((2, NUM_SLOTS), np.float32)
    for slots, label in examples:
        counts[label, slots] += 1
    toxic_rate = float((toxic.sum(dtype=float) + 1) / (counts.sum(dtype=float) + 2))
    ratios = np.abs(
        np.log(
            (toxic / toxic_rate + _SMOOTHING_TEXTS)
            / (clean / (1 - toxic_rate) + _SMOOTHING_TEXTS)
        )
    )
    ratios[2**_SLOT_BITS :] *= _PAIR_VALUE
    ratios[-1] = 1
    return ratios


def _expand_slot_weights(sample: DataFrame, weights: np.ndarray) -> ToxicityModel:
    """Assign each non-zero slot weight to all features in the sample that hash to that slot."""
    broadcast_mask = sample.sparkSession.sparkContext.broadcast(
        np.packbits(weights != 0)
    )

    def select_features(texts: list[bytes]) -> list:
        has_weight = np.unpackbits(broadcast_mask.value).view(bool)
        return [
            [
                _distinct(hashes[has_weight[feature_slots(hashes)]])
                for hashes in map(hashed_features, texts)
            ]
        ]

    features_df = (
        map_text_to_columns(sample, select_features, "features array<long>")
        .select(F.explode("features"))
        .distinct()
    )
    features = np.sort(features_df.toArrow()[0].to_numpy())
    return ToxicityModel(features, weights[feature_slots(features)])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 for its full text. Higher means more likely toxic.

    Null or empty text is scored using only the intercept, and each feature counts once regardless of text length.
    Rows are scored independently, so null ids and duplicate rows are preserved.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )

    def score_batch(texts: list[bytes]) -> list:
        features, weights = broadcast_model.value
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        prefilter[features & (_PREFILTER_SIZE - 1)] = True
        candidates = (
            np.unique(hashes[prefilter[hashes & (_PREFILTER_SIZE - 1)]])
            for hashes in map(hashed_features, texts)
        )
        return [
            [
                _sigmoid(
                    weights[_find_known_indices(features, hashes)].sum(dtype=float)
                )
                for hashes in candidates
            ]
        ]

    return map_text_to_columns(
        documents.select(doc_id(), text_bytes()), score_batch, "score double"
    )
