"""Deterministic, hash-based pseudorandom values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_SPARK_SEED = 42


def hash_fraction(*columns: Column | str, seed: int = 0) -> Column:
    """Hash the column values to a uniform number in [0, 1), independent of row order and task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 11) / float(2**53)


def hash_ids(ids: np.ndarray, prefix_hashes: np.ndarray | None = None) -> np.ndarray:
    """Compute Spark's ``xxhash64`` of 64-bit ids inside a task. ``prefix_hashes`` is the hash of preceding columns."""
    seed = (
        np.uint64(_SPARK_SEED)
        if prefix_hashes is None
        else prefix_hashes.view(np.uint64)
    )
    mixed = (
        _rotate_left(ids.astype(np.int64).view(np.uint64) * _PRIMES[1], 31) * _PRIMES[0]
    )
    return _avalanche(
        _rotate_left(mixed ^ (_PRIMES[4] + seed + np.uint64(8)), 27) * _PRIMES[0]
        + _PRIMES[3]
    )


def hash_ids_with_seed(ids: np.ndarray, seed: int) -> np.ndarray:
    """Compute Spark's ``xxhash64`` of 64-bit ids followed by a 32-bit ``seed``."""
    mixed = (hash_ids(ids).view(np.uint64) + _PRIMES[4] + 4) ^ (
        np.array([seed % 2**32], np.uint64) * _PRIMES[0]
    )
    return _avalanche(_rotate_left(mixed, 23) * _PRIMES[1] + _PRIMES[2])


def hash_ids_to_fractions(ids: np.ndarray, seed: int = 0) -> np.ndarray:
    """Compute `hash_fraction` of 64-bit ids in NumPy, for use inside a task."""
    return (hash_ids_with_seed(ids, seed).view(np.uint64) >> 11) / float(2**53)


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return (words << bits) | (words >> (64 - bits))


def _avalanche(words: np.ndarray) -> np.ndarray:
    words = (words ^ (words >> 33)) * _PRIMES[1]
    words = (words ^ (words >> 29)) * _PRIMES[2]
    return (words ^ (words >> 32)).view(np.int64)
