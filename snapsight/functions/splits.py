"""Deterministic, hash-based train/test splits and fold assignment.

Each row is assigned by hashing its key. The result is therefore independent of row order,
partitioning, task retries and other rows, and rows with the same key land in the same split.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, pmod, when, xxhash64

SEED = 42
TRAIN_FRACTION = 0.8
LAST_TRAINING_WEEK = 7
TRAIN, TEST = "train", "test"

_HASH_BUCKETS = 2**32


def uniform_hash(keys: Sequence[str], seed: int, purpose: str) -> Column:
    """Hash each key to a value in [0, 1). ``purpose`` salts the hash to give independent draws."""
    return (
        pmod(xxhash64(lit(f"{purpose}:{seed}"), *keys), lit(_HASH_BUCKETS))
        / _HASH_BUCKETS
    )


def assign_split(
    keys: Sequence[str],
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    purpose: str = "test",
) -> Column:
    """Assign ``train`` with probability ``train_fraction``, otherwise ``test``.

    To split a training set again with the same seed, pass a different ``purpose``.
    """
    return when(uniform_hash(keys, seed, purpose) < train_fraction, TRAIN).otherwise(
        TEST
    )


def assign_fold(keys: Sequence[str], num_folds: int, seed: int = SEED) -> Column:
    """Assign a fold from 1 to ``num_folds`` with uniform probability."""
    return (floor(uniform_hash(keys, seed, "fold") * num_folds) + 1).cast("int")


def in_training_weeks(last_week: int = LAST_TRAINING_WEEK) -> Column:
    """Return a time-based split predicate: true through ``last_week``, null if the week is null."""
    return col("week_no") <= last_week
