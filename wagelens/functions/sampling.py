"""Deterministic, hash-based fold and train/test assignment.

``randomSplit`` depends on row position, so its result changes with the partitioning and can change
when a task is retried. Hashing the key gives each row the same assignment in every run.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, when, xxhash64

from wagelens.functions.columns import ColumnOrName

SEED = 42
TRAIN, TEST = "train", "test"

_HASH_BUCKETS = 1_000_000


def assign_fold(key: ColumnOrName, num_folds: int, seed: int = SEED) -> Column:
    """Hash ``key`` to a uniformly distributed fold index in ``[0, num_folds)``."""
    return pmod(xxhash64(key, lit(seed)), lit(num_folds)).cast("int")


def assign_split(
    key: ColumnOrName, train_fraction: float = 0.8, seed: int = SEED
) -> Column:
    """Assign ``train`` with probability ``train_fraction``, otherwise ``test``."""
    bucket = assign_fold(key, _HASH_BUCKETS, seed)
    return when(bucket < round(train_fraction * _HASH_BUCKETS), TRAIN).otherwise(TEST)
