"""Deterministic random splits based on a hash of each row's id.

``randomSplit`` depends on partitioning, so a rerun, or a task retry after executor loss, can move
rows between splits. A seeded hash is stable and needs no sort.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, when, xxhash64

TRAIN = "train"
VALIDATION = "validation"

TRAIN_FRACTION = 0.8
SPLIT_SEED = 1991
NUM_FOLDS = 3
FOLD_SEED = 1992

_NUM_HASH_BUCKETS = 1_000_000


def _hash_bucket(row_id: Column, seed: int, num_buckets: int) -> Column:
    # Cast first, so that an id hashes to the same bucket whether it was read as int or bigint.
    return pmod(xxhash64(lit(seed), row_id.cast("bigint")), lit(num_buckets)).cast(
        "int"
    )


def assign_split(
    row_id: Column, train_fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> Column:
    """Assign ``train`` with probability ``train_fraction``, otherwise ``validation``."""
    return when(
        _hash_bucket(row_id, seed, _NUM_HASH_BUCKETS)
        < train_fraction * _NUM_HASH_BUCKETS,
        TRAIN,
    ).otherwise(VALIDATION)


def assign_fold(
    row_id: Column, num_folds: int = NUM_FOLDS, seed: int = FOLD_SEED
) -> Column:
    """Assign a uniformly distributed, zero-based fold index."""
    return _hash_bucket(row_id, seed, num_folds)
