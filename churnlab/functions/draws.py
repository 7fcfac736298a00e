"""Deterministic, hash-based user sampling and train/validation/test splits.

Each random value is a hash of the seed, a salt and ``user_id``. It is stable across clusters and
retries and does not depend on other users. Different salts produce independent values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlab.domain import SEED

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

TRAIN_FRACTION = 0.6
VALIDATION_FRACTION = 0.2


def uniform(salt: str, seed: int = SEED) -> Column:
    """Return a deterministic per-user value for ``salt``, uniformly distributed in [0, 1)."""
    user_hash = F.xxhash64(F.lit(f"{seed}:{salt}"), "user_id")
    return F.shiftrightunsigned(user_hash, 11) / 2**53


def three_way_split(seed: int = SEED) -> Column:
    """Assign users to train, validation or test with probabilities of 60%, 20% and 20%."""
    draw = uniform("split", seed)
    return (
        F.when(draw < TRAIN_FRACTION, TRAIN)
        .when(draw < TRAIN_FRACTION + VALIDATION_FRACTION, VALIDATION)
        .otherwise(TEST)
    )


def two_stage_split(seed: int = SEED) -> Column:
    """Assign about 60% to train; a second draw splits the rest evenly into validation and test."""
    return (
        F.when(uniform("split", seed) < TRAIN_FRACTION, TRAIN)
        .when(uniform("remainder", seed) < 0.5, VALIDATION)
        .otherwise(TEST)
    )


def is_sampled(fraction: float, seed: int = SEED) -> Column:
    """Return whether the user is in a sample of approximately ``fraction`` of all users."""
    return uniform("sample", seed) < fraction
