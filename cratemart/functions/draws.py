"""Deterministic, hash-based random sampling.

Each random value is a hash of the row's key, so it is stable across runs, task retries, row order
and partitioning, and is unaffected by adding or removing other rows. Values generated with
different salts are independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cratemart.functions.columns import ColumnOrName
from cratemart.policy import SEED

_MANTISSA_BITS = 53


def uniform_hash(salt: str, *key: ColumnOrName, seed: int = SEED) -> Column:
    """Hash the key columns to a value uniformly distributed on [0, 1)."""
    key_hash = F.xxhash64(F.lit(seed), F.lit(salt), *key)
    return F.shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def sample_position(random_value: Column, size: ColumnOrName) -> Column:
    """Map a uniform random value to a position from 1 to `size`, each with equal probability."""
    return F.floor(F.try_multiply(random_value, size)) + 1


def sample_element(random_value: Column, choices: ColumnOrName) -> Column:
    """Map a uniform random value to an element of a short array; null for a null or empty array."""
    return F.get(
        choices, (sample_position(random_value, F.array_size(choices)) - 1).cast("int")
    )
