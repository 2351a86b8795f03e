"""Deterministic pseudo-random values derived from a row's key.

``rand()`` and ``randomSplit`` depend on the order of rows in partitions, so a task that is retried after
an executor is lost can put a row on both sides of a split, or on neither. Hashing the key gives the
same value regardless of partitioning or retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from fitloom.functions.names import col_by_name

DEFAULT_SEED = 100

_MANTISSA_BITS = 53


def uniform(key_col: str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform value in [0, 1) per key. Different salts or seeds give independent values."""
    key_hash = xxhash64(xxhash64(lit(f"{salt}:{seed}")), col_by_name(key_col))
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)
