"""Deterministic pseudorandom values derived by hashing row values.

Unlike ``rand``, the results are stable across row order, partitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42

Key = Column | int | str


def random_key(*key_parts: Key) -> Column:
    """Hash ``key_parts`` into a 64-bit seed. Numbers and strings are treated as literals, not column names."""
    return xxhash64(*[lit(part) for part in key_parts])


def uniform(*key_parts: Key) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return shiftrightunsigned(random_key(*key_parts), 11) / float(2**53)


def uniform_int(max_value: Column | int, *key_parts: Key) -> Column:
    """Return a uniformly distributed integer from 1 to ``max_value``, inclusive."""
    return pmod(random_key(*key_parts), lit(max_value)) + 1
