"""Deterministic pseudorandom values.

Each value is a hash of the seed, the row key and the value's name. It is independent of
partitioning and task retries, and any row can recompute another row's value without a join.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


class RowRandom:
    """Deterministic random value generator for the row identified by ``key``."""

    def __init__(self, seed: int, *key: Column):
        self._seed = seed
        self._key = [part.cast("bigint") for part in key]

    def _bits(self, name: str) -> Column:
        return F.xxhash64(F.lit(f"{self._seed}/{name}"), *self._key)

    def fraction(self, name: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        return (
            F.shiftrightunsigned(self._bits(name), 64 - _FRACTION_BITS)
            / 2.0**_FRACTION_BITS
        )

    def integer(self, name: str, low: int, high: int | Column) -> Column:
        """Return a uniformly distributed integer from ``low`` to ``high`` inclusive."""
        return F.pmod(self._bits(name), F.lit(high - low + 1)) + low

    def choice(self, name: str, options: Sequence[str] | Column) -> Column:
        """Sample one element uniformly from ``options``, a list or an array column."""
        array = options if isinstance(options, Column) else F.lit(list(options))
        return F.element_at(array, self.integer(name, 1, F.size(array)).cast("int"))
