"""Bloom-style join pre-filter that keeps non-matching rows out of the shuffle.

Each lookup key sets one bit in a broadcast bitmap of bounded size. A row whose bit is unset has no
match. A set bit may be a false positive, so the remaining rows still go through the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup, union_all
from tillbook.sources.scratch import materialize

# Maximum bitmap rows, and 64-bit words per row: at most 16 MB of bits for any number of keys.
_CELLS, _LANES = 1 << 18, 8


def split_by_membership(
    df: DataFrame, lookup_df: DataFrame, int_key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches in ``lookup_df`` by ``int_key``."""
    word = F.shiftright(int_key, 6)
    bucket = F.pmod(F.call_function("div", word, F.lit(_LANES)), F.lit(_CELLS))
    lane = F.pmod(word, F.lit(_LANES)).cast("int")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), int_key.bitwiseAND(63).cast("int")
    )
    lanes = F.array(*(F.bit_or(F.when(lane == n, bit)) for n in range(_LANES)))
    bitmap = materialize(
        lookup_df.groupBy(bucket.alias("_cell")).agg(lanes.alias("_lanes"))
    )
    joined = df.withColumn("_cell", bucket).join(F.broadcast(bitmap), "_cell", "left")
    is_set = F.zeroifnull(F.get("_lanes", lane).bitwiseAND(bit)) != 0
    return joined.filter(is_set).drop(*bitmap.columns), joined.filter(~is_set).drop(
        *bitmap.columns
    )


def sparse_lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``left`` or ``anti`` :func:`~tillbook.operators.joins.lookup` where few rows match.

    Both inputs are read twice, so they should be materialized. Their join key types must match.
    """
    candidates, unmatched = split_by_membership(df, lookup_df, F.xxhash64(*key))
    return union_all([lookup(candidates, lookup_df, key, how), unmatched])
