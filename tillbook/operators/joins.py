"""Join and union helpers shared by the other operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import shuffle_partitions


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must be unique by ``key``, using null-safe equality.

    Use this to join a per-key aggregate back to its rows. Spark broadcasts the lookup table if it
    is small, and otherwise splits skewed keys across tasks. Skew join optimisation only applies to
    a join that reads two shuffles directly, and plain equality would reuse the aggregate's
    partitioning. The null-safe comparison hashes differently, so each side gets its own shuffle.
    """
    aliases = {name: f"_entry_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def repartition_for_fanout(df: DataFrame) -> DataFrame:
    """Spread rows across all shuffle partitions ahead of a step with high fan-out.

    Spark sizes tasks by their input, so it would otherwise run the step with too few tasks.
    """
    return df.repartition(shuffle_partitions(df.sparkSession))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_child_count(
    parents: DataFrame,
    children: DataFrame,
    foreign_key: str,
    output_col: str,
    *,
    key: str = "id",
) -> DataFrame:
    """Add ``output_col``, the number of children whose ``foreign_key`` matches the parent ``key``."""
    counts = children.groupBy(F.col(foreign_key).alias(key)).agg(
        F.count("*").alias(output_col)
    )
    return parents.join(counts, key, "left").fillna(0, [output_col])
