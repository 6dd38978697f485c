"""Row numbers, running totals and lagged values without a window over a whole table or group.

Spark processes each window partition in a single task. These operators instead split the sort order
into evenly sized ranges, process them in parallel and carry a small aggregate across each boundary.
Range-partitioned data is materialized first because Spark resamples the bounds on every execution.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.session import shuffle_partitions
from tillbook.sources.scratch import materialize

# Position bits per prefix sum level: rows within a block, then blocks within a parent block.
_LEVEL_BITS = (14, 25)


def _running_sum(
    df: DataFrame, position_col: str, level_bits: Sequence[int]
) -> DataFrame:
    """Add ``_sum``, the inclusive cumulative sum of ``_weight`` ordered by ``position_col``."""
    window = Window.orderBy(position_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if not level_bits:
        return df.withColumn("_sum", F.sum("_weight").over(window))
    block_col = f"_block_{len(level_bits)}"
    df = df.withColumn(block_col, F.shiftright(position_col, level_bits[0]))
    subtotals = df.groupBy(block_col).agg(F.sum("_weight").alias("_weight"))
    running_totals = _running_sum(subtotals, block_col, level_bits[1:])
    # Add each block's starting offset as an extra row, whose null position makes it sort first.
    offsets = running_totals.selectExpr(block_col, "_sum - _weight AS _weight")
    return (
        df.unionByName(offsets, allowMissingColumns=True)
        .withColumn("_sum", F.sum("_weight").over(window.partitionBy(block_col)))
        .filter(F.isnotnull(position_col))
        .drop(block_col)
    )


def running_count(
    df: DataFrame, position_col: str, output_col: str, condition: Column | None = None
) -> DataFrame:
    """Add ``output_col``, the inclusive running count of rows that satisfy ``condition``.

    ``position_col`` must hold unique, non-null integers, so its high bits split the rows into blocks
    without sampling or materializing. Each block is counted independently, offset by the total of
    the preceding blocks, which is computed recursively. The rows are shuffled once, and regardless
    of skew a window holds at most 2^14 rows or 2^25 subtotals.
    """
    weighted = df.withColumn(
        "_weight", F.lit(True if condition is None else condition).cast("bigint")
    )
    counted = _running_sum(weighted, position_col, _LEVEL_BITS)
    return counted.drop("_weight").withColumnRenamed("_sum", output_col)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a consecutive global row number from 1. ``order_by`` must have no ties."""
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_tick": F.monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition, regardless of input size.
    stats = partitioned.groupBy("_slice").agg(
        F.count("*").alias("rows"), F.max("_tick").alias("last")
    )
    cumulative_count = F.sum("rows").over(Window.orderBy("_slice"))
    offsets = stats.select("_slice", (cumulative_count - F.col("last")).alias("_shift"))
    return (
        partitioned.join(F.broadcast(offsets), "_slice")
        .withColumn(output_col, F.col("_tick") + F.col("_shift"))
        .drop("_slice", "_tick", "_shift")
    )


@dataclass(frozen=True)
class WindowMeasure:
    """An aggregate over each row's preceding rows, computed by :func:`with_window_measures`.

    Attributes:
        over_earlier: Aggregates the values before the current row of an ordered window.
        over_all: Aggregates all values in a range partition, given their sort key.
        combine: Merges the result from earlier partitions with the result within the current one.
    """

    value: Column
    over_earlier: Callable[[Column, WindowSpec], Column]
    over_all: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> WindowMeasure:
    """Build a measure for the sum of ``value`` over preceding rows; 0 for the first row."""
    return WindowMeasure(
        value,
        over_earlier=lambda values, window: F.sum(values).over(_preceding_rows(window)),
        over_all=lambda values, _: F.sum(values),
        combine=lambda carry, local: F.zeroifnull(carry) + F.zeroifnull(local),
    )


def max_before(value: Column) -> WindowMeasure:
    """Build a measure for the maximum ``value`` over preceding rows; null for the first row."""
    return WindowMeasure(
        value,
        over_earlier=lambda values, window: F.max(values).over(_preceding_rows(window)),
        over_all=lambda values, _: F.max(values),
        combine=F.greatest,
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Build a measure for the previous row's ``columns`` as a struct; null for the first row."""
    return WindowMeasure(
        F.struct(*columns),
        over_earlier=lambda values, window: F.lag(values).over(window),
        over_all=F.max_by,
        combine=lambda carry, local: F.coalesce(local, carry),
    )


def with_window_measures(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column for each measure, computed over the preceding rows of the same group.

    Rows are sorted ascending by ``order_by``, which must have no ties within a group. Each group is
    spread across tasks in proportion to its share of the rows.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_cols = ["_slice", *group_cols]
    partials = partitioned.groupBy(*partition_cols).agg(
        *(
            m.over_all(m.value, F.struct(*order_by)).alias(name)
            for name, m in measures.items()
        )
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    carry_cols = {
        f"_carried_{n}": m.over_earlier(F.col(n), group_window)
        for n, m in measures.items()
    }
    # At most one group spans each boundary, so there are fewer carry rows than partitions.
    carries = (
        partials.withColumns(
            {**carry_cols, "_continues": F.lag("_slice").over(group_window).isNotNull()}
        )
        .filter("_continues")
        .select(*partition_cols, *carry_cols)
    )
    local_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    results = (
        m.combine(
            F.col(f"_carried_{name}"), m.over_earlier(m.value, local_window)
        ).alias(name)
        for name, m in measures.items()
    )
    # Hash partitioning would put several ranges in the same task.
    repartitioned = partitioned.repartitionById(
        shuffle_partitions(df.sparkSession), "_slice"
    )
    return lookup(repartitioned, F.broadcast(carries), partition_cols).select(
        *df.columns, *results
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark pushes the row number limit into each task before the shuffle, so large groups are
    already pruned when they reach the window.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median of the integer ``value_col`` as a double in ``output_col``.

    For an even count, the median is the mean of the two middle values. Nulls are ignored. Unlike
    Spark's built-in ``median``, this does not require one task to hold all of a group's values.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    ranked = with_window_measures(
        counts, group_cols, [value_col], below=sum_before(F.col("count"))
    )
    sizes = ranked.groupBy(*group_cols).agg(F.sum("count").alias("size"))
    rank_start = F.col("below")
    rank_end = F.col("below") + F.col("count")
    middle = lookup(ranked, sizes, group_cols).filter(
        F.col("size").between(2 * rank_start, 2 * rank_end)
    )
    return middle.groupBy(*group_cols).agg(F.avg(value_col).alias(output_col))
