"""Distributed exclusive prefix sums that avoid an unpartitioned window over the whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.llm.frames import materialise
from tillbook.session import shuffle_partitions


def sum_before(value: Column | str, window: WindowSpec) -> Column:
    """Return the sum of ``value`` over the preceding rows of a window, or 0 for the first row."""
    return F.zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each of ``values``, ordered by ``order_by``.

    The rows are range-partitioned. Each partition is summed independently, then offset by the
    totals of the preceding partitions. Ties are broken in an arbitrary but fixed order, and a
    heavily skewed key is split across partitions like any other rows.
    """
    # Materialise the partitions because Spark resamples the range bounds each time a plan runs.
    partitioned_df = materialise(
        df.withColumn("_slice", F.spark_partition_id())
        .repartitionByRange(*order_by, "_slice")
        .withColumns(
            {"_slice": F.spark_partition_id(), "_tick": F.monotonically_increasing_id()}
        )
    )
    totals_df = partitioned_df.groupBy("_slice").agg(
        *(F.sum(value).alias(n) for n, value in values.items())
    )
    # One row per shuffle partition, regardless of input size.
    offsets_df = totals_df.select(
        "_slice",
        *(sum_before(n, Window.orderBy("_slice")).alias(f"_start_{n}") for n in values),
    )
    partition_window = Window.partitionBy("_slice").orderBy(*order_by, "_tick")
    prefix_sums = (
        (F.col(f"_start_{name}") + sum_before(value, partition_window)).alias(name)
        for name, value in values.items()
    )
    repartitioned_df = partitioned_df.repartitionById(
        shuffle_partitions(df.sparkSession), "_slice"
    )
    return repartitioned_df.join(F.broadcast(offsets_df), "_slice").select(
        *df.columns, *prefix_sums
    )
