"""Split an ordered corpus into contiguous shards of nearly equal size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import text_or_empty, unwrap_row, integer_divide, wrap_row
from tillbook.llm.prefix_sums import with_prefix_sums


def stored_size(text: str = "text") -> Column:
    """Return the text's UTF-8 byte length plus one for the separator. Null is treated as empty."""
    return F.octet_length(text_or_empty(text)).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    size: Column | None = None,
    order_by: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its consecutive, zero-based ``slot`` in that shard.

    The cumulative size of the ordered rows is split into ``num_shards`` equal ranges, and each row
    is assigned to the range containing its midpoint. No shard deviates from the target size by more
    than the largest row's size, and a row larger than the target may leave a shard empty.

    ``size`` defaults to :func:`stored_size`; a null or negative size counts as 0. Null keys sort
    first, ties are broken by ascending size, and duplicate rows each get their own slot. Existing
    ``shard`` and ``slot`` columns are replaced; others pass through. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    row_size = F.greatest(stored_size() if size is None else size, F.lit(0)).cast(
        "bigint"
    )
    wrapped_df = wrap_row(docs, key=F.struct(*order_by), size=row_size)
    offsets_df = with_prefix_sums(
        wrapped_df, ["key", "size"], offset=F.col("size"), index=F.lit(1)
    )
    total_size = offsets_df.agg(F.sum("size")).first()[0] or 1

    doubled_midpoint = (2 * F.col("offset") + F.col("size")).cast("decimal(20,0)")
    shard_id = integer_divide(doubled_midpoint * num_shards, 2 * total_size)
    sharded_df = offsets_df.withColumn(
        "shard", F.least(shard_id, F.lit(num_shards - 1)).cast("int")
    )
    # One row per shard, so it is small enough to broadcast.
    shard_starts = sharded_df.groupBy("shard").agg(F.min("index").alias("first"))
    joined_df = sharded_df.join(F.broadcast(shard_starts), "shard")
    return unwrap_row(
        joined_df.withColumn("slot", F.col("index") - F.col("first")), "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet, partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)
