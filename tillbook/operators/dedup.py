"""Deduplication by aggregation, so duplicates are combined map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_LINE_NO = -(2**63)


def find_first_occurrences(
    df: DataFrame,
    key: Sequence[str],
    output_col: str,
    *,
    eligible: Column | None = None,
    taken: DataFrame | None = None,
) -> DataFrame:
    """Return each duplicated key with the ``line_no`` of its first occurrence as ``output_col``.

    Rows with a higher ``line_no`` are duplicates. Keys without duplicates are omitted, so the
    result is usually small.

    Args:
        eligible: Condition for rows that can be the first occurrence; defaults to all rows. A row
            that fails another rule must not cause a later valid row to be marked as a duplicate.
        taken: Keys loaded by earlier batches. Every row with one of these keys is a duplicate.
    """
    line_no = F.col("line_no")
    eligible_line_no = line_no if eligible is None else F.when(eligible, line_no)
    occurrences = df.select(*key, line_no, eligible_line_no.alias(output_col))
    if taken is not None:
        existing_keys = taken.select(*key).join(
            df.select(*key).distinct(), list(key), "left_semi"
        )
        prior_occurrences = existing_keys.withColumn(output_col, F.lit(_MIN_LINE_NO))
        occurrences = occurrences.unionByName(
            prior_occurrences, allowMissingColumns=True
        )
    return (
        occurrences.groupBy(*key)
        .agg(F.min(output_col).alias(output_col), F.max(line_no).alias("_last"))
        .filter(F.col("_last") > F.col(output_col))
        .drop("_last")
    )


def is_duplicate(first_line_col: str) -> Column:
    """Return whether a row is a duplicate, given the column from :func:`find_first_occurrences`."""
    return F.col("line_no") > F.col(first_line_col)


def keep_last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that sorts last by ``order_by``."""
    value_cols = [name for name in df.columns if name not in key]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    return df.groupBy(*key).agg(last_row).select(*key, "_last.*").select(*df.columns)
