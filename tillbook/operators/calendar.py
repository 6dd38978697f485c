"""Gap filling for date series that only cover days with activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_calendar(
    df: DataFrame, group_cols: Sequence[str], date_col: str, step_days: int = 1
) -> DataFrame:
    """Add a zero-filled row for each missing date between a group's first and last dates.

    ``df`` must have one row per group and date, so the date range bounds each window's size.
    """
    measure_cols = [name for name in df.columns if name not in (*group_cols, date_col)]
    next_date = F.lead(date_col).over(Window.partitionBy(*group_cols).orderBy(date_col))
    end_date = F.coalesce(F.date_sub("_following", step_days), date_col)
    dates = F.explode(
        F.sequence(F.unix_date(date_col), F.unix_date(end_date), F.lit(step_days))
    )
    is_original = F.col("_date") == F.unix_date(date_col)
    return (
        df.withColumn("_following", next_date)
        .withColumn("_date", dates)
        .select(
            *group_cols,
            F.date_from_unix_date("_date").alias(date_col),
            *(
                F.when(is_original, F.col(name)).otherwise(0).alias(name)
                for name in measure_cols
            ),
        )
    )
