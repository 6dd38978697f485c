"""Daily revenue forecasts: each category's recent level scaled by shop-wide weekly seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.money import round_to_cents_or_zero
from tillbook.plans.models.outputs import RunOutputs
from tillbook.plans.sales import sum_daily_net_by_category
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Store

_LEVEL_DAYS = 56
_SEASONALITY_DAYS = 182


def _build_daily_series(
    sales: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Return zero-filled daily revenue for each category with sales before ``start_date``.

    ``offset`` is the number of days from ``start_date``.
    """
    sales = sales.withColumn("offset", F.datediff("sales_day", F.lit(start_date))).drop(
        "sales_day"
    )
    known_categories = (
        sales.filter(F.col("offset") < 0)
        .groupBy("category")
        .agg(F.min("offset").alias("since"))
    )
    offsets = F.explode(F.sequence(F.lit(-_SEASONALITY_DAYS), F.lit(horizon_days - 1)))
    return (
        known_categories.withColumn("offset", offsets)
        .join(sales, ["category", "offset"], "left")
        .withColumns(
            {
                "actual_revenue": round_to_cents_or_zero("net"),
                "weekday": F.pmod("offset", 7),
            }
        )
        .withColumn("revenue", F.col("actual_revenue").cast("double"))
    )


def _in_last_days(days: int) -> Column:
    return F.col("offset").between(-days, -1)


def _compute_weekday_factors(history: DataFrame) -> DataFrame:
    """Return each weekday's median shop-wide revenue divided by the mean of those medians."""
    daily_totals = history.groupBy("weekday", "offset").agg(
        F.sum("revenue").alias("revenue")
    )
    weekday_medians = daily_totals.groupBy("weekday").agg(
        F.median("revenue").alias("usual")
    )
    factor = F.try_divide("usual", F.avg("usual").over(Window.partitionBy()))
    return weekday_medians.select("weekday", factor.alias("factor"))


def forecast_category_revenue(
    spark: SparkSession,
    shop_dir: str,
    start_date: date = date(2026, 6, 3),
    horizon_days: int = 28,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast each category's daily revenue from ``start_date`` onward, using only earlier data.

    Level and seasonality use medians, so they are robust to a single bulk order or promotion day.
    The forecast is saved to ``output_dir``, with its absolute error and those of two naive baselines.
    """
    outputs = RunOutputs(spark, "category_forecast", output_dir)
    sales = materialize(sum_daily_net_by_category(Store(spark, shop_dir)))
    series = _build_daily_series(sales, start_date, horizon_days)
    is_history = F.col("offset").between(F.col("since"), -1)
    series = series.join(
        F.broadcast(_compute_weekday_factors(series.filter(is_history))),
        "weekday",
        "left",
    )

    category_window = Window.partitionBy("category")
    weekday_window = Window.partitionBy("category", "weekday")
    revenue = F.col("revenue")
    factor = F.coalesce("factor", F.lit(1.0))
    level = F.median(
        F.when(is_history & _in_last_days(_LEVEL_DAYS), F.try_divide(revenue, factor))
    )
    predictions = {
        "forecast": F.greatest(level.over(category_window) * factor, F.lit(0.0)),
        "four_week_mean": F.avg(F.when(_in_last_days(28), revenue)).over(
            category_window
        ),
        "same_weekday": F.avg(F.when(_in_last_days(7), revenue)).over(weekday_window),
    }
    output_columns = ["category", "sales_day", "actual_revenue"]
    horizon_df = (
        series.withColumns(
            {**predictions, "sales_day": F.date_add(F.lit(start_date), "offset")}
        )
        .filter(F.col("offset") >= 0)
        .select(*output_columns, *predictions)
    )
    forecasts = outputs.save_table("forecasts", horizon_df)
    actual = F.col("actual_revenue")
    errors = (
        F.sum(F.abs(F.col(name) - actual)).alias(f"{name}_error")
        for name in predictions
    )
    outputs.report_quality(**forecasts.agg(*errors).first().asDict())
    return forecasts.select(*output_columns, "forecast")
