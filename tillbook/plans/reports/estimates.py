"""Approximate reports using fixed-size sketches for metrics that are costly to compute exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_label, utc_month
from tillbook.functions.money import round_to_cents
from tillbook.plans.sales import (
    read_active_order_lines,
    read_active_orders,
    sum_net_by_order,
    with_product_columns,
)
from tillbook.schema import ORDER_ITEMS, ORDERS, PRODUCTS
from tillbook.sources.store import Store

BUYER_SKETCHES = "buyer_sketches"

# 2^14 registers take about 8 KB and give a standard error under one percent.
_REGISTER_BITS = 14

# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000


def write_buyer_sketches(store: Store) -> None:
    """Write ``line_count`` and a HyperLogLog ``sketch`` of the buyers per category and month."""
    lines = read_active_order_lines(
        store, "customer_id", utc_month("order_date").alias("month")
    )
    sketch = F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("sketch")
    grouped = with_product_columns(lines, store, "category").groupBy(
        "category", "month"
    )
    store.commit(
        replace={BUYER_SKETCHES: grouped.agg(F.count("*").alias("line_count"), sketch)}
    )


def approx_distinct_buyers(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Estimate distinct buyers for each category, per month and across ``all`` months."""
    store = Store(spark, shop_dir).fork(PRODUCTS, ORDERS, ORDER_ITEMS)
    write_buyer_sketches(store)
    periods = F.explode(F.array(month_label(F.col("month")), F.lit("all")))
    return (
        store.read(BUYER_SKETCHES)
        .withColumn("period", periods)
        .groupBy("category", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
    )


def approx_order_value_quantiles(
    spark: SparkSession, shop_dir: str, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per month, excluding orders without lines."""
    store = Store(spark, shop_dir)
    quantiles = F.percentile_approx(
        round_to_cents("net"), [p / 100 for p in percentiles], _RANK_ACCURACY
    )
    return (
        read_active_orders(store)
        .join(sum_net_by_order(store.read(ORDER_ITEMS)), "order_id")
        .groupBy(utc_month("order_date").alias("month"))
        .agg(F.count("*").alias("order_count"), quantiles.alias("order_value"))
        .withColumn("percent", F.lit(list(percentiles)))
        .select(
            "month", "order_count", F.inline(F.arrays_zip("percent", "order_value"))
        )
        .select("month", "percent", "order_count", "order_value")
    )
