"""The four core sales reports. Revenue is the sum of net line amounts of non-cancelled orders."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_month, zoned_month_start
from tillbook.functions.labels import status_group
from tillbook.functions.money import round_to_cents
from tillbook.plans.sales import (
    read_active_order_lines,
    read_active_orders,
    sum_net_by_order,
    with_product_columns,
)
from tillbook.schema import CUSTOMERS, ORDER_ITEMS, ORDERS
from tillbook.sources.store import Store

TOP_CUSTOMER_COUNT = 5


def _sum_net_by(store: Store, order_attribute: Column | str) -> DataFrame:
    """Sum ``net`` by an order attribute, pre-aggregating lines so that the join is one-to-one."""
    orders = read_active_orders(store).join(
        sum_net_by_order(store.read(ORDER_ITEMS)), "order_id"
    )
    return orders.groupBy(order_attribute).agg(F.sum("net").alias("net"))


def rank_categories(store: Store, product_totals: DataFrame) -> DataFrame:
    """Rank categories by revenue, given the ``net`` per ``product_id``."""
    return (
        with_product_columns(product_totals, store, "category")
        .groupBy("category")
        .agg(round_to_cents(F.sum("net")).alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), "category")
    )


def revenue_by_category(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Return the revenue of each product category with sales, highest first."""
    store = Store(spark, shop_dir)
    product_totals = (
        read_active_order_lines(store)
        .groupBy("product_id")
        .agg(F.sum("net").alias("net"))
    )
    return rank_categories(store, product_totals)


def rank_customers(store: Store, customer_totals: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` customers, given the ``net`` per ``customer_id``.

    The limit is applied before joining customer details.
    """
    sort_order = [F.desc("total_spend"), "customer_id"]
    customer_spend = customer_totals.select(
        "customer_id", round_to_cents("net").alias("total_spend")
    )
    top_spenders = customer_spend.orderBy(*sort_order).limit(count)
    customers = store.read(CUSTOMERS).select(
        F.col("id").alias("customer_id"), "name", "email"
    )
    return customers.join(top_spenders, "customer_id").orderBy(*sort_order).limit(count)


def top_customers(
    spark: SparkSession, shop_dir: str, count: int = TOP_CUSTOMER_COUNT
) -> DataFrame:
    """Return the highest-spending customers, breaking ties by lowest id."""
    store = Store(spark, shop_dir)
    return rank_customers(store, _sum_net_by(store, "customer_id"), count)


def count_by_status(orders: DataFrame) -> DataFrame:
    """Return the order count and status group for each status, highest count first."""
    return (
        orders.groupBy("status")
        .agg(F.count("*").alias("order_count"))
        .withColumn("status_group", status_group(F.col("status")))
        .orderBy(F.desc("order_count"), "status")
    )


def orders_by_status(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Count orders by status, including cancelled orders and orders without lines."""
    return count_by_status(Store(spark, shop_dir).read(ORDERS))


def month_over_month(monthly_totals: DataFrame, month_column: str) -> DataFrame:
    """Compare each month's ``net`` with the previous month present in the data.

    The unpartitioned window processes only one row per month.
    """
    return (
        monthly_totals.withColumn(
            "previous", F.lag("net").over(Window.orderBy(month_column))
        )
        .select(
            month_column,
            round_to_cents("net").alias("revenue"),
            round_to_cents("previous").alias("previous_month_revenue"),
            round_to_cents(F.col("net") - F.col("previous")).alias("revenue_change"),
        )
        .orderBy(month_column)
    )


def monthly_revenue(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Return revenue for each UTC month with sales, compared with the previous month with sales."""
    monthly_totals = _sum_net_by(
        Store(spark, shop_dir), utc_month("order_date").alias("month")
    )
    return month_over_month(monthly_totals, "month")


def monthly_revenue_zoned(
    spark: SparkSession, shop_dir: str, time_zone: str = "+05:00"
) -> DataFrame:
    """Return monthly revenue with month boundaries in ``time_zone`` (an offset or region name)."""
    month_start = zoned_month_start("order_date", time_zone).alias("month_start")
    return month_over_month(
        _sum_net_by(Store(spark, shop_dir), month_start), "month_start"
    )
