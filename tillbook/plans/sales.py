"""Sales definitions shared by the reports. ``net`` amounts are exact and unrounded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_day
from tillbook.functions.labels import is_not_cancelled
from tillbook.functions.money import round_to_cents_or_zero, line_net
from tillbook.schema import ORDER_ITEMS, ORDERS, PRODUCTS
from tillbook.sources.store import Store

# Orders that match on these columns are duplicates, regardless of their source ids.
ORDER_NATURAL_KEY = ["customer_id", "order_date"]


def read_active_orders(store: Store) -> DataFrame:
    """Read non-cancelled orders, keyed by ``order_id``."""
    return (
        store.read(ORDERS)
        .filter(is_not_cancelled())
        .withColumnRenamed("id", "order_id")
    )


def read_active_order_lines(store: Store, *order_columns: Column | str) -> DataFrame:
    """Read the lines of non-cancelled orders, adding ``net`` and the given order columns."""
    orders_df = read_active_orders(store).select("order_id", *order_columns)
    return (
        store.read(ORDER_ITEMS)
        .join(orders_df, "order_id")
        .withColumn("net", line_net())
    )


def with_product_columns(df: DataFrame, store: Store, *columns: str) -> DataFrame:
    """Join product columns on ``product_id``. Aggregate first where the measure allows it."""
    products_df = store.read(PRODUCTS).select(F.col("id").alias("product_id"), *columns)
    return df.join(products_df, "product_id")


def sum_net_by_order(lines_df: DataFrame) -> DataFrame:
    """Return ``net`` and ``line_count`` for each order that has lines."""
    return lines_df.groupBy("order_id").agg(
        F.sum(line_net()).alias("net"), F.count("*").alias("line_count")
    )


def read_orders_with_value(store: Store) -> DataFrame:
    """Read all orders with their ``net`` and rounded ``order_value``.

    Orders with no lines have a null ``net`` and an ``order_value`` of 0.00.
    """
    orders_df = store.read(ORDERS).withColumnRenamed("id", "order_id")
    joined_df = orders_df.join(
        sum_net_by_order(store.read(ORDER_ITEMS)), "order_id", "left"
    )
    return joined_df.withColumn("order_value", round_to_cents_or_zero("net"))


def sum_payments_by_order(payments_df: DataFrame) -> DataFrame:
    """Return ``payment_count`` and the total ``paid`` for each order that has payments."""
    return payments_df.groupBy("order_id").agg(
        F.count("*").alias("payment_count"), F.sum("amount").alias("paid")
    )


def sum_daily_net_by_category(store: Store) -> DataFrame:
    """Sum ``net`` by ``category`` and UTC ``sales_day``. Days with no sales are omitted."""
    product_daily_df = (
        read_active_order_lines(store, utc_day("order_date").alias("sales_day"))
        .groupBy("product_id", "sales_day")
        .agg(F.sum("net").alias("net"))
    )
    grouped = with_product_columns(product_daily_df, store, "category").groupBy(
        "category", "sales_day"
    )
    return grouped.agg(F.sum("net").alias("net"))
