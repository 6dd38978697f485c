"""Streaming aggregations. State holds exact sums, and only the output is rounded.

These jobs set no watermark by default, so late rows are always included. Jobs keyed by order keep
one small state entry per order; run them with the RocksDB state store when there are many orders.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillbook.functions.money import round_to_cents
from tillbook.functions.parsing import parse_integer
from tillbook.functions.text import normalised
from tillbook.plans.reports.core import count_by_status
from tillbook.plans.reports.published import (
    merge_into_summary,
    read_order_months,
    read_product_categories,
    revenue_summary,
)
from tillbook.plans.sales import sum_net_by_order
from tillbook.schema import ORDER_ITEMS, ORDER_STATUSES, ORDERS, PAYMENTS, PRODUCTS
from tillbook.sources.feeds import FeedFolder
from tillbook.sources.key_index import KeyIndex
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.store import Step, Store
from tillbook.streaming.replay import ReplaySource, replay
from tillbook.streaming.sinks import commit_batches, upsert_changes


def order_totals(store: Store) -> KeyedTable:
    """Return the table of ``line_count`` and ``total_amount`` per order."""
    return KeyedTable(store, "order_totals", ["order_id"])


def maintain_order_totals(items_df: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain :func:`order_totals`. An order keeps its stored total until a line item arrives."""
    totals = order_totals(store)
    seed_df = store.read(ORDERS).select(
        F.col("id").alias("order_id"),
        F.lit(0).cast("bigint").alias("line_count"),
        "total_amount",
    )
    totals.upsert(seed_df, Step(f"{totals.name}/opening"))
    sums_df = sum_net_by_order(items_df).select(
        "order_id", "line_count", round_to_cents("net").alias("total_amount")
    )
    return upsert_changes(sums_df, totals)


def stream_order_totals(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Replay the stored order items as a stream and return each order's final total."""
    shop = Store(spark, shop_dir)
    root = shop.fork(ORDERS).root
    source = ReplaySource(shop.read(ORDER_ITEMS), F.col("id"))
    replay(lambda items_df: maintain_order_totals(items_df, Store(spark, root)), source)
    return order_totals(Store(spark, root)).read()


def maintain_category_revenue(items_df: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain the revenue summary by joining order items to the stored orders and products.

    Each micro-batch is merged as a batch job, so Spark can split a skewed order across tasks and
    best sellers are pre-aggregated before the product join. A streaming join could do neither.
    Orders and products are indexed at startup if they have changed, and each batch reads only the
    index buckets it needs.
    """
    months = KeyIndex(store, "streams/revenue_summary/months", "order_id")
    categories = KeyIndex(store, "streams/revenue_summary/categories", "product_id")
    months.mirror(read_order_months(store))
    categories.mirror(read_product_categories(store))

    def commit(batch_df: DataFrame, step: Step) -> None:
        merge_into_summary(
            store, batch_df, step, months.near(batch_df), categories.near(batch_df)
        )

    return commit_batches(items_df, store, "revenue_summary", commit)


def stream_category_revenue(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Replay the stored order items and return the final revenue per month and category."""
    shop = Store(spark, shop_dir)
    root = shop.fork(ORDERS, PRODUCTS).root
    source = ReplaySource(shop.read(ORDER_ITEMS), F.col("id"))
    replay(
        lambda items_df: maintain_category_revenue(items_df, Store(spark, root)), source
    )
    summary = revenue_summary(Store(spark, root)).read()
    return summary.select(
        "month",
        "category",
        "line_count",
        "units",
        round_to_cents("net").alias("revenue"),
    )


def order_statuses(store: Store) -> KeyedTable:
    """Return the table of each order's current ``status``, keyed by its source id ``raw_id``."""
    return KeyedTable(store, "order_statuses", ["raw_id"])


def maintain_order_statuses(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain :func:`order_statuses` from the highest ``line_no``, regardless of arrival order."""
    updates_df = feed.select(
        parse_integer("id").alias("raw_id"),
        normalised("status").alias("status"),
        "line_no",
    ).filter(F.col("raw_id").isNotNull() & F.col("status").isin(*ORDER_STATUSES))
    latest_df = updates_df.groupBy("raw_id").agg(
        F.max_by("status", "line_no").alias("status")
    )
    return upsert_changes(latest_df, order_statuses(store))


def stream_order_status_counts(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Replay the order feed as a stream and count the orders by their final status."""
    root = Store.create(spark).root
    source = ReplaySource(
        FeedFolder(spark, shop_dir).read_verbatim(ORDERS), F.col("line_no")
    )
    replay(lambda feed: maintain_order_statuses(feed, Store(spark, root)), source)
    return count_by_status(order_statuses(Store(spark, root)).read())


def hourly_takings(store: Store) -> KeyedTable:
    """Return the table of payment count, total paid and largest payment per UTC hour and method."""
    return KeyedTable(store, "hourly_takings", ["hour_start", "method"])


def keep_hourly_takings(
    payments: DataFrame, store: Store, close_after: str | None = None
) -> DataStreamWriter:
    """Maintain :func:`hourly_takings` using tumbling event-time windows on ``payment_date``.

    ``close_after`` sets a watermark delay, such as ``"90 days"``. Older windows are evicted from
    state and accept no more rows.
    """
    if close_after:
        payments = payments.withWatermark("payment_date", close_after)
    windowed_df = payments.groupBy(F.window("payment_date", "1 hour"), "method").agg(
        F.count("*").alias("payment_count"),
        round_to_cents(F.sum("amount")).alias("paid"),
        F.max("amount").alias("largest_payment"),
    )
    hourly_df = windowed_df.select(F.col("window.start").alias("hour_start"), "*").drop(
        "window"
    )
    return upsert_changes(hourly_df, hourly_takings(store))


def stream_hourly_takings(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Replay the stored payments in id order and return the final totals per hour and method."""
    root = Store.create(spark).root
    source = ReplaySource(Store(spark, shop_dir).read(PAYMENTS), F.col("id"))
    replay(lambda payments: keep_hourly_takings(payments, Store(spark, root)), source)
    return hourly_takings(Store(spark, root)).read()
