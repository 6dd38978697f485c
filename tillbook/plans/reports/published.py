"""Tables published for reporting tools: the wide fact table and the revenue summary."""

from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_midnight, utc_month
from tillbook.functions.money import EXACT_MONEY, MONEY, line_gross, line_net
from tillbook.plans.sales import read_active_orders, with_product_columns
from tillbook.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.scratch import new_output_path
from tillbook.sources.store import Step, Store, Written

SALES_FACTS = "sales_facts"
SUMMARY_KEY = ["month", "category"]


def _ordered_in_month(month: date) -> Column:
    """Return a range predicate on ``order_date`` for the month.

    Unlike a filter on the derived month, a range can be pushed down to the scan.
    """
    start, end = (utc_midnight(F.add_months(F.lit(month), offset)) for offset in (0, 1))
    return (F.col("order_date") >= start) & (F.col("order_date") < end)


def sales_facts(store: Store, months: Collection[date] | None = None) -> DataFrame:
    """Join each order line to its order, customer and product, including cancelled orders.

    If ``months`` (first-of-month dates) is given, only those months' orders and lines are read.
    """
    orders = store.read(ORDERS)
    lines = store.read(ORDER_ITEMS)
    if months is not None:
        orders = orders.filter(
            reduce(or_, map(_ordered_in_month, months), F.lit(False))
        )
        lines = lines.filter(
            F.col("order_id").between(*orders.agg(F.min("id"), F.max("id")).first())
        )
    emails = store.read(CUSTOMERS).select(F.col("id").alias("customer_id"), "email")
    orders = orders.join(emails, "customer_id").withColumnRenamed("id", "order_id")
    lines = with_product_columns(lines, store, "category", "brand")
    return lines.join(orders, "order_id").select(
        F.col("id").alias("item_id"),
        "order_id",
        "product_id",
        "customer_id",
        utc_month("order_date").alias("month"),
        "status",
        "email",
        "category",
        "brand",
        "quantity",
        line_gross().cast(MONEY).alias("gross"),
        line_net().cast(EXACT_MONEY).alias("net"),
    )


def publish_sales_facts(
    store: Store, path: str, months: Collection[date] | None = None
) -> DataFrame:
    """Write the ``SALES_FACTS`` table, partitioned by month, to the store at ``path``.

    If ``months`` (first-of-month dates) is given, only those partitions are overwritten. They are
    replaced in a single commit, so a month that no longer has lines is dropped. Rebalancing spreads
    a large month over as many files and tasks as it needs. Returns the full table.
    """
    if any(month.day != 1 for month in months or ()):
        raise ValueError("Months are given by their first days.")
    target = Store(store.spark, path)
    target = target if target.version else Store.create(store.spark, path)
    staged = target.write(
        SALES_FACTS, sales_facts(store, months).hint("rebalance", "month"), "month"
    )
    retained_folders = []
    if months is not None and SALES_FACTS in target:
        existing = target.written(SALES_FACTS)
        replaced_folders = {
            folder
            for month in months
            for folder in existing.part(month.isoformat()).folders
        }
        retained_folders = [
            folder for folder in existing.folders if folder not in replaced_folders
        ]
    target.commit(
        replace={SALES_FACTS: Written(staged.schema, retained_folders + staged.folders)}
    )
    return target.read(SALES_FACTS)


def sales_fact_table(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Publish the wide order line fact table, partitioned by month, and read it back."""
    return publish_sales_facts(
        Store(spark, shop_dir), new_output_path(spark, "sales_facts")
    )


def revenue_summary(store: Store) -> KeyedTable:
    """Return the revenue summary table, keyed by month and category.

    It holds ``line_count``, ``units``, unrounded ``net`` and ``last_writer``.
    """
    return KeyedTable(store, "revenue_summary", SUMMARY_KEY)


def read_order_months(store: Store) -> DataFrame:
    """Return the ``order_id`` and ``month`` of each non-cancelled order."""
    return read_active_orders(store).select(
        "order_id", utc_month("order_date").alias("month")
    )


def read_product_categories(store: Store) -> DataFrame:
    """Return the ``category`` of each ``product_id``."""
    return store.read(PRODUCTS).select(F.col("id").alias("product_id"), "category")


def merge_into_summary(
    store: Store,
    lines: DataFrame,
    batch: Step,
    order_months: DataFrame | None = None,
    categories: DataFrame | None = None,
) -> None:
    """Merge a batch of order lines into the summary, unless the batch was already applied.

    Only the affected rows are upserted, in the same commit that records the batch. Callers that
    already have the relevant rows of :func:`read_order_months` and :func:`read_product_categories`
    can pass them as ``order_months`` and ``categories``.
    """
    summary = revenue_summary(store)
    measures = ["line_count", "units", "net"]
    order_months = read_order_months(store) if order_months is None else order_months
    categories = read_product_categories(store) if categories is None else categories
    product_totals = (
        lines.join(order_months, "order_id")
        .groupBy("month", "product_id")
        .agg(F.count("*"), F.sum("quantity"), F.sum(line_net()))
        .toDF("month", "product_id", *measures)
    )
    updates = product_totals.join(categories, "product_id").groupBy(*SUMMARY_KEY)
    updates = updates.agg(*(F.sum(name).alias(name) for name in measures))
    if summary.name in store:
        existing = summary.read().select(
            *SUMMARY_KEY, F.struct(*measures).alias("before")
        )
        merged = {
            name: F.col(name) + F.zeroifnull(f"before.{name}") for name in measures
        }
        updates = (
            updates.join(existing, SUMMARY_KEY, "left")
            .withColumns(merged)
            .drop("before")
        )
    summary.upsert(updates.withColumn("last_writer", F.lit(batch.writer)), batch)
