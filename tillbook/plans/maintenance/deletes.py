"""Deletes that preserve referential integrity."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import instant
from tillbook.functions.labels import is_not_cancelled
from tillbook.operators.joins import lookup, with_child_count
from tillbook.plans.maintenance.rewriting import rewrite_without_keys
from tillbook.schema import (
    CUSTOMERS,
    FOREIGN_KEYS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    Table,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Store

DELETED = "deleted"
REFUSED = "refused"


def delete_rows(
    store: Store, table: Table, condition: Column, request: Sequence[str] = ()
) -> DataFrame:
    """Delete the rows matching ``condition`` and apply cascading deletes, in one commit.

    A whole request is refused if any of its rows is referenced by a non-cascading foreign key.

    Args:
        request: The columns that group rows into atomic delete requests. By default all rows form
            one request, as in a SQL ``DELETE``; ``["id"]`` evaluates each row independently.

    Returns:
        Each requested row's ``id``, request columns and ``outcome``, plus a column named after
        each child table with the row's child count before the delete.
    """
    children = [(child, fk) for child, fk in FOREIGN_KEYS if fk.parent is table]
    candidates = (
        store.read(table).filter(condition).select(*dict.fromkeys(["id", *request]))
    )
    is_blocked = F.lit(False)
    for child, fk in children:
        candidates = with_child_count(
            candidates, store.read(child), fk.column, child.name
        )
        if not fk.cascade:
            is_blocked |= F.col(child.name) > 0
    if "id" not in request:
        candidates = candidates.withColumn(
            "_request", F.struct(F.lit(table.name), *request)
        )
        requests = candidates.groupBy("_request").agg(
            F.max(is_blocked).alias("_blocked")
        )
        candidates = lookup(candidates, requests, ["_request"])
        is_blocked = F.col("_blocked")
    outcome = F.when(is_blocked, REFUSED).otherwise(DELETED)
    outcomes = materialize(
        candidates.withColumn("outcome", outcome).drop("_request", "_blocked")
    )

    deleted = outcomes.filter(F.col("outcome") == DELETED)
    key_columns = {table: "id"} | {
        child: fk.column for child, fk in children if fk.cascade
    }
    keys = {
        target: deleted.select(F.col("id").alias(column))
        for target, column in key_columns.items()
    }
    store.commit(
        replace={
            target: rewrite_without_keys(store, target, keys[target]) for target in keys
        }
    )
    return outcomes


def delete_orders_cascade(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Delete cancelled orders and cascade to their lines, except for orders with payments."""
    store = Store(spark, shop_dir).fork(ORDERS, ORDER_ITEMS, PAYMENTS)
    orders = delete_rows(store, ORDERS, ~is_not_cancelled(), request=["id"])
    return with_child_count(
        orders, store.read(ORDER_ITEMS), "order_id", "lines_left"
    ).select(
        F.col("id").alias("order_id"),
        "outcome",
        F.col(PAYMENTS.name).alias("blocking_payments"),
        (F.col(ORDER_ITEMS.name) - F.col("lines_left")).alias("lines_deleted"),
        "lines_left",
    )


def delete_customers_restrict(
    spark: SparkSession,
    shop_dir: str,
    created_before: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Delete customers created before ``created_before``, except for those with orders."""
    store = Store(spark, shop_dir).fork(CUSTOMERS, ORDERS)
    is_before_cutoff = F.col("created_at") < instant(created_before)
    return delete_rows(store, CUSTOMERS, is_before_cutoff, request=["id"]).select(
        F.col("id").alias("customer_id"),
        "outcome",
        F.col(ORDERS.name).alias("blocking_orders"),
    )


def delete_products_restrict(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Delete each brand's out-of-stock products atomically, unless any of them has order lines."""
    store = Store(spark, shop_dir).fork(PRODUCTS, ORDER_ITEMS)
    return delete_rows(
        store, PRODUCTS, F.col("stock_quantity") == 0, request=["brand"]
    ).select(
        F.col("id").alias("product_id"),
        "brand",
        F.col(ORDER_ITEMS.name).alias("blocking_lines"),
        "outcome",
    )
