"""Recompute order totals from order lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import round_to_cents
from tillbook.plans.sales import sum_net_by_order
from tillbook.schema import ORDER_ITEMS, ORDERS, Table
from tillbook.sources.store import Changes, Store, Written

# Auxiliary tables that snapshot the orders and order lines as of the last totals update.
_TOTALLED_TABLE_NAMES = {ORDERS: "totalled/orders", ORDER_ITEMS: "totalled/order_items"}


def with_recomputed_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Set each order's total to the sum of its lines' net amounts, rounded after summing.

    Orders without lines keep their existing total.
    """
    totals = sum_net_by_order(lines).select(
        F.col("order_id").alias("id"), round_to_cents("net").alias("total")
    )
    return (
        orders.join(totals, "id", "left")
        .withColumn("total_amount", F.coalesce("total", "total_amount"))
        .drop("total")
    )


def write_order_totals(
    store: Store, appended: Mapping[Table, Written] | None = None
) -> Changes:
    """Write the orders with recomputed totals and return the table replacements to commit.

    Args:
        appended: Newly appended orders and their lines. If nothing else has changed since the
            last totals update, only these are read and rewritten, so the cost of a routine load
            scales with the batch size rather than the store size.
    """
    is_incremental = appended and all(
        name in store
        and store.written(name).folders + appended[table].folders
        == store.written(table).folders
        for table, name in _TOTALLED_TABLE_NAMES.items()
    )
    orders, lines = (
        store.read(appended[table] if is_incremental else table)
        for table in _TOTALLED_TABLE_NAMES
    )
    updated = store.write(
        ORDERS, with_recomputed_totals(orders.select(*ORDERS.columns), lines)
    )
    unchanged_folders = (
        store.written(_TOTALLED_TABLE_NAMES[ORDERS]).folders if is_incremental else []
    )
    current = Written(ORDERS.schema, unchanged_folders + updated.folders)
    return {
        ORDERS: current,
        _TOTALLED_TABLE_NAMES[ORDERS]: current,
        _TOTALLED_TABLE_NAMES[ORDER_ITEMS]: store.written(ORDER_ITEMS),
    }


def update_order_totals(store: Store) -> None:
    """Recompute the total of every order that has lines, in one commit."""
    store.commit(replace=write_order_totals(store))


def recompute_order_totals(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Recompute each order's total from its lines and return the old and new totals."""
    store = Store(spark, shop_dir).fork(ORDERS, ORDER_ITEMS)
    before = store.read(ORDERS).select("id", F.col("total_amount").alias("before"))
    update_order_totals(store)
    return before.join(store.read(ORDERS), "id").select(
        F.col("id").alias("order_id"),
        F.col("before").try_cast(ORDERS.field("total_amount").dtype).alias("old_total"),
        "total_amount",
        (F.col("before") != F.col("total_amount")).alias("changed"),
    )
