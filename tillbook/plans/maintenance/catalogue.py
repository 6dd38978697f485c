"""Catalogue maintenance: refresh availability labels and deduplicate products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.labels import availability
from tillbook.functions.text import stripped
from tillbook.operators.joins import lookup, with_child_count
from tillbook.plans.maintenance.rewriting import (
    rewrite_affected_folders,
    rewrite_without_keys,
)
from tillbook.schema import ORDER_ITEMS, PRODUCTS
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Store


def update_availability(store: Store) -> None:
    """Set every product's availability label from its stock quantity."""
    label = availability(F.col("stock_quantity"))
    store.commit(
        replace={
            PRODUCTS: store.read(PRODUCTS).withColumn("availability_status", label)
        }
    )


def refresh_availability(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Recompute each product's availability from its stock and return the old and new labels."""
    store = Store(spark, shop_dir).fork(PRODUCTS)
    before = store.read(PRODUCTS).select(
        "id", F.col("availability_status").alias("old_status")
    )
    update_availability(store)
    return before.join(store.read(PRODUCTS), "id").select(
        F.col("id").alias("product_id"),
        "stock_quantity",
        "old_status",
        "availability_status",
        (~F.col("old_status").eqNullSafe(F.col("availability_status"))).alias(
            "changed"
        ),
    )


def merge_products_by_title(store: Store) -> DataFrame:
    """Deduplicate products by stripped title, keeping the highest id as the survivor.

    Order lines are remapped to the survivor. A group is left unchanged if any order contains two
    of its products, because ``(order_id, product_id)`` must stay unique. Returns each group
    member's ``product_id``, ``survivor_id`` and ``outcome``: kept, merged or conflict.
    """
    products = store.read(PRODUCTS)
    lines = store.read(ORDER_ITEMS)
    titles = products.select(
        F.col("id").alias("product_id"), stripped("title").alias("title")
    )
    groups = titles.groupBy("title").agg(
        F.max("product_id").alias("survivor_id"), F.count("*").alias("size")
    )
    duplicates = lookup(titles, groups.filter(F.col("size") > 1), ["title"], "inner")
    conflicts = (
        lookup(lines, duplicates, ["product_id"], "inner")
        .groupBy("survivor_id", "order_id")
        .agg((F.min("product_id") < F.max("product_id")).alias("conflict"))
        .filter("conflict")
        .select("survivor_id", "conflict")
        .distinct()
    )
    outcome = (
        F.when(F.col("conflict"), "conflict")
        .when(F.col("product_id") == F.col("survivor_id"), "kept")
        .otherwise("merged")
    )
    flagged = lookup(duplicates, conflicts, ["survivor_id"])
    outcomes = materialize(
        flagged.select("product_id", "survivor_id", outcome.alias("outcome"))
    )
    merged = outcomes.filter(F.col("outcome") == "merged")
    merged_ids = merged.select("product_id")

    def remap_product_ids(df: DataFrame) -> DataFrame:
        joined = df.join(merged, "product_id", "left")
        return joined.withColumn("product_id", F.coalesce("survivor_id", "product_id"))

    store.commit(
        replace={
            PRODUCTS: rewrite_without_keys(store, PRODUCTS, merged_ids.toDF("id")),
            ORDER_ITEMS: rewrite_affected_folders(
                store, ORDER_ITEMS, merged_ids, remap_product_ids
            ),
        }
    )
    return outcomes


def merge_duplicate_products(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Merge products that share a title and return their order line counts before and after."""
    store = Store(spark, shop_dir).fork(PRODUCTS, ORDER_ITEMS)
    lines_before = store.read(ORDER_ITEMS)
    outcomes = merge_products_by_title(store)
    for name, lines in (
        ("lines_before", lines_before),
        ("lines_after", store.read(ORDER_ITEMS)),
    ):
        outcomes = with_child_count(
            outcomes, lines, "product_id", name, key="product_id"
        )
    return outcomes
