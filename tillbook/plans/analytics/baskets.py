"""Market basket analysis. A basket is the set of products in one non-cancelled order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.baskets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    count_neighbours,
    page_rank,
    filter_multi_item_baskets,
    with_item_counts,
)
from tillbook.plans.sales import read_active_orders
from tillbook.schema import ORDER_ITEMS
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Store


def _baskets(spark: SparkSession, shop_dir: str) -> DataFrame:
    store = Store(spark, shop_dir)
    order_products = store.read(ORDER_ITEMS).select("order_id", "product_id").distinct()
    active_order_products = order_products.join(
        read_active_orders(store), "order_id", "left_semi"
    )
    return materialize(active_order_products.toDF("basket", "item"))


def product_pairs(spark: SparkSession, shop_dir: str, min_orders: int = 5) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` baskets, with confidence and lift."""
    baskets = _baskets(spark, shop_dir)
    basket_count = baskets.agg(F.count_distinct("basket")).scalar()
    confidence = F.col("together") / F.col("count_a")
    return with_item_counts(find_frequent_pairs(baskets, min_orders), baskets).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("together").alias("pair_orders"),
        F.col("count_a").alias("orders_a"),
        F.col("count_b").alias("orders_b"),
        confidence.alias("confidence"),
        (confidence * basket_count / F.col("count_b")).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession, shop_dir: str, min_orders: int = 20
) -> DataFrame:
    """Return bundle candidates: all itemsets that appear in at least ``min_orders`` baskets."""
    return find_frequent_itemsets(_baskets(spark, shop_dir), min_orders).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("together").alias("order_count"),
    )


def product_copurchase_rank(
    spark: SparkSession, shop_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph using weighted PageRank."""
    baskets = filter_multi_item_baskets(_baskets(spark, shop_dir))
    ranked = count_neighbours(baskets).join(page_rank(baskets, iterations), "item")
    return ranked.withColumnRenamed("item", "product_id")
