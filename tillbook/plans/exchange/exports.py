"""Export stored data as feeds that another store can load, or sample it into a smaller store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.address import address_json, address_parts
from tillbook.functions.draws import RowRandom
from tillbook.functions.money import (
    MONEY,
    round_to_cents,
    round_to_cents_or_zero,
    line_net,
)
from tillbook.operators.constraints import check_references, enforce_constraints
from tillbook.operators.joins import with_child_count
from tillbook.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TABLES,
    Table,
)
from tillbook.sources.feeds import FeedFolder, format_feed_records
from tillbook.sources.scratch import new_output_path
from tillbook.sources.store import Store

# Semi-joins that extend a customer sample to related tables, in dependency order. Each entry is
# (table, join key, already sampled table, join key in that table).
_SAMPLE_RELATIONSHIPS = (
    (ORDERS, "customer_id", CUSTOMERS, "id"),
    (ORDER_ITEMS, "order_id", ORDERS, "id"),
    (PAYMENTS, "order_id", ORDERS, "id"),
    (PRODUCTS, "id", ORDER_ITEMS, "product_id"),
)


def _prepare_for_export(store: Store, table: Table) -> DataFrame:
    df = store.read(table)
    if table is CUSTOMERS:
        parsed = df.withColumn("parts", address_parts(F.col("address")))
        return parsed.withColumn("address", address_json(F.col("parts")))
    if table is ORDERS:
        lines_by_order = store.read(ORDER_ITEMS).groupBy(F.col("order_id").alias("id"))
        totals = lines_by_order.agg(F.sum(round_to_cents(line_net())).alias("total"))
        return df.join(totals, "id", "left").withColumn(
            "total_amount", round_to_cents_or_zero("total")
        )
    return df


def export_feeds(store: Store, feed_dir: str, *tables: Table) -> FeedFolder:
    """Write tables (all five by default) as CSV feeds, preserving their stored ids.

    Feeds follow source system conventions: addresses contain only the five known fields, and
    order totals are the sum of individually rounded line amounts.
    """
    feeds = FeedFolder(store.spark, feed_dir)
    feeds.write(
        {
            t: format_feed_records(_prepare_for_export(store, t), t)
            for t in tables or TABLES
        }
    )
    return feeds


def export_customer_feed(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Export the stored customers as a CSV feed and read it back."""
    feeds = export_feeds(
        Store(spark, shop_dir), new_output_path(spark, "feeds"), CUSTOMERS
    )
    return feeds.read_fields(CUSTOMERS)


def export_sales_feeds(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Export orders, lines and payments as CSV; read back orders with line and payment counts."""
    store = Store(spark, shop_dir)
    feeds = export_feeds(
        store, new_output_path(spark, "feeds"), ORDERS, ORDER_ITEMS, PAYMENTS
    )
    orders = feeds.read_fields(ORDERS)
    for table, count_col in ((ORDER_ITEMS, "line_count"), (PAYMENTS, "payment_count")):
        orders = with_child_count(
            orders, feeds.read_fields(table), "order_id", count_col
        )
    dtypes = {"id": "bigint", "customer_id": "bigint", "total_amount": MONEY}
    typed = orders.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in dtypes.items()}
    )
    return typed.withColumnRenamed("id", "order_id")


def write_sample(
    store: Store, fraction: float, seed: int = 0, sample_dir: str | None = None
) -> Store:
    """Write a new store with about ``fraction`` of the customers and all their related rows.

    Sampling depends only on the seed and customer id, so it is deterministic and sampled
    customers stay in the sample as the store grows.
    """
    sample = Store.create(store.spark, sample_dir)
    sampled_customers = store.read(CUSTOMERS).filter(
        RowRandom(seed, F.col("id")).fraction("sample") < fraction
    )
    staged = {CUSTOMERS: sample.write(CUSTOMERS, sampled_customers)}
    for table, join_key, sampled_table, sampled_key in _SAMPLE_RELATIONSHIPS:
        ids = sample.read(staged[sampled_table]).select(
            F.col(sampled_key).alias(join_key)
        )
        unique_ids = ids if sampled_key == "id" else ids.distinct()
        related_rows = store.read(table).join(unique_ids, join_key, "left_semi")
        staged[table] = sample.write(table, related_rows)
    enforce_constraints(
        check_references(
            {table: sample.read(output) for table, output in staged.items()}
        )
    )
    sample.commit(append=staged)
    return sample


def sample_store(
    spark: SparkSession, shop_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Write a deterministic customer sample to a new store and count related rows per customer."""
    sample = write_sample(Store(spark, shop_dir), fraction)
    orders = sample.read(ORDERS).select(F.col("id").alias("order_id"), "customer_id")
    lines = sample.read(ORDER_ITEMS).join(orders, "order_id")
    child_dfs = {
        "order_count": orders,
        "line_count": lines,
        "payment_count": sample.read(PAYMENTS).join(orders, "order_id"),
        "product_count": lines.select("customer_id", "product_id").distinct(),
    }
    customers = sample.read(CUSTOMERS).select("id")
    for count_col, df in child_dfs.items():
        customers = with_child_count(customers, df, "customer_id", count_col)
    return customers.withColumnRenamed("id", "customer_id")
