"""Data quality checks on stored tables. Parquet enforces no constraints, so run after an import."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.constraints import broken_rows, check_tables
from tillbook.operators.joins import lookup, union_all, with_child_count
from tillbook.plans.sales import ORDER_NATURAL_KEY
from tillbook.schema import ORDER_ITEMS, ORDERS, TABLES
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Store


def audit_store(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Count the rows that violate each constraint on the five stored tables."""
    store = Store(spark, shop_dir)
    return check_tables({table: store.read(table) for table in TABLES})


def audit_store_rows(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Return the row id, constraint and value of each violation counted by :func:`audit_store`."""
    store = Store(spark, shop_dir)
    row_no = F.monotonically_increasing_id()
    tables = {table: store.read(table).withColumn("row_no", row_no) for table in TABLES}
    return union_all(
        broken_rows(tables, table)
        .select(F.lit(table.name).alias("table_name"), "*")
        .drop("row_no")
        for table in TABLES
    )


def repeated_orders(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Find duplicate orders by customer and timestamp, such as those from a batch loaded twice.

    ``original_id`` is the lowest order id with that key. ``repeated_lines`` counts the lines that
    match the original's on product, quantity, price and discount, to identify true duplicates.
    """
    store = Store(spark, shop_dir)
    orders = store.read(ORDERS)
    lines = store.read(ORDER_ITEMS).drop("id")
    key_counts = orders.groupBy(*ORDER_NATURAL_KEY).agg(
        F.min("id").alias("original_id"), F.count("*").alias("size")
    )
    duplicates = materialize(
        lookup(orders, key_counts.filter(F.col("size") > 1), ORDER_NATURAL_KEY, "inner")
        .filter(F.col("id") > F.col("original_id"))
        .select(F.col("id").alias("order_id"), "original_id", *ORDER_NATURAL_KEY)
    )
    candidate_lines = lookup(lines, duplicates, ["order_id"], "inner")
    original_lines = lines.withColumnRenamed("order_id", "original_id")
    child_dfs = {
        "line_count": candidate_lines,
        "repeated_lines": candidate_lines.join(
            original_lines, original_lines.columns, "semi"
        ),
    }
    for count_col, df in child_dfs.items():
        duplicates = with_child_count(
            duplicates, df, "order_id", count_col, key="order_id"
        )
    return duplicates
