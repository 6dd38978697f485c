"""Sales trends over time and breakdowns by brand, region and product."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.address import address_parts
from tillbook.functions.dates import utc_month, utc_week
from tillbook.functions.labels import is_not_cancelled
from tillbook.functions.money import MONEY, round_to_cents, line_gross, line_net
from tillbook.functions.text import normalised, null_if_empty
from tillbook.operators.calendar import fill_calendar
from tillbook.operators.ordered import top_n_per_group
from tillbook.plans.sales import (
    sum_daily_net_by_category,
    read_active_order_lines,
    read_active_orders,
    sum_net_by_order,
    read_orders_with_value,
    with_product_columns,
)
from tillbook.schema import CUSTOMERS, ORDER_ITEMS
from tillbook.session import shuffle_partitions
from tillbook.sources.store import Store

_LINES_PER_TASK = 500_000


def weekly_sales(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Return weekly order counts, buyer counts, revenue and week-over-week revenue change.

    Covers every week from the first order to the last, including weeks with no orders.
    """
    customer_weekly_df = (
        read_orders_with_value(Store(spark, shop_dir))
        .groupBy(utc_week("order_date").alias("week_start"), "customer_id")
        .agg(
            F.count_if(is_not_cancelled()).alias("live"),
            F.count_if(~is_not_cancelled()).alias("cancelled"),
            F.sum(F.when(is_not_cancelled(), F.col("net"))).alias("net"),
        )
    )
    weekly_df = customer_weekly_df.groupBy("week_start").agg(
        F.sum("live").alias("order_count"),
        F.sum("cancelled").alias("cancelled_count"),
        F.count_if(F.col("live") > 0).alias("buyer_count"),
        F.zeroifnull(F.sum("net")).alias("net"),
    )
    net_change = F.col("net") - F.lag("net").over(Window.orderBy("week_start"))
    return (
        fill_calendar(weekly_df, [], "week_start", step_days=7)
        .withColumns(
            {
                "revenue": round_to_cents("net"),
                "revenue_change": round_to_cents(net_change),
            }
        )
        .drop("net")
    )


def daily_category_trend(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Return daily revenue per category with rolling seven-day and month-to-date totals."""
    daily_df = fill_calendar(
        sum_daily_net_by_category(Store(spark, shop_dir)), ["category"], "sales_day"
    )
    rolling_7d_window = (
        Window.partitionBy("category").orderBy("sales_day").rowsBetween(-6, 0)
    )
    month = F.trunc("sales_day", "month")
    mtd_window = Window.partitionBy("category", month).orderBy("sales_day")
    return daily_df.select(
        "category",
        "sales_day",
        round_to_cents("net").alias("revenue"),
        round_to_cents(F.sum("net").over(rolling_7d_window)).alias("revenue_7d"),
        round_to_cents(F.sum("net").over(mtd_window)).alias("revenue_mtd"),
    )


def discount_rollup(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Roll up gross sales, discounts and revenue to brand, category and grand total levels."""
    store = Store(spark, shop_dir)
    grain = (
        F.when(F.grouping("category") == 1, "total")
        .when(F.grouping("brand") == 1, "category")
        .otherwise("brand")
    )
    lines_df = store.read(ORDER_ITEMS)
    num_partitions = max(shuffle_partitions(spark), lines_df.count() // _LINES_PER_TASK)
    # Count distinct orders by flagging each order's first line per group at each grain,
    # so no task has to hold a hash table of order ids.
    window = Window.partitionBy("order_id").orderBy("category", "brand")
    grain_keys = {
        "total": ["order_id"],
        "category": ["category"],
        "brand": ["category", "brand"],
    }
    first_line_flags = {
        f"{name}_orders": (
            ~F.struct(*key).eqNullSafe(F.lag(F.struct(*key)).over(window))
        ).cast("int")
        for name, key in grain_keys.items()
    }
    brand_totals_df = (
        with_product_columns(lines_df, store, "category", "brand")
        .repartition(num_partitions, "order_id")
        .join(read_active_orders(store).select("order_id"), "order_id")
        .withColumns(first_line_flags)
        .withColumns({"gross": line_gross(), "net": line_net()})
        .groupBy("category", "brand")
        .agg(
            *(
                F.sum(c).alias(c)
                for c in ("quantity", "gross", "net", *first_line_flags)
            )
        )
    )
    order_count = F.coalesce(
        *(F.when(grain == name, F.sum(f"{name}_orders")) for name in grain_keys)
    )
    return (
        brand_totals_df.rollup("category", "brand")
        .agg(
            grain.alias("grain"),
            order_count.alias("order_count"),
            F.sum("quantity").alias("units"),
            round_to_cents(F.sum("gross")).alias("gross"),
            round_to_cents(F.sum("net")).alias("revenue"),
        )
        .select(
            "grain", "category", "brand", "order_count", "units", "gross", "revenue"
        )
        .withColumn("discount_amount", (F.col("gross") - F.col("revenue")).cast(MONEY))
    )


def revenue_by_region(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Aggregate buyers, orders and revenue by the customer's lowercased country and state."""
    store = Store(spark, shop_dir)
    customer_totals_df = (
        read_active_orders(store)
        .join(sum_net_by_order(store.read(ORDER_ITEMS)), "order_id")
        .groupBy("customer_id")
        .agg(F.count("*").alias("orders"), F.sum("net").alias("net"))
    )
    region_columns = ["country", "state"]
    customers_df = (
        store.read(CUSTOMERS)
        .withColumn("parts", address_parts(F.col("address"), digits=False))
        .select(
            F.col("id").alias("customer_id"),
            *(
                null_if_empty(normalised(f"parts.{name}")).alias(name)
                for name in region_columns
            ),
        )
    )
    return (
        customer_totals_df.join(customers_df, "customer_id")
        .groupBy(*region_columns)
        .agg(
            F.count("*").alias("buyer_count"),
            F.sum("orders").alias("order_count"),
            round_to_cents(F.sum("net")).alias("revenue"),
        )
    )


def top_products_by_category_month(
    spark: SparkSession, shop_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the top products by revenue per category and month, breaking ties by lowest id."""
    store = Store(spark, shop_dir)
    product_sales_df = (
        read_active_order_lines(store, utc_month("order_date").alias("month"))
        .groupBy("month", "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            round_to_cents(F.sum("net")).alias("revenue"),
        )
    )
    ranked_df = top_n_per_group(
        with_product_columns(product_sales_df, store, "category", "title"),
        ["month", "category"],
        [F.desc("revenue"), "product_id"],
        top_n,
    )
    return ranked_df.select(
        "month", "category", "place", "product_id", "title", "units", "revenue"
    )
