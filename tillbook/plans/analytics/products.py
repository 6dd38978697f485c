"""Product analytics: ABC classification, stock cover and price history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_day, utc_midnight
from tillbook.functions.labels import is_low_stock
from tillbook.functions.money import round_to_cents, round_to_cents_or_zero
from tillbook.operators.ordered import with_window_measures, sum_before
from tillbook.plans.sales import read_active_order_lines, read_active_orders
from tillbook.schema import ORDER_ITEMS, ORDERS, PRODUCTS
from tillbook.sources.store import Store


def _read_products(store: Store) -> DataFrame:
    return store.read(PRODUCTS).withColumnRenamed("id", "product_id")


def product_abc_classes(
    spark: SparkSession, shop_dir: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products as A, B or C by the cumulative revenue share of higher-ranked products."""
    store = Store(spark, shop_dir)
    sales = (
        read_active_order_lines(store)
        .groupBy("product_id")
        .agg(F.sum("net").alias("net"))
    )
    revenue = round_to_cents_or_zero("net")
    ranked = with_window_measures(
        _read_products(store)
        .join(sales, "product_id", "left")
        .select("product_id", revenue.alias("revenue"), (-revenue).alias("best_first")),
        [],
        ["best_first", "product_id"],
        products_ahead=sum_before(F.lit(1)),
        revenue_ahead=sum_before(F.col("revenue")),
    )
    preceding_revenue = F.col("revenue_ahead")
    total = ranked.agg(F.sum("revenue")).scalar()
    abc_class = (
        F.when(preceding_revenue * 100 < total * a_percent, "A")
        .when(preceding_revenue * 100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "revenue",
        (F.col("products_ahead") + 1).alias("place"),
        round_to_cents(preceding_revenue + F.col("revenue")).alias(
            "cumulative_revenue"
        ),
        abc_class.alias("abc_class"),
    )


def stock_cover(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Return products to restock: stock is low or below the units sold in the last 30 days."""
    store, window_days = Store(spark, shop_dir), 30
    orders = read_active_orders(store)
    first_day = F.date_sub(utc_day(F.max("order_date")), window_days - 1)
    recent = orders.filter(
        F.col("order_date") >= orders.agg(utc_midnight(first_day)).scalar()
    )
    sales = (
        store.read(ORDER_ITEMS)
        .join(recent, "order_id", "left_semi")
        .groupBy("product_id")
    )
    stock = F.col("stock_quantity")
    units = F.zeroifnull("units")
    return (
        _read_products(store)
        .join(sales.agg(F.sum("quantity").alias("units")), "product_id", "left")
        .filter(is_low_stock(stock) | (stock < units))
        .select(
            "product_id",
            stock,
            units.alias("units_30d"),
            is_low_stock(stock).alias("low_stock"),
            F.try_divide(stock.cast("bigint") * window_days, units).alias(
                "days_of_cover"
            ),
        )
    )


def product_price_history(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Return each product's price validity periods, using each day's most frequent line price."""
    store = Store(spark, shop_dir)
    day = utc_day("order_date").alias("day")
    orders = store.read(ORDERS).select(F.col("id").alias("order_id"), day)
    modal_price = F.min_by("unit_price", F.struct(-F.col("count"), "unit_price"))
    # One row per product and day, so the number of days bounds each window partition.
    daily_prices = (
        store.read(ORDER_ITEMS)
        .join(orders, "order_id")
        .groupBy("product_id", "day", "unit_price")
        .count()
        .groupBy("product_id", "day")
        .agg(modal_price.alias("unit_price"))
    )
    by_product = Window.partitionBy("product_id")
    by_day = by_product.orderBy("day")
    period_starts = daily_prices.withColumns(
        {
            "continues": F.lag("unit_price")
            .over(by_day)
            .eqNullSafe(F.col("unit_price")),
            "days_left": F.count("*").over(by_product)
            - F.row_number().over(by_day)
            + 1,
        }
    ).filter(~F.col("continues"))
    return period_starts.select(
        "product_id",
        F.col("day").alias("valid_from"),
        F.lead("day").over(by_day).alias("valid_to"),
        "unit_price",
        (F.col("days_left") - F.lead("days_left", default=0).over(by_day)).alias(
            "selling_days"
        ),
    )
