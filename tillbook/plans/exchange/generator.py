"""Generate five related synthetic feeds of any size for testing loads.

Every value is a function of the seed and row id. Lines recompute their product's price, and each
order's lines are generated in one task, so the feeds are consistent without a join or shuffle.
"""

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.address import address_json
from tillbook.functions.dates import SECONDS_PER_DAY, instant
from tillbook.functions.draws import RowRandom
from tillbook.functions.labels import availability, is_not_cancelled
from tillbook.functions.money import round_to_cents, line_net
from tillbook.operators.joins import union_all
from tillbook.plans.loading.run import TRIAL_LOAD_TIME
from tillbook.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_STATUSES,
    ORDERS,
    PARENT_TABLES,
    PAYMENT_METHODS,
    PAYMENTS,
    PRODUCTS,
    TABLES,
    Table,
)
from tillbook.session import run_concurrently
from tillbook.sources.feeds import FeedFolder, format_feed_records, parse_feed_records
from tillbook.sources.scratch import new_output_path
from tillbook.sources.store import Store

MAX_LINES = 4
UNPAID_SHARE_OF_CANCELLED = 0.7

_IDS_PER_TASK = 1_000_000

# Fictional brands by product category. An empty string means the product is unbranded.
_BRANDS = {
    "beauty": ["Dewlark", "Mirelle", "Softmoor", "Velmora", ""],
    "fragrances": ["Ambrelle", "Cedrane", "Noctaire", "Orrisette", "Vetivane"],
    "furniture": ["Ashwright", "Joinery Lane", "Oakhollow", "Tenon & Peg"],
    "groceries": [""],
    "electronics": ["Amperix", "Lumetron", "Ohmfield", "Voltavia", ""],
}
_GIVEN_NAMES = (
    "Ada",
    "Bilal",
    "Chloé",
    "Dmitri",
    "Elif",
    "Femi",
    "Hana",
    "Iñigo",
    "Mei",
    "Noor",
)
_FAMILY_NAMES = (
    "Alder",
    "Brook",
    "Cairn",
    "Dale",
    "Fenn",
    "Heath",
    "Marsh",
    "Ridge",
    "Thorn",
)
_PLACES = (
    "Amber",
    "Birch",
    "Copper",
    "Elm",
    "Harbour",
    "Mill",
    "Orchard",
    "Quarry",
    "Willow",
)
_STATES = (
    "Colorado",
    "Georgia",
    "Maine",
    "Nevada",
    "Ohio",
    "Oregon",
    "Texas",
    "Vermont",
)
_PRODUCT_ADJECTIVES = (
    "Classic",
    "Compact",
    "Deluxe",
    "Everyday",
    "Handmade",
    "Light",
    "Sturdy",
    "Travel",
)
_PRODUCT_NOUNS = (
    "bundle",
    "collection",
    "edition",
    "kit",
    "pack",
    "selection",
    "series",
    "set",
)


@dataclass(frozen=True)
class FeedRecipe:
    """Configuration for synthetic data generation.

    Attributes:
        customers: Consecutive customer ids to generate; likewise ``products`` and ``orders``.
        end: Exclusive end timestamp. Orders span the preceding year, sign-ups the preceding two.
    """

    customers: range
    products: range
    orders: range
    end: datetime
    seed: int = 42

    def __post_init__(self) -> None:
        if self.orders and not (self.customers and self.products):
            raise ValueError("Orders need at least one customer and one product.")


def _random_decimal(rng: RowRandom, name: str, low: int, high: int) -> Column:
    return (rng.integer(name, 100 * low, 100 * high) * Decimal("0.01")).cast(
        "decimal(10,2)"
    )


def _random_past_timestamp(
    config: FeedRecipe, rng: RowRandom, name: str, min_days: int, max_days: int
) -> Column:
    offset_seconds = rng.integer(
        name, min_days * SECONDS_PER_DAY + 1, max_days * SECONDS_PER_DAY
    )
    return F.timestamp_seconds(F.unix_seconds(instant(config.end)) - offset_seconds)


def _generate_pricing(config: FeedRecipe, product_id: Column) -> tuple[Column, Column]:
    """Return deterministic price and discount columns for a product id."""
    rng = RowRandom(config.seed, product_id)
    return _random_decimal(rng, "price", 2, 500), _random_decimal(
        rng, "discount", 0, 20
    )


def _customers(ids: DataFrame, config: FeedRecipe) -> DataFrame:
    rng = RowRandom(config.seed, F.col("id"))
    given_name = rng.choice("given", _GIVEN_NAMES)
    family_name = rng.choice("family", _FAMILY_NAMES)
    house_number = rng.integer("house", 1, 999)
    street = rng.choice("street", _PLACES)
    address = F.struct(
        F.format_string("%d %s Street", house_number, street).alias("street"),
        F.format_string("%s Falls", rng.choice("city", _PLACES)).alias("city"),
        rng.choice("state", _STATES).alias("state"),
        F.format_string("%05d", rng.integer("postal code", 1, 99_999)).alias(
            "postal_code"
        ),
        F.lit("United States").alias("country"),
    )
    area_code = rng.integer("area", 201, 989)
    phone_suffix = rng.integer("number", 100, 199)
    return ids.withColumns(
        {
            "name": F.concat_ws(" ", given_name, family_name),
            "email": F.lower(F.format_string("%s.%d@example.com", family_name, "id")),
            "phone": F.format_string("(%d) 555-%04d", area_code, phone_suffix),
            "address": address_json(address),
            "created_at": _random_past_timestamp(config, rng, "signed up", 0, 730),
        }
    )


def _products(ids: DataFrame, config: FeedRecipe) -> DataFrame:
    rng = RowRandom(config.seed, F.col("id"))
    category = rng.choice("category", list(_BRANDS))
    brands = F.create_map(*(F.lit(part) for entry in _BRANDS.items() for part in entry))
    adjective = rng.choice("quality", _PRODUCT_ADJECTIVES)
    noun = rng.choice("article", _PRODUCT_NOUNS)
    price, discount = _generate_pricing(config, F.col("id"))
    stock = rng.integer("stock", 0, 100)
    return ids.withColumns(
        {
            "title": F.format_string(
                "%s %s %s no. %d", adjective, category, noun, "id"
            ),
            "description": F.format_string(
                "%s %s from our %s range.", adjective, noun, category
            ),
            "category": category,
            "brand": rng.choice("brand", brands[category]),
            "price": price,
            "discount_percentage": discount,
            "stock_quantity": stock,
            "rating": _random_decimal(rng, "rating", 2, 5),
            "availability_status": availability(stock),
            "minimum_order_quantity": rng.integer("minimum order", 1, 50),
            "created_at": _random_past_timestamp(config, rng, "listed", 30, 730),
            "updated_at": _random_past_timestamp(config, rng, "updated", 0, 30),
        }
    )


def _generate_order_lines(order_ids: DataFrame, config: FeedRecipe) -> DataFrame:
    order_id = F.col("order_id")
    index = F.col("index")
    num_products = max(len(config.products), 1)
    rng = RowRandom(config.seed, order_id)
    line_count = rng.integer("lines", 1, min(MAX_LINES, num_products))
    # Cap the stride so an order never completes a cycle of the product ids and repeats a product.
    offset = rng.integer("first product", 0, num_products - 1)
    stride = rng.integer("stride", 1, max((num_products - 1) // (MAX_LINES - 1), 1))
    price, discount = _generate_pricing(config, F.col("product_id"))
    return (
        order_ids.toDF("order_id")
        .withColumn("index", F.explode(F.lit(list(range(MAX_LINES)))))
        .filter(index < line_count)
        .withColumn(
            "product_id",
            F.pmod(offset + index * stride, num_products) + config.products.start,
        )
        .withColumns(
            {
                "id": (order_id - config.orders.start) * MAX_LINES + index + 1,
                "quantity": RowRandom(config.seed, order_id, index).integer(
                    "quantity", 1, 5
                ),
                "unit_price": price,
                "discount_percentage": discount,
            }
        )
    )


def _orders(lines: DataFrame, config: FeedRecipe) -> DataFrame:
    """Generate orders, rounding each line before summing the total, as a source system does."""
    rng = RowRandom(config.seed, F.col("id"))
    customer_offset = rng.integer("customer", 0, max(len(config.customers) - 1, 0))
    totals = (
        lines.groupBy("order_id")
        .agg(F.sum(round_to_cents(line_net())))
        .toDF("id", "total_amount")
    )
    return totals.withColumns(
        {
            "customer_id": customer_offset + config.customers.start,
            "order_date": _random_past_timestamp(config, rng, "ordered", 0, 365),
            "status": rng.choice("status", ORDER_STATUSES),
        }
    )


def _generate_payments(orders: DataFrame, config: FeedRecipe) -> DataFrame:
    rng = RowRandom(config.seed, F.col("id"))
    return orders.filter(
        is_not_cancelled() | (rng.fraction("unpaid") >= UNPAID_SHARE_OF_CANCELLED)
    ).select(
        (F.col("id") - config.orders.start + 1).alias("id"),
        F.col("id").alias("order_id"),
        F.col("total_amount").alias("amount"),
        F.col("order_date").alias("payment_date"),
        rng.choice("method", PAYMENT_METHODS).alias("method"),
    )


def generate_tables(spark: SparkSession, config: FeedRecipe) -> dict[Table, DataFrame]:
    """Generate the five typed tables. Line and payment ids are unique but not consecutive."""

    def create_id_df(id_range: range) -> DataFrame:
        num_partitions = max(
            spark.sparkContext.defaultParallelism, len(id_range) // _IDS_PER_TASK
        )
        return spark.range(id_range.start, id_range.stop, numPartitions=num_partitions)

    lines = _generate_order_lines(create_id_df(config.orders), config)
    orders = _orders(lines, config)
    tables = {
        CUSTOMERS: _customers(create_id_df(config.customers), config),
        PRODUCTS: _products(create_id_df(config.products), config),
        ORDERS: orders,
        ORDER_ITEMS: lines,
        PAYMENTS: _generate_payments(orders, config),
    }
    return {table: df.select(*table.columns) for table, df in tables.items()}


def write_generated_feeds(
    spark: SparkSession, config: FeedRecipe, feed_dir: str
) -> FeedFolder:
    """Write the five feeds as CSV. The same config always produces the same records."""
    feeds = FeedFolder(spark, feed_dir)
    feeds.write(
        {
            t: format_feed_records(df, t)
            for t, df in generate_tables(spark, config).items()
        }
    )
    return feeds


def count_feed_rows(feeds: FeedFolder) -> DataFrame:
    """Return the row count of each feed."""
    return union_all(
        feeds.read_fields(t).agg(
            F.lit(t.name).alias("feed"), F.count("*").alias("row_count")
        )
        for t in TABLES
    )


def generate_feeds(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Generate a batch the size of the store; return its lines joined to orders and payments."""
    store = Store(spark, shop_dir)

    def get_next_id_range(table: Table) -> range:
        start_id = store.highest_id(table) + 1
        return range(start_id, start_id + store.read(table).count())

    id_ranges = run_concurrently(spark, PARENT_TABLES, get_next_id_range)
    config = FeedRecipe(
        id_ranges[CUSTOMERS],
        id_ranges[PRODUCTS],
        id_ranges[ORDERS],
        end=TRIAL_LOAD_TIME,
    )
    feeds = write_generated_feeds(spark, config, new_output_path(spark, "feeds"))
    lines, orders, payments = (
        parse_feed_records(feeds.read_fields(table), table)
        for table in (ORDER_ITEMS, ORDERS, PAYMENTS)
    )
    paid_amounts = payments.select("order_id", F.col("amount").alias("paid"))
    orders = orders.withColumnsRenamed(
        {"id": "order_id", "total_amount": "order_total"}
    )
    return lines.join(orders.join(paid_amounts, "order_id", "left"), "order_id").select(
        "order_id",
        "product_id",
        "customer_id",
        "status",
        "order_date",
        "quantity",
        "unit_price",
        "discount_percentage",
        "order_total",
        "paid",
    )
