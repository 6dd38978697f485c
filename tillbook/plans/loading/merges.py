"""Merge loads: product upserts, deduplicated order inserts and incremental summary refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import round_to_cents, round_to_cents_or_zero
from tillbook.operators.dedup import (
    is_duplicate,
    find_first_occurrences,
    keep_last_per_key,
)
from tillbook.operators.joins import lookup, union_all
from tillbook.operators.keys import assign_ids, lookup_stored_ids
from tillbook.operators.verdicts import INSERTED, MATCHED, REJECTED, has_outcome
from tillbook.plans.loading.run import TRIAL_LOAD_TIME, Load, Stage
from tillbook.plans.loading.trials import run_trial_load
from tillbook.plans.reports.published import (
    SUMMARY_KEY,
    merge_into_summary,
    revenue_summary,
)
from tillbook.plans.sales import ORDER_NATURAL_KEY
from tillbook.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillbook.sources.feeds import FeedFolder
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Step, Store

REPEAT = "repeat"

_UPSERT_SOURCE_COLUMNS = [
    "price",
    "discount_percentage",
    "stock_quantity",
    "updated_at",
]
_UPDATED_COLUMNS = [*_UPSERT_SOURCE_COLUMNS, "availability_status"]


def _find_product_updates(classified: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each matched product's latest valid feed row as ``offer``, if newer than stored."""
    in_range = " AND ".join(
        filter(None, (PRODUCTS.field(name).check for name in _UPSERT_SOURCE_COLUMNS))
    )
    valid = (
        classified.filter(has_outcome(MATCHED))
        .withColumn("updated_at", F.col("sent_updated_at"))
        .dropna(subset=_UPSERT_SOURCE_COLUMNS)
        .filter(in_range)
        .select("id", "line_no", *_UPDATED_COLUMNS)
    )
    latest = keep_last_per_key(valid, ["id"], ["updated_at", "line_no"])
    return (
        latest.select("id", F.struct(*_UPDATED_COLUMNS).alias("offer"))
        .join(stored.select("id", "updated_at"), "id")
        .filter(F.col("offer.updated_at") > F.col("updated_at"))
        .select("id", "offer")
    )


def merge_product_feed(load: Load, feed: DataFrame) -> DataFrame:
    """Run the load's product stage as an upsert that updates price, discount and stock.

    Returns the ``id`` of each product that changed, with ``change``: inserted or updated.
    """
    validated = load.check(PRODUCTS, feed)
    stored = load.store.read(PRODUCTS)
    classified = load.decide(PRODUCTS, validated)
    side_tables = load.write(
        PRODUCTS, assign_ids(classified, load.store.highest_id(PRODUCTS))
    )
    inserts = load.store.read(side_tables.pop(PRODUCTS))
    updates = _find_product_updates(classified, stored)
    current = stored.join(updates, "id", "left").withColumns(
        {name: F.coalesce(f"offer.{name}", name) for name in _UPDATED_COLUMNS}
    )
    merged = union_all(df.select(*PRODUCTS.columns) for df in (current, inserts))
    load.finish(Stage.PRODUCTS, side_tables, replace={PRODUCTS: merged})
    load.write_rejects(PRODUCTS, lambda _: validated)
    return union_all(
        df.select("id", F.lit(change_type).alias("change"))
        for change_type, df in ((INSERTED, inserts), ("updated", updates))
    )


def upsert_products(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Upsert the product feed and return every product with its change type."""
    load = Load(Store(spark, shop_dir).fork(PRODUCTS), TRIAL_LOAD_TIME)
    changes = merge_product_feed(load, FeedFolder(spark, shop_dir).read(PRODUCTS))
    products = load.store.read(PRODUCTS).join(changes, "id", "left")
    return products.select(
        F.col("id").alias("product_id"),
        F.coalesce("change", F.lit("kept")).alias("change"),
        "title",
        "price",
        "discount_percentage",
        "stock_quantity",
        "availability_status",
        "updated_at",
    )


def insert_absent_orders(load: Load, feed: DataFrame) -> None:
    """Run the load's order stage, deduplicating on customer and order timestamp.

    Rows for existing orders are ``matched``. For a new order, the first row is ``inserted`` and
    its duplicates are marked ``repeat``. All are added to the id map, so lines and payments can
    reference the order by any of its source ids. Later stages reject as duplicates any lines and
    payments that already exist for a matched order.
    """
    validated = load.check(ORDERS, feed)
    classified = load.decide(ORDERS, validated)
    valid = classified.filter(has_outcome(INSERTED))
    stored_ids = lookup_stored_ids(
        load.store.read(ORDERS), valid, ORDER_NATURAL_KEY, pick=F.min
    )
    first_occurrences = find_first_occurrences(valid, ORDER_NATURAL_KEY, "original")
    dedup_lookup = materialize(
        stored_ids.join(first_occurrences, ORDER_NATURAL_KEY, "full")
    )
    outcome = (
        F.when(has_outcome(REJECTED), REJECTED)
        .when(F.col("id").isNotNull(), MATCHED)
        .when(is_duplicate("original"), REPEAT)
        .otherwise(INSERTED)
    )
    reclassified = lookup(classified, dedup_lookup, ORDER_NATURAL_KEY).withColumn(
        "outcome", outcome
    )
    with_ids = materialize(assign_ids(reclassified, load.store.highest_id(ORDERS)))
    originals = with_ids.filter(F.col("line_no") == F.col("original")).select(
        "original", "id"
    )
    duplicates = lookup(
        with_ids.filter(has_outcome(REPEAT)).drop("id"), originals, ["original"]
    )
    non_duplicates = with_ids.filter(~has_outcome(REPEAT))
    load.finish(
        Stage.ORDERS, load.write(ORDERS, non_duplicates.unionByName(duplicates))
    )
    load.write_rejects(ORDERS, lambda _: validated)


def load_orders_if_absent(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Load the order feed with deduplication and return each valid row's outcome and order id."""
    feeds = FeedFolder(spark, shop_dir)
    load = Load(Store(spark, shop_dir).fork(CUSTOMERS, ORDERS), TRIAL_LOAD_TIME)
    load.run(feeds.read, [Stage.CUSTOMERS])
    insert_absent_orders(load, feeds.read(ORDERS))
    return (
        load.outcomes(ORDERS)
        .filter(~has_outcome(REJECTED))
        .select("line_no", "outcome", F.col("id").alias("order_id"), *ORDER_NATURAL_KEY)
    )


def refresh_revenue_summary(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Merge a newly loaded batch into the revenue summary and return revenue before and after."""
    load = run_trial_load(spark, shop_dir, ORDER_ITEMS)
    summary = revenue_summary(load.store)
    batch_step = Step(f"summary/{load.run_id}")
    stored_lines = Store(spark, shop_dir).read(ORDER_ITEMS)
    merge_into_summary(load.store, stored_lines, Step("summary/opening"))
    baseline = summary.read().select(*SUMMARY_KEY, F.col("net").alias("before"))
    merge_into_summary(load.store, load.inserted(ORDER_ITEMS), batch_step)
    change_type = (
        F.when(F.col("before").isNull(), INSERTED)
        .when(F.col("last_writer") == batch_step.writer, "updated")
        .otherwise("kept")
    )
    comparison = summary.read().join(baseline, SUMMARY_KEY, "left")
    return comparison.select(
        *SUMMARY_KEY,
        round_to_cents_or_zero("before").alias("revenue_before"),
        round_to_cents(F.col("net") - F.zeroifnull("before")).alias("revenue_added"),
        round_to_cents("net").alias("revenue"),
        change_type.alias("change"),
    )
