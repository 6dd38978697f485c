"""Rerun and resume loads, replay rejected rows, and report the state of failed loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import round_to_cents_or_zero
from tillbook.operators.joins import union_all, with_child_count
from tillbook.plans.loading.run import (
    TRIAL_LOAD_TIME,
    Load,
    Stage,
    compute_control_totals,
    load_feeds,
)
from tillbook.plans.loading.trials import land_feeds, load_from_csv
from tillbook.plans.sales import sum_payments_by_order
from tillbook.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TABLES,
    Table,
)
from tillbook.sources.feeds import clean_feed
from tillbook.sources.store import Store

# Rejects recoverable by nulling an overlong phone number: the customers and their orphaned rows.
_RECOVERABLE_REASONS = {
    CUSTOMERS: "phone_too_long",
    ORDERS: "orphan_customer",
    ORDER_ITEMS: "orphan_order",
    PAYMENTS: "orphan_order",
}


def load_rerun(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Load the same feeds twice. The rerun matches customers and products and reinserts the rest."""
    feed_dir = land_feeds(spark, shop_dir)
    store_dir = Store(spark, shop_dir).fork().root
    summaries = (
        load_feeds(spark, feed_dir, store_dir, TRIAL_LOAD_TIME, run_id=f"run-{run_no}")
        .summary()
        .select(F.lit(run_no).alias("run_no"), "*")
        for run_no in (1, 2)
    )
    return union_all(summaries).drop("feed_rows", "money_sum")


def build_failure_report(load: Load) -> DataFrame:
    """Return each table's ``state``, row count, written reject count and money sum after a failure."""
    loaded = [table.name for table in load.loaded_tables()]
    pending = [table.name for table in TABLES if table.name not in loaded]
    table_name = F.col("source_table")
    state = F.when(table_name.isin(loaded), "loaded").when(
        table_name.isin(pending[:1]), "failed"
    )
    totals_df = with_child_count(
        compute_control_totals(load.store),
        load.rejects(),
        "source_table",
        "rejects_written",
        key="source_table",
    )
    return totals_df.withColumn("state", state.otherwise("not_run")).select(
        table_name, "state", "stored_rows", "rejects_written", "money_sum"
    )


def load_resume(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Stop and resume a load twice, then return each order's line count and payment totals."""
    feed_dir = land_feeds(spark, shop_dir)
    store_dir = Store(spark, shop_dir).fork().root
    for last_stage in (Stage.ORDERS, Stage.ORDER_ITEMS, Stage.PAYMENTS):
        load_feeds(
            spark,
            feed_dir,
            store_dir,
            TRIAL_LOAD_TIME,
            run_id="resumed",
            stop_after=last_stage,
        )
    store = Store(spark, store_dir)
    orders_df = with_child_count(
        store.read(ORDERS), store.read(ORDER_ITEMS), "order_id", "line_count"
    )
    return (
        orders_df.withColumnRenamed("id", "order_id")
        .join(sum_payments_by_order(store.read(PAYMENTS)), "order_id", "left")
        .fillna(0, ["payment_count"])
        .withColumn("paid", round_to_cents_or_zero("paid"))
        .drop("order_date")
    )


def replay_without_phones(original_load: Load) -> Load:
    """Reload the customers rejected for an overlong phone number, with ``phone`` set to null.

    Orphaned orders, order items and payments in the reject output are retried with them. Product
    keys resolve through the id map of ``original_load``. Repeated calls replay only once.
    """

    def read_repaired_feed(table: Table) -> DataFrame:
        rejects_df = original_load.rejects(table).filter(
            F.col("reason") == _RECOVERABLE_REASONS[table]
        )
        return clean_feed(
            rejects_df.withColumn("phone", F.lit(None).cast("string")), table
        )

    product_ids = {PRODUCTS: original_load.id_map(PRODUCTS)}
    run_id = f"{original_load.run_id}-replay"
    replay_load = Load(
        original_load.store,
        original_load.load_time,
        run_id,
        original_load.time_zone,
        product_ids,
    )
    replay_load.run(
        read_repaired_feed, [stage for stage in Stage if stage is not Stage.PRODUCTS]
    )
    return replay_load


def replay_repaired_rejects(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Replay ``phone_too_long`` customers and their orphaned rows, and return each row's outcome."""
    return replay_without_phones(load_from_csv(spark, shop_dir)).fates()
