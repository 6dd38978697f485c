"""Trial loads: load a shop folder's feeds into a fork of its store and report the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.changes import diff_rows
from tillbook.operators.joins import lookup, union_all
from tillbook.operators.verdicts import INSERTED, REJECTED, has_outcome
from tillbook.plans.loading.preview import (
    make_checked_feed_reader,
    preview_load,
    with_ancestors,
)
from tillbook.plans.loading.rejects import (
    read_rejects,
    build_reject_rows,
    write_rejects,
)
from tillbook.plans.loading.run import TRIAL_LOAD_TIME, Load, Stage, load_feeds
from tillbook.plans.reports.export import combine_report_sections, sales_report
from tillbook.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PARENT_TABLES,
    PAYMENTS,
    PRODUCTS,
    TABLES,
    Table,
)
from tillbook.session import run_concurrently
from tillbook.sources.feeds import FeedFolder
from tillbook.sources.scratch import new_scratch_path, materialize, new_output_path
from tillbook.sources.sectioned_csv import write_sections
from tillbook.sources.store import Store, Written


def land_feeds(spark: SparkSession, shop_dir: str, *tables: Table) -> str:
    """Write the given feeds (default: all five) as gzipped CSV and return the landing folder.

    If no tables are given and every feed is already CSV, return ``shop_dir`` without copying.
    """
    source = FeedFolder(spark, shop_dir)
    if not tables and all(map(source.is_csv, TABLES)):
        return shop_dir
    landing = FeedFolder(spark, new_scratch_path(spark, "feeds"))
    landing.write(
        {table: source.read_verbatim(table) for table in tables or TABLES},
        compression="gzip",
    )
    return landing.folder


def run_trial_load(spark: SparkSession, shop_dir: str, *tables: Table) -> Load:
    """Load the tables and their ancestors, parents first, into a fork of only those tables."""
    required_tables = with_ancestors(*tables)
    stages = [Stage.of(table) for table in required_tables]
    if ORDER_ITEMS in required_tables:
        stages.append(Stage.ORDER_TOTALS)
    load = Load(Store(spark, shop_dir).fork(*required_tables), TRIAL_LOAD_TIME)
    load.run(FeedFolder(spark, shop_dir).read, stages)
    return load


def _build_feed_report(
    load: Load, table: Table, id_alias: str, *columns: str
) -> DataFrame:
    """Return each feed row's outcome and id, plus ``columns`` (default: all) for inserted rows."""
    fields = [table.field(name) for name in columns] or table.values
    is_new = has_outcome(INSERTED)
    values = (F.when(is_new, F.col(f.name)).cast(f.dtype).alias(f.name) for f in fields)
    stored_id = F.col("id").alias(id_alias)
    return load.outcomes(table).select(
        "line_no", "outcome", "reason", stored_id, *values
    )


def load_customers(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Load the customer feed: deduplicate, match stored customers by email and insert new ones."""
    load = run_trial_load(spark, shop_dir, CUSTOMERS)
    return _build_feed_report(
        load, CUSTOMERS, "customer_id", "name", "email", "phone", "created_at"
    )


def load_products(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Load the product feed: match stored products by title and insert new ones."""
    load = run_trial_load(spark, shop_dir, PRODUCTS)
    columns = [
        "title",
        "category",
        "brand",
        "price",
        "stock_quantity",
        "availability_status",
    ]
    return _build_feed_report(load, PRODUCTS, "product_id", *columns, "updated_at")


def load_orders(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Load the order feed, resolving customer foreign keys and rejecting orphans."""
    return _build_feed_report(
        run_trial_load(spark, shop_dir, ORDERS), ORDERS, "order_id"
    )


def load_order_items(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Load the order item feed and report the recomputed order total for each inserted line."""
    load = run_trial_load(spark, shop_dir, ORDER_ITEMS)
    totals = (
        load.store.read(ORDERS)
        .select("id", "total_amount")
        .toDF("order_id", "order_total")
    )
    report = _build_feed_report(load, ORDER_ITEMS, "item_id")
    is_new = has_outcome(INSERTED)
    return union_all(
        [lookup(report.filter(is_new), totals, ["order_id"]), report.filter(~is_new)]
    )


def load_payments(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Load the payment feed, keeping the first of any duplicates and rejecting orphans."""
    return _build_feed_report(
        run_trial_load(spark, shop_dir, PAYMENTS), PAYMENTS, "payment_id"
    )


def feed_id_maps(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Return the mappings from source ids to stored ids for customers, products and orders."""
    load = run_trial_load(spark, shop_dir, *PARENT_TABLES)
    return union_all(
        load.id_map(table).select(F.lit(table.name).alias("source_table"), "*")
        for table in PARENT_TABLES
    )


def rejected_records(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Write the rejected rows of all five feeds to the reject output and read them back."""
    read_checked_feed = make_checked_feed_reader(spark, shop_dir)
    folder = new_output_path(spark, "rejects")
    preview = preview_load(spark, shop_dir, *TABLES, checked=read_checked_feed)

    def write_table_rejects(table: Table) -> None:
        outcomes = preview[table].select("line_no", "outcome", "reason", "misfit")
        rejected = materialize(outcomes.filter(has_outcome(REJECTED)))
        if not rejected.isEmpty():
            write_rejects(
                build_reject_rows(read_checked_feed(table), rejected, table),
                f"{folder}/{table.name}",
            )

    run_concurrently(spark, TABLES, write_table_rejects)
    return read_rejects(spark, folder)


def load_changes(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Return a change feed of a load's inserts and updates, for downstream replicas."""
    before = Store(spark, shop_dir)
    after = run_trial_load(spark, shop_dir, *TABLES).store

    def diff_table(table: Table) -> DataFrame:
        # Folders are immutable, so those shared by both snapshots can be skipped.
        old = set(before.folders(table))
        new = set(after.folders(table))
        snapshots = (
            after.read(Written(table.schema, sorted(folders)))
            for folders in (old - new, new - old)
        )
        return diff_rows(*snapshots).select(F.lit(table.name).alias("table_name"), "*")

    return union_all(map(diff_table, TABLES))


def load_from_csv(spark: SparkSession, shop_dir: str) -> Load:
    """Land the five feeds as CSV files and load them into a fork of the store."""
    fork = Store(spark, shop_dir).fork()
    return load_feeds(spark, land_feeds(spark, shop_dir), fork.root, TRIAL_LOAD_TIME)


def load_all_feeds(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Load all feeds from CSV files and return row counts and control totals for each table."""
    return load_from_csv(spark, shop_dir).summary()


def load_then_report(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Load the raw feeds, write the sales report and return its rows by section and position."""
    store = load_from_csv(spark, shop_dir).store
    report = sales_report(store)
    write_sections(report, f"{store.root}/sales_report.csv")
    return combine_report_sections(report)
