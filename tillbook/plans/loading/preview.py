"""Dry-run a load to preview row outcomes without modifying the store."""

from concurrent.futures import Future
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.keys import assign_ids, id_map
from tillbook.plans.loading.run import TRIAL_LOAD_TIME, Feeds, check_feed, decide_feed
from tillbook.schema import PRODUCTS, TABLES, Table
from tillbook.session import background
from tillbook.sources.feeds import FeedFolder
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Store


def with_ancestors(*tables: Table) -> list[Table]:
    """Return the tables and their transitive foreign key dependencies, parents first."""
    parents = [key.parent for table in tables for key in table.foreign_keys]
    required_tables = {*tables, *(with_ancestors(*parents) if parents else ())}
    return [table for table in TABLES if table in required_tables]


def make_checked_feed_reader(spark: SparkSession, shop_dir: str) -> Feeds:
    """Return a cached reader that parses and validates each feed in ``shop_dir`` on first use."""
    feeds = FeedFolder(spark, shop_dir)
    return cache(lambda table: check_feed(table, feeds.read(table), TRIAL_LOAD_TIME))


def preview_load(
    spark: SparkSession, shop_dir: str, *tables: Table, checked: Feeds | None = None
) -> dict[Table, DataFrame]:
    """Return the feed rows and their outcomes for the given tables and their ancestors.

    Customers and products are the only stored tables that affect an outcome. Product ids are the
    only assigned ids that do, since two feed products may match the same stored product. No other
    stored tables are read or ids assigned, and other rows use ``line_no`` as a placeholder ``id``.
    """
    store, checked = Store(spark, shop_dir), checked or make_checked_feed_reader(
        spark, shop_dir
    )
    required_tables = with_ancestors(*tables)
    parents = {key.parent for table in required_tables for key in table.foreign_keys}
    outcome_futures: dict[Table, Future[DataFrame]] = {}
    id_map_futures: dict[Table, Future[DataFrame]] = {}

    def preview_table(table: Table) -> DataFrame:
        outcomes_df = decide_feed(
            table, checked(table), store, lambda parent: id_map_futures[parent].result()
        )
        if table is PRODUCTS:
            return assign_ids(outcomes_df, store.highest_id(table))
        return outcomes_df.withColumn("id", F.col("line_no"))

    def build_id_map(table: Table) -> DataFrame:
        return materialize(
            id_map(outcome_futures[table].result()).select("raw_id", "stored_id")
        )

    with background(spark) as submit:
        for table in required_tables:
            outcome_futures[table] = submit(preview_table, table)
            if table in parents:
                id_map_futures[table] = submit(build_id_map, table)
    return {table: future.result() for table, future in outcome_futures.items()}
