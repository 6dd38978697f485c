"""Initialise a new store with seed data."""

from collections.abc import Mapping
from concurrent.futures import Future
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.constraints import (
    check_tables,
    enforce_constraints,
    with_defaults,
)
from tillbook.operators.joins import union_all
from tillbook.operators.keys import resolve_references
from tillbook.operators.ordered import running_count
from tillbook.schema import TABLES, Table
from tillbook.session import background
from tillbook.sources import files
from tillbook.sources.csv_files import HAS_EXTRA_FIELDS, read_raw_csv
from tillbook.sources.feeds import parse_feed_records
from tillbook.sources.store import Store, Written


def _seed_table_name(table: Table) -> str:
    """Return the name of the side table holding the seed rows and their source ids (``raw_id``)."""
    return f"opening/{table.name}"


def read_seed_data(spark: SparkSession, folder: str) -> dict[Table, DataFrame]:
    """Parse each ``<table>.csv`` in the folder, numbering rows from 1 if it has no ``id`` column."""

    def read_table(table: Table, path: str) -> DataFrame:
        raw_df = read_raw_csv(spark, path, table.columns)
        extra_fields_error = F.raise_error(
            f"A record of {path} has more fields than the header."
        )
        source_id = F.col("id" if "id" in raw_df.columns else "line_no")
        raw_df = raw_df.withColumn(
            "id",
            F.when(F.col(HAS_EXTRA_FIELDS), extra_fields_error).otherwise(source_id),
        )
        return parse_feed_records(raw_df.drop("line_no", HAS_EXTRA_FIELDS), table)

    paths = {table: f"{folder}/{table.name}.csv" for table in TABLES}
    return {
        table: read_table(table, path)
        for table, path in paths.items()
        if files.exists(spark, path)
    }


def initialise_store(
    spark: SparkSession,
    seed_dfs: Mapping[Table, DataFrame],
    load_time: datetime,
    store_dir: str | None = None,
) -> Store:
    """Create the five tables and insert the typed rows of ``seed_dfs``, parent tables first.

    A source ``id`` is only used for ordering and foreign key resolution: the store assigns
    consecutive ids and remaps the foreign keys. Omitted columns take their defaults. All tables
    are written in a single commit, and :func:`build_seed_report` lists the new ids.

    Raises:
        ConstraintError: If any row violates a table constraint, in which case nothing is written.
    """
    defaulted_dfs = {
        table: with_defaults(seed_df, table, load_time)
        for table, seed_df in seed_dfs.items()
    }
    if defaulted_dfs:
        enforce_constraints(check_tables(defaulted_dfs))
    store = Store.create(spark, store_dir)
    write_futures: dict[Table, Future[Written]] = {}

    def get_id_map(parent: Table) -> DataFrame:
        return store.read(write_futures[parent].result()).withColumnRenamed(
            "id", "stored_id"
        )

    def write_table(table: Table) -> Written:
        seed_df = defaulted_dfs[table] if table in defaulted_dfs else store.read(table)
        fk_renames = {key.column: f"sent_{key.column}" for key in table.foreign_keys}
        numbered_df = running_count(
            seed_df.withColumnsRenamed({"id": "raw_id", **fk_renames}), "raw_id", "id"
        )
        resolved_df = resolve_references(numbered_df, table, get_id_map)
        return store.write(table, resolved_df.select(*table.columns, "raw_id"))

    with background(spark) as submit:
        for table in TABLES:
            write_futures[table] = submit(write_table, table)
    written = {table: future.result() for table, future in write_futures.items()}
    store.commit(
        append=written | {_seed_table_name(table): written[table] for table in TABLES}
    )
    return store


def build_seed_report(store: Store) -> DataFrame:
    """Return each seed row's old and new id, remapped foreign keys, timestamp and availability."""
    seed_df = union_all(
        store.read(_seed_table_name(t)).withColumn("table_name", F.lit(t.name))
        for t in TABLES
    )
    return seed_df.select(
        "table_name",
        F.col("raw_id").alias("old_id"),
        F.col("id").alias("new_id"),
        F.coalesce("customer_id", "order_id").alias("parent_id"),
        "product_id",
        F.coalesce("created_at", "order_date", "payment_date").alias("stamped_at"),
        "availability_status",
    )
