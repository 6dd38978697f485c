"""Idempotent loading for sources that may resend individual rows or entire deliveries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.constraints import (
    check_references,
    check_uniqueness,
    enforce_constraints,
)
from tillbook.operators.joins import lookup, union_all
from tillbook.operators.keys import IdMaps
from tillbook.operators.ordered import running_count
from tillbook.operators.verdicts import (
    REJECTED,
    decide,
    first_matching_case,
    has_outcome,
)
from tillbook.plans.loading import rules
from tillbook.plans.loading.run import TRIAL_LOAD_TIME, Load
from tillbook.schema import PRODUCTS, TABLES, Table
from tillbook.sources import files
from tillbook.sources.feeds import FeedFolder
from tillbook.sources.scratch import PARQUET_WRITE_OPTIONS, materialize
from tillbook.sources.store import Store


class IdempotentLoad(Load):
    """A load that deduplicates on :data:`~tillbook.plans.loading.rules.NATURAL_KEYS`.

    The first valid row for a new natural key is inserted. Other rows with a stored or newly
    inserted key are matched rather than rejected as duplicates. Each source id maps to the last
    accepted row with that id.
    """

    def number(
        self, table: Table, validated_df: DataFrame, id_maps: IdMaps
    ) -> DataFrame:
        """Assign an outcome and an id to each row of a validated feed."""
        df = (
            rules.resolve_and_validate(validated_df, table, id_maps)
            if table.foreign_keys
            else validated_df.drop("raw")
        )
        joined_df = lookup(df, self._identities(table, df), rules.NATURAL_KEYS[table])
        is_match = F.isnotnull("id") & ~F.col("line_no").eqNullSafe(F.col("original"))
        outcomes_df = decide(
            joined_df, "fault", first_matching_case(matched=is_match), "detail_fault"
        )
        return outcomes_df.withColumn("id", F.when(~has_outcome(REJECTED), F.col("id")))

    def map_ids(self, outcomes_df: DataFrame) -> DataFrame:
        """Map each ``raw_id`` to its ``stored_id``, treating inserted and matched rows alike."""
        accepted_df = outcomes_df.dropna(subset=["id", "raw_id"])
        return accepted_df.groupBy("raw_id").agg(
            F.max_by("id", "line_no").alias("stored_id")
        )

    def _identities(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the ``id`` of each natural key in the feed, plus the ``original`` line if new."""
        natural_key = rules.NATURAL_KEYS[table]
        eligible_df = df.filter(F.isnull("fault"))
        stored_df, id_agg = self.store.read(table), F.min
        if table is PRODUCTS:
            stored_df = rules.with_match_key(stored_df)
            id_agg = F.max
        valid_line_no = F.when(F.isnull("detail_fault"), F.col("line_no")).alias(
            "original"
        )
        incoming_df = eligible_df.select(
            *natural_key, valid_line_no, F.lit(True).alias("sent")
        )
        combined_df = union_all(
            [
                incoming_df,
                stored_df.select(*natural_key, "id").dropna(subset=natural_key),
            ]
        )
        agg_exprs = id_agg("id").alias("id"), *(
            F.min(name).alias(name) for name in ("original", "sent")
        )
        keys_df = materialize(
            combined_df.groupBy(*natural_key)
            .agg(*agg_exprs)
            .filter("sent")
            .drop("sent"),
            **PARQUET_WRITE_OPTIONS,
        )
        existing_df = keys_df.filter("id IS NOT NULL").drop("original")
        new_df = keys_df.filter("id IS NULL AND original IS NOT NULL").drop("id")
        next_id = F.col("id") + self.store.highest_id(table)
        return union_all(
            [
                existing_df,
                running_count(new_df, "original", "id").withColumn("id", next_id),
            ]
        )


def _find_key_violations(store: Store) -> DataFrame:
    tables = {table: store.read(table) for table in TABLES}
    return union_all([check_uniqueness(tables), check_references(tables)]).filter(
        "broken_rows > 0"
    )


def load_feeds_once(
    spark: SparkSession,
    feed_dir: str,
    store_dir: str,
    load_time: datetime,
    *,
    run_id: str | None = None,
    time_zone: str = "UTC",
    multiline: bool = True,
) -> Load:
    """Load feeds like :func:`~tillbook.plans.loading.run.load_feeds`, without reinserting stored rows.

    New items and payments for existing orders are still loaded, and order totals are updated.

    Raises:
        ConstraintError: If more rows violate a unique or foreign key constraint than before the load.
    """
    snapshot = Store(spark, store_dir)
    store = Store(spark, store_dir)
    load = IdempotentLoad(
        store, load_time, run_id or files.generate_unique_name("load"), time_zone
    )
    load.run(FeedFolder(spark, feed_dir, multiline).read)
    violations_df = materialize(_find_key_violations(store))
    if not violations_df.isEmpty():
        baseline_df = _find_key_violations(snapshot).withColumn(
            "broken_rows", -F.col("broken_rows")
        )
        by_rule = violations_df.union(baseline_df).groupBy(
            "table_name", "column_name", "rule"
        )
        enforce_constraints(by_rule.agg(F.sum("broken_rows").alias("broken_rows")))
    return load


def load_resent_delivery(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Load the same feeds twice idempotently and return each row's outcome per run."""
    store_dir = Store(spark, shop_dir).fork().root
    return union_all(
        load_feeds_once(
            spark, shop_dir, store_dir, TRIAL_LOAD_TIME, run_id=f"run-{run_no}"
        )
        .fates()
        .select(F.lit(run_no).alias("run_no"), "*")
        for run_no in (1, 2)
    )
