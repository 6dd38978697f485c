"""Dry-run audits of the data that a load would reject, fail to match or silently drop."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.address import ADDRESS_KEYS, address_parts
from tillbook.functions.money import round_to_cents, round_to_cents_or_zero, line_net
from tillbook.functions.parsing import NUMBER
from tillbook.functions.text import is_blank, normalised, stripped
from tillbook.operators.dedup import keep_last_per_key
from tillbook.operators.joins import lookup, union_all
from tillbook.operators.similarity import edit_distance_join
from tillbook.operators.verdicts import INSERTED, MATCHED, REJECTED, has_outcome
from tillbook.plans.loading.preview import preview_load
from tillbook.plans.loading.rules import check_customers, decide_customers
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
from tillbook.sources.feeds import FeedFolder
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Store


def reject_reason_summary(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Summarise rejected row counts and stated amounts by feed and rejection reason."""

    def select_outcomes(table: Table, outcomes: DataFrame) -> DataFrame:
        has_amount = table in (ORDERS, PAYMENTS)
        feed_amount = (
            F.col(f"sent_{table.money}") if has_amount else F.lit(None).cast(NUMBER)
        )
        return outcomes.select(
            F.lit(table.name).alias("source_table"),
            "line_no",
            "reason",
            F.when(has_outcome(REJECTED), feed_amount).alias("stated"),
        )

    preview = preview_load(spark, shop_dir, *TABLES)
    reasons = (
        union_all(
            select_outcomes(table, outcomes) for table, outcomes in preview.items()
        )
        .groupBy("source_table", "reason")
        .agg(
            F.count("*").alias("rejected_rows"),
            F.min("line_no").alias("first_line_no"),
            round_to_cents(F.sum("stated")).alias("stated_amount"),
        )
    )
    # Accepted rows form the null-reason group, so this sum is the feed's total row count.
    feed_row_count = F.sum("rejected_rows").over(Window.partitionBy("source_table"))
    share = (F.col("rejected_rows") / feed_row_count).alias("feed_share")
    return reasons.select(
        "source_table",
        "reason",
        "rejected_rows",
        share,
        "first_line_no",
        "stated_amount",
    ).filter(F.col("reason").isNotNull())


def _propagate_root_causes(orphans: DataFrame, causes: DataFrame) -> DataFrame:
    """Assign each orphan its parent's root cause. A parent with none is absent from the feed."""
    return lookup(orphans, causes, ["parent_table", "parent_id"]).withColumns(
        {
            "root_table": F.coalesce("root_table", "parent_table"),
            "root_reason": F.coalesce("root_reason", F.lit("absent")),
            "depth": F.zeroifnull("depth") + 1,
        }
    )


def orphan_root_causes(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Trace each orphaned order, order line and payment to its rejected or missing ancestor."""
    root_cols = ["root_table", "root_line_no", "root_reason", "depth"]

    def select_rejected(table: Table, outcomes: DataFrame) -> DataFrame:
        parent_table = F.lit(None).cast("string")
        parent_id = F.lit(None).cast("bigint")
        for key in table.foreign_keys:
            violates_key = F.col("reason") == key.orphan_reason
            parent_table = F.when(violates_key, key.parent.name).otherwise(parent_table)
            parent_id = F.when(violates_key, F.col(f"sent_{key.column}")).otherwise(
                parent_id
            )
        return outcomes.filter(has_outcome(REJECTED)).select(
            F.lit(table.name).alias("source_table"),
            "line_no",
            "raw_id",
            "reason",
            parent_table.alias("parent_table"),
            parent_id.alias("parent_id"),
        )

    def build_cause_lookup(parents: DataFrame) -> DataFrame:
        join_key = [
            F.col("source_table").alias("parent_table"),
            F.col("raw_id").alias("parent_id"),
        ]
        return parents.select(*join_key, *root_cols)

    preview = preview_load(spark, shop_dir, *TABLES)
    rejected = materialize(
        union_all(select_rejected(table, df) for table, df in preview.items())
    )
    is_orphan = F.col("parent_table").isNotNull()
    # An orphan's parent id has no accepted row, so its last row is among the rejected ones.
    is_parent = F.col("source_table").isin(
        [t.name for t in PARENT_TABLES]
    ) & F.isnotnull("raw_id")
    parents = keep_last_per_key(
        rejected.filter(is_parent), ["source_table", "raw_id"], ["line_no"]
    )
    self_as_root = dict(
        zip(
            root_cols,
            [F.col("source_table"), F.col("line_no"), F.col("reason"), F.lit(0)],
        )
    )
    direct = build_cause_lookup(parents.filter(~is_orphan).withColumns(self_as_root))
    inherited = build_cause_lookup(
        _propagate_root_causes(parents.filter(is_orphan), direct)
    )
    traced = _propagate_root_causes(
        rejected.filter(is_orphan), direct.unionByName(inherited)
    )
    return traced.select("source_table", "line_no", "reason", *root_cols)


def feed_total_check(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Reconcile feed order totals with accepted lines, distinguishing rounding from errors."""
    preview = preview_load(spark, shop_dir, ORDER_ITEMS)
    totals = (
        preview[ORDER_ITEMS]
        .filter(has_outcome(INSERTED))
        .groupBy(F.col("order_id").alias("id"))
        .agg(
            F.sum(line_net()).alias("net"),
            F.sum(round_to_cents(line_net())).alias("line_rounded"),
        )
    )
    feed_total = F.col("feed_total")
    match_status = (
        F.when(feed_total.isNull(), "unreadable")
        .when(feed_total == F.col("computed_total"), "equal")
        .when(feed_total == F.col("line_rounded_total"), "rounding")
        .otherwise("different")
    )
    orders = preview[ORDERS].filter(has_outcome(INSERTED)).join(totals, "id", "left")
    return orders.select(
        "line_no",
        round_to_cents("sent_total_amount").alias("feed_total"),
        round_to_cents_or_zero("net").alias("computed_total"),
        round_to_cents_or_zero("line_rounded").alias("line_rounded_total"),
    ).withColumn("verdict", match_status)


def customer_feed_changes(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Find changed contact details of existing customers, whom a load matches but never updates."""
    stored = Store(spark, shop_dir).read(CUSTOMERS)
    outcomes = decide_customers(
        check_customers(FeedFolder(spark, shop_dir).read(CUSTOMERS)), stored
    )
    contact_cols = ["name", "phone", "address"]
    matched = outcomes.filter(has_outcome(MATCHED)).select(
        "id", "line_no", *contact_cols
    )

    def nest_contact_fields(
        customers: DataFrame, alias: str, *extra_cols: str
    ) -> DataFrame:
        parsed = customers.withColumn("parts", address_parts(F.col("address")))
        return parsed.select(
            "id", *extra_cols, F.struct("name", "phone", "parts.*").alias(alias)
        )

    def build_comparison(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("field_name"),
            stripped(f"stored.{name}").alias("stored_value"),
            stripped(f"sent.{name}").alias("feed_value"),
        )

    latest = nest_contact_fields(
        keep_last_per_key(matched, ["id"], ["line_no"]), "sent", "line_no"
    )
    joined = nest_contact_fields(latest.join(stored, "id"), "stored", "line_no", "sent")
    comparisons = F.inline(
        F.array(*map(build_comparison, ["name", "phone", *ADDRESS_KEYS]))
    )
    new_value = F.col("feed_value")
    return joined.select(
        F.col("id").alias("customer_id"), comparisons, "line_no"
    ).filter((new_value != "") & ~new_value.eqNullSafe(F.col("stored_value")))


def similar_product_titles(
    spark: SparkSession, shop_dir: str, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match feed titles with no exact match to stored products within ``max_edits`` edits."""
    stored = Store(spark, shop_dir).read(PRODUCTS)
    join_key = stripped("title").alias("exact")
    feed = FeedFolder(spark, shop_dir).read(PRODUCTS).filter(~is_blank("title"))
    unmatched = lookup(
        feed.select("line_no", join_key),
        stored.select(join_key).distinct(),
        ["exact"],
        "left_anti",
    )
    pairs = edit_distance_join(
        unmatched.select("line_no", F.lower("exact").alias("sent_title")),
        stored.select(
            F.col("id").alias("product_id"), normalised("title").alias("stored_title")
        ),
        "sent_title",
        "stored_title",
        max_edits,
    )
    return pairs.select("line_no", "product_id", "distance")
