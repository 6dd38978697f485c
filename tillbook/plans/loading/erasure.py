"""Erase customer PII while preserving sales history."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import instant
from tillbook.functions.text import is_blank, normalised
from tillbook.operators.joins import lookup
from tillbook.plans.loading.rejects import REJECT_MESSAGES, read_rejects, write_rejects
from tillbook.plans.loading.trials import load_from_csv
from tillbook.schema import CUSTOMERS, ORDERS, TABLES
from tillbook.session import run_concurrently
from tillbook.sources import files
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Store

_PII_COLUMNS = ("name", "email", "phone", "address")


def _placeholder_email() -> Column:
    return F.concat(F.lit("erased-"), F.col("id"), F.lit("@invalid"))


def _flag_inactive_customers(store: Store, cutoff: datetime) -> DataFrame:
    """Return all customers, flagged ``erased`` if created before the cutoff with no order since."""
    recent_orders = store.read(ORDERS).filter(F.col("order_date") >= instant(cutoff))
    active_ids = recent_orders.selectExpr(
        "customer_id AS id", "true AS active"
    ).distinct()
    is_inactive = (F.col("created_at") < instant(cutoff)) & F.isnull("active")
    return (
        store.read(CUSTOMERS)
        .join(active_ids, "id", "left")
        .withColumn("erased", is_inactive)
    )


def _redact_pii(df: DataFrame, **placeholders: Column) -> DataFrame:
    """Replace PII in rows flagged ``erased`` with the given placeholders, defaulting to null."""
    replacements = dict.fromkeys(_PII_COLUMNS, F.lit(None)) | placeholders
    is_erased = F.col("erased")
    return df.withColumns(
        {n: F.when(is_erased, v).otherwise(F.col(n)) for n, v in replacements.items()}
    )


def _redact_rejects(rejects: DataFrame, erased_emails: DataFrame) -> DataFrame:
    is_customer = F.col("source_table") == CUSTOMERS.name
    customer_rejects = rejects.filter(is_customer).withColumn(
        "former", normalised("email")
    )
    reasons_with_values = [
        reason for reason, (_, *fields) in REJECT_MESSAGES[CUSTOMERS].items() if fields
    ]
    generic_message = F.when(
        F.col("reason").isin(reasons_with_values), F.translate("reason", "_", " ")
    )
    flagged = lookup(customer_rejects, erased_emails, ["former"])
    redacted = _redact_pii(
        flagged, rejection_reason=F.coalesce(generic_message, "rejection_reason")
    )
    return redacted.select(rejects.columns).union(rejects.filter(~is_customer))


def erase_customers(
    spark: SparkSession,
    store_dir: str,
    cutoff: datetime,
    new_store_dir: str | None = None,
) -> Store:
    """Write a copy of the store without the PII of customers inactive since ``cutoff``.

    These customers keep their ids and orders, and get a placeholder name and email. Rejected rows
    matching their emails have all PII redacted. Logs of past loads contain feed data, so they are
    not copied. The new store shares no files with the original, which is left unchanged for its
    owner to delete. Erasure is idempotent.
    """
    old_store = Store(spark, store_dir)
    new_store = Store.create(spark, new_store_dir)
    customers = materialize(_flag_inactive_customers(old_store, cutoff))
    has_real_email = ~is_blank("email") & (F.col("email") != _placeholder_email())
    inactive_with_email = customers.filter(F.col("erased") & has_real_email)
    erased_emails = materialize(
        inactive_with_email.select(
            normalised("email").alias("former"), "erased"
        ).distinct()
    )

    def copy_redacted_rejects(run_id: str) -> None:
        source, target = (
            f"{store.root}/rejects/{run_id}" for store in (old_store, new_store)
        )
        for part in files.list_names(spark, source):
            rejects = _redact_rejects(read_rejects(spark, source, part), erased_emails)
            write_rejects(rejects, f"{target}/{part}")

    run_concurrently(
        spark,
        files.list_names(spark, f"{old_store.root}/rejects"),
        copy_redacted_rejects,
    )
    redacted = _redact_pii(customers, name=F.lit("erased"), email=_placeholder_email())
    new_store.commit(
        append={table: old_store.read(table) for table in TABLES}
        | {CUSTOMERS: redacted}
    )
    return new_store


def erase_inactive_customers(
    spark: SparkSession,
    shop_dir: str,
    cutoff: datetime = datetime(2025, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Load the feeds and erase inactive customers; return all customers and customer rejects."""
    load = load_from_csv(spark, shop_dir)
    store = erase_customers(spark, load.store.root, cutoff)
    output_cols = ("erased", "name", "email", "phone")
    original_emails = load.rejects(CUSTOMERS).selectExpr("line_no", "email AS former")
    rejects = read_rejects(spark, f"{store.root}/rejects/{load.run_id}", CUSTOMERS.name)
    rejects = rejects.join(original_emails, "line_no").withColumn(
        "erased", F.expr("NOT email <=> former")
    )
    customers = _flag_inactive_customers(store, cutoff)
    stored = customers.selectExpr("'store' AS origin", "id AS record_id", *output_cols)
    return stored.union(rejects.selectExpr("'rejects'", "line_no", *output_cols))
