"""Build, write and read the reject output: rejected rows as CSV, with one schema for all feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.text import format_message
from tillbook.operators.sieve import split_by_membership
from tillbook.operators.verdicts import REJECTED, has_outcome
from tillbook.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TABLES,
    Table,
)
from tillbook.sources import files
from tillbook.sources.csv_files import read_csv, write_csv

_FEED_COLUMNS = list(dict.fromkeys(name for table in TABLES for name in table.columns))

REJECT_SCHEMA = (
    "source_table string, line_no bigint, reason string, rejection_reason string, "
    + ", ".join(f"{name} string" for name in _FEED_COLUMNS)
)

# Maps each reason code to a human-readable message template and the columns that fill it.
REJECT_MESSAGES = {
    CUSTOMERS: {
        "duplicate_row": ("an earlier row has the same fields",),
        "missing_name": ("name is required but blank",),
        "missing_email": ("email is required but blank",),
        "invalid_email": ("email '%s' has no @", "email"),
        "duplicate_email": ("email '%s' is on an earlier row", "email"),
        "phone_too_long": ("phone '%s' is too long to store", "phone"),
    },
    PRODUCTS: {
        "missing_title": ("title is required but blank",),
        "invalid_price": ("price '%s' is not a number", "price"),
        "negative_price": ("price '%s' is below zero", "price"),
    },
    ORDERS: {
        "missing_customer_id": ("customer_id is required but blank",),
        "invalid_customer_id": ("customer_id '%s' is not a number", "customer_id"),
        "invalid_status": ("status '%s' is not an order status", "status"),
        "orphan_customer": (
            "no customer '%s' was accepted in this delivery",
            "customer_id",
        ),
    },
    ORDER_ITEMS: {
        "invalid_quantity": ("quantity '%s' is not a number", "quantity"),
        "nonpositive_quantity": ("quantity '%s' is less than one", "quantity"),
        "invalid_key": (
            "order '%s' or product '%s' is not a number",
            "order_id",
            "product_id",
        ),
        "orphan_order": ("no order '%s' was accepted in this delivery", "order_id"),
        "orphan_product": (
            "no product '%s' was accepted in this delivery",
            "product_id",
        ),
        "duplicate_item": (
            "order '%s' has product '%s' already",
            "order_id",
            "product_id",
        ),
    },
    PAYMENTS: {
        "duplicate_payment": ("an earlier row has this payment",),
        "invalid_amount": ("amount '%s' is not a number", "amount"),
        "nonpositive_amount": ("amount '%s' is not above zero", "amount"),
        "invalid_method": ("method '%s' is not a payment method", "method"),
        "invalid_order_id": ("order_id '%s' is not a number", "order_id"),
        "orphan_order": ("no order '%s' was accepted in this delivery", "order_id"),
    },
}


def _reject_message(table: Table) -> Column:
    messages = {
        **REJECT_MESSAGES[table],
        "constraint_violation": ("%s does not fit the table", "misfit"),
    }
    reason = F.col("reason")
    return F.coalesce(
        *(
            F.when(reason == code, format_message(*args))
            for code, args in messages.items()
        )
    )


def build_reject_rows(
    validated_df: DataFrame, outcomes_df: DataFrame, table: Table
) -> DataFrame:
    """Return the rejected rows with their raw values. Columns specific to other feeds are null."""
    rejected_df = outcomes_df.filter(has_outcome(REJECTED)).select(
        "line_no", "reason", "misfit"
    )
    column_exprs = (
        name if name in table.columns else f"string(NULL) AS {name}"
        for name in _FEED_COLUMNS
    )
    raw_df, _ = split_by_membership(
        validated_df.select("line_no", "raw.*"), rejected_df, F.col("line_no")
    )
    return (
        raw_df.join(rejected_df, "line_no")
        .withColumns(
            {
                "source_table": F.lit(table.name),
                "rejection_reason": _reject_message(table),
            }
        )
        .selectExpr(
            "source_table", "line_no", "reason", "rejection_reason", *column_exprs
        )
    )


def write_rejects(rejects_df: DataFrame, path: str) -> None:
    """Atomically write the output of :func:`build_reject_rows` to the new folder ``path``."""
    staging_path = files.make_staging_path(path)
    write_csv(rejects_df, staging_path)
    files.atomic_rename(rejects_df.sparkSession, staging_path, path)


def read_rejects(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    """Read rejects from the named subfolders of ``folder``, or from all if no names are given."""
    subfolders = [
        name for name in files.list_names(spark, folder) if name in names or not names
    ]
    if not subfolders:
        return spark.createDataFrame([], REJECT_SCHEMA).limit(0)
    return read_csv(spark, [f"{folder}/{name}" for name in subfolders], REJECT_SCHEMA)
