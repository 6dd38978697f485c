"""Validation, matching and deduplication rules for feed rows. The first matching rule applies.

Parsing is expensive, so each ``check_*`` function parses a feed once and materializes each row's
``line_no``, source id (``raw_id``), values to store and first invalid field (``misfit``). Invalid
rows are flagged, not dropped: ``fault`` is the first error that applies before the row is compared
with other data, and ``detail_fault`` is the first that applies afterwards. The source text is kept
in ``raw``, which only the reject output reads downstream.

Each ``decide_*`` function adds ``outcome`` and ``reason`` to those rows, and the stored ``id`` to
matched rows. ``time_zone`` applies to feed timestamps without a UTC offset.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import instant
from tillbook.functions.labels import availability
from tillbook.functions.text import fingerprint, is_blank, normalised, stripped
from tillbook.operators.constraints import (
    first_invalid_field,
    has_violation,
    parse_feed,
)
from tillbook.operators.dedup import is_duplicate, find_first_occurrences
from tillbook.operators.joins import lookup
from tillbook.operators.keys import IdMaps, resolve_references, lookup_stored_ids
from tillbook.operators.sieve import sparse_lookup
from tillbook.operators.verdicts import decide, first_matching_case
from tillbook.plans.sales import ORDER_NATURAL_KEY
from tillbook.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, Table
from tillbook.sources.csv_files import HAS_EXTRA_FIELDS
from tillbook.sources.scratch import PARQUET_WRITE_OPTIONS, materialize, materialize_all

# Deduplication key for payments. Method and date are compared as raw source strings.
PAYMENT_KEY = ["sent_order_id", "sent_amount", "sent_method", "sent_date"]

# Columns whose stored values identify a resent row, regardless of its source id.
NATURAL_KEYS = {
    CUSTOMERS: ["email"],
    PRODUCTS: ["match_key"],
    ORDERS: ORDER_NATURAL_KEY,
    ORDER_ITEMS: [*ORDER_ITEMS.unique],
    PAYMENTS: ["order_id", "amount", "payment_date", "method"],
}


def with_match_key(products_df: DataFrame) -> DataFrame:
    """Add ``match_key``, the stripped title."""
    return products_df.withColumn("match_key", stripped("title"))


def _parse_and_validate(
    feed: DataFrame,
    table: Table,
    time_zone: str,
    ignored_fields: Collection[str] = (),
    **extra_columns: Column,
) -> DataFrame:
    """Parse the feed, adding each row's first invalid field (``misfit``) and ``extra_columns``."""
    invalid_field = first_invalid_field(
        field for field in table.values if field.name not in ignored_fields
    )
    if HAS_EXTRA_FIELDS in feed.columns:
        # An unquoted comma shifts the values after it, and they may all still look valid.
        invalid_field = F.when(
            F.col(HAS_EXTRA_FIELDS), "the number of fields"
        ).otherwise(invalid_field)
    return parse_feed(feed, table, time_zone).withColumns(
        {"misfit": invalid_field, **extra_columns}
    )


def _materialize_with_errors(
    parsed_df: DataFrame, error: Column, **detail_conditions: Column
) -> DataFrame:
    detail_error = first_matching_case(
        **detail_conditions, constraint_violation=F.isnotnull("misfit")
    )
    return materialize(
        parsed_df.withColumns({"fault": error, "detail_fault": detail_error}),
        **PARQUET_WRITE_OPTIONS,
    )


def resolve_and_validate(
    validated_df: DataFrame, table: Table, id_maps: IdMaps
) -> DataFrame:
    """Resolve foreign keys and fill a null ``fault`` with any orphan reason or ``detail_fault``."""
    orphan_conditions = {
        key.orphan_reason: F.isnull(key.column) for key in table.foreign_keys
    }
    error = F.coalesce(
        "fault", first_matching_case(**orphan_conditions), "detail_fault"
    )
    resolved_df = resolve_references(validated_df.drop("raw"), table, id_maps)
    return materialize(resolved_df.withColumn("fault", error), **PARQUET_WRITE_OPTIONS)


def check_customers(feed: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Validate customers, normalise emails and add a ``fingerprint`` of each raw row."""
    key_columns = {"email": normalised("email"), "fingerprint": fingerprint("raw")}
    error = first_matching_case(
        missing_name=is_blank("name"),
        missing_email=is_blank("email"),
        invalid_email=~F.col("email").contains("@"),
    )
    is_too_long = F.length("phone") > CUSTOMERS.field("phone").max_length
    return _materialize_with_errors(
        _parse_and_validate(feed, CUSTOMERS, time_zone, **key_columns),
        error,
        phone_too_long=is_too_long,
    )


def decide_customers(
    validated_df: DataFrame,
    stored_df: DataFrame,
    *,
    seen_rows: DataFrame | None = None,
    taken_emails: DataFrame | None = None,
) -> DataFrame:
    """Match customers to ``stored_df`` by email and mark one row per new email for insertion.

    For a batched feed, ``seen_rows`` holds the ``fingerprint`` of every row in earlier batches,
    and ``taken_emails`` holds each ``email`` those batches inserted.
    """
    df = validated_df.drop("raw")
    is_valid = F.coalesce("fault", "detail_fault").isNull()
    first_by_email_df = find_first_occurrences(
        df, ["email"], "owner", eligible=is_valid, taken=taken_emails
    )
    first_seen_df, email_lookup_df = materialize_all(
        find_first_occurrences(df, ["fingerprint"], "original", taken=seen_rows),
        first_by_email_df.join(
            lookup_stored_ids(stored_df, df, ["email"]), "email", "full"
        ),
    )
    return decide(
        lookup(lookup(df, first_seen_df, ["fingerprint"]), email_lookup_df, ["email"]),
        first_matching_case(duplicate_row=is_duplicate("original")),
        "fault",
        first_matching_case(
            matched=F.isnotnull("id"), duplicate_email=is_duplicate("owner")
        ),
        "detail_fault",
    )


def check_products(
    feed: DataFrame, load_time: datetime, time_zone: str = "UTC"
) -> DataFrame:
    """Validate products, derive availability from stock and set ``updated_at`` to ``load_time``.

    Both override the feed's values. The source timestamp is preserved as ``sent_updated_at``.
    """
    derived_columns = {
        "availability_status": availability(F.col("stock_quantity")),
        "updated_at": instant(load_time),
    }
    source_columns = {"sent_updated_at": F.col("updated_at")}
    return _materialize_with_errors(
        with_match_key(
            _parse_and_validate(
                feed,
                PRODUCTS,
                time_zone,
                derived_columns,
                **derived_columns,
                **source_columns,
            )
        ),
        first_matching_case(missing_title=is_blank("match_key")),
        invalid_price=F.isnull("sent_price"),
        negative_price=F.col("sent_price") < 0,
    )


def decide_products(validated_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Match products to ``stored_df`` by stripped title and mark other valid rows for insertion."""
    stored_ids_df = materialize(
        lookup_stored_ids(with_match_key(stored_df), validated_df, ["match_key"])
    )
    df = lookup(validated_df.drop("raw"), stored_ids_df, ["match_key"])
    return decide(
        df, "fault", first_matching_case(matched=F.isnotnull("id")), "detail_fault"
    )


def check_orders(feed: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Validate orders and zero their totals, which are computed later from the order items."""
    error = first_matching_case(
        missing_customer_id=is_blank("raw.customer_id"),
        invalid_customer_id=F.isnull("sent_customer_id"),
        invalid_status=has_violation(ORDERS.field("status")),
    )
    derived_columns = {
        "total_amount": F.lit(0).cast(ORDERS.field("total_amount").dtype)
    }
    return _materialize_with_errors(
        _parse_and_validate(
            feed, ORDERS, time_zone, derived_columns, **derived_columns
        ),
        error,
    )


def decide_orders(validated_df: DataFrame, id_maps: IdMaps) -> DataFrame:
    """Mark the valid orders of accepted customers for insertion."""
    return decide(resolve_and_validate(validated_df, ORDERS, id_maps), "fault")


def _is_malformed_reference(fk_column: str) -> Column:
    return F.isnotnull(f"raw.{fk_column}") & F.isnull(f"sent_{fk_column}")


def check_order_items(feed: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Validate order items. Quantities are truncated to integers and must then be positive."""
    error = first_matching_case(
        invalid_quantity=F.isnull("sent_quantity"),
        nonpositive_quantity=F.col("sent_quantity") <= 0,
        invalid_key=_is_malformed_reference("order_id")
        | _is_malformed_reference("product_id"),
    )
    return _materialize_with_errors(
        _parse_and_validate(feed, ORDER_ITEMS, time_zone), error
    )


def decide_order_items(
    validated_df: DataFrame, id_maps: IdMaps, stored_df: DataFrame | None = None
) -> DataFrame:
    """Mark one valid item per accepted (order, product) pair for insertion.

    If some orders already exist, pass their items as ``stored_df`` to deduplicate against them.
    """
    df = resolve_and_validate(validated_df, ORDER_ITEMS, id_maps)
    unique_key = ORDER_ITEMS.unique
    first_seen_df = find_first_occurrences(
        df.filter(F.isnull("fault")), unique_key, "original", taken=stored_df
    )
    duplicate_reason = first_matching_case(duplicate_item=is_duplicate("original"))
    return decide(
        sparse_lookup(df, materialize(first_seen_df), unique_key),
        "fault",
        duplicate_reason,
    )


def check_payments(feed: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Validate payments and add the ``PAYMENT_KEY`` columns. Amounts need not match order totals."""
    error = first_matching_case(
        invalid_amount=F.isnull("sent_amount"),
        nonpositive_amount=F.col("sent_amount") <= 0,
        invalid_method=has_violation(PAYMENTS.field("method")),
        invalid_order_id=_is_malformed_reference("order_id"),
    )
    source_columns = {
        "sent_method": F.col("raw.method"),
        "sent_date": F.col("raw.payment_date"),
    }
    return _materialize_with_errors(
        _parse_and_validate(feed, PAYMENTS, time_zone, **source_columns), error
    )


def decide_payments(
    validated_df: DataFrame,
    id_maps: IdMaps,
    stored_df: DataFrame | None = None,
    *,
    taken_keys: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate the valid payments of accepted orders and mark them for insertion.

    If some orders already exist, pass their payments as ``stored_df`` to deduplicate against them.
    For a batched feed, ``taken_keys`` holds the ``PAYMENT_KEY`` of each payment inserted by
    earlier batches.
    """
    df = resolve_and_validate(validated_df, PAYMENTS, id_maps)
    eligible_df = df.filter(F.isnull("fault"))
    first_seen_df = materialize(
        find_first_occurrences(eligible_df, PAYMENT_KEY, "original", taken=taken_keys)
    )
    df = sparse_lookup(df, first_seen_df, PAYMENT_KEY)
    is_duplicate_payment = is_duplicate("original")
    if stored_df is not None:
        natural_key = NATURAL_KEYS[PAYMENTS]
        df = lookup(
            df,
            materialize(lookup_stored_ids(stored_df, eligible_df, natural_key)),
            natural_key,
        )
        is_duplicate_payment |= F.isnotnull("id")
    return decide(
        df, first_matching_case(duplicate_payment=is_duplicate_payment), "fault"
    )
