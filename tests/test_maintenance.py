"""Tests for on-disk state after updates, deletes and table publishing."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparing import format_rows, assert_matches_sql, collect_sorted_rows
from tests.shops import read_rows
from tillbook.plans import audits, maintenance
from tillbook.plans.audits.sql import AUDIT_STORE
from tillbook.plans.maintenance.catalogue import merge_products_by_title
from tillbook.plans.maintenance.deletes import delete_rows
from tillbook.plans.maintenance.sql import BRANCH_VIOLATIONS
from tillbook.plans.reports.published import (
    merge_into_summary,
    publish_sales_facts,
    revenue_summary,
)
from tillbook.schema import ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, TABLES
from tillbook.sources.store import Step, Store

JANUARY = date(2026, 1, 1)
MARCH = date(2026, 3, 1)


@pytest.fixture
def store(spark, make_shop):
    """Create a store where order 1 is paid, 2 has both "Cup" products and 3 (March) a "Kettle"."""
    item_keys = [(1, 1), (2, 3), (2, 4), (3, 2)]
    shop = make_shop(
        stored_customers=[{}],
        stored_products=[
            {"title": title} for title in ("Kettle ", "Kettle", "Cup", "Cup", "cup")
        ],
        stored_orders=[{}, {}, {"order_date": "2026-03-05T00:00:00"}],
        stored_order_items=[
            {"order_id": order, "product_id": product} for order, product in item_keys
        ],
        stored_payments=[{}],
    )
    return Store(spark, shop).fork()


def ids(store, table, column="id"):
    return [value for (value,) in collect_sorted_rows(store.read(table), column)]


def test_one_blocked_row_rejects_entire_delete_request(store):
    outcomes_df = delete_rows(store, ORDERS, F.col("id") < 3)
    assert collect_sorted_rows(outcomes_df, "id", "outcome") == [
        (1, "refused"),
        (2, "refused"),
    ]
    assert ids(store, ORDERS) == [1, 2, 3]


def test_order_delete_cascades_to_items_in_single_commit(store):
    version = store.version
    delete_rows(store, ORDERS, F.col("id") < 3, request=["id"])
    assert store.version == version + 1
    assert ids(store, ORDERS) == ids(store, ORDER_ITEMS, "order_id") == [1, 3]
    assert ids(store, PAYMENTS) == [1]


def test_product_merge_remaps_order_items_and_skips_conflicts(store):
    merge_products_by_title(store)
    assert ids(store, PRODUCTS) == [2, 3, 4, 5]
    assert collect_sorted_rows(store.read(ORDER_ITEMS), "id", "product_id") == [
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 2),
    ]


def test_overwriting_one_fact_partition_preserves_other_partitions(store, tmp_path):
    files_before = set(publish_sales_facts(store, str(tmp_path)).inputFiles())
    store.commit(
        replace={ORDER_ITEMS: store.read(ORDER_ITEMS).withColumn("quantity", F.lit(2))}
    )
    facts_df = publish_sales_facts(store, str(tmp_path), [MARCH])
    assert collect_sorted_rows(facts_df, "month", "quantity") == [
        *[(JANUARY, 1)] * 3,
        (MARCH, 2),
    ]
    assert (
        files_before & set(facts_df.inputFiles())
        == {f for f in files_before if f"={JANUARY}/" in f}
        != set()
    )


@pytest.mark.parametrize("months", [[MARCH], None])
def test_republishing_drops_empty_month_partition(store, tmp_path, months):
    publish_sales_facts(store, str(tmp_path))
    delete_rows(store, ORDERS, F.col("id") == 3)
    assert (
        collect_sorted_rows(publish_sales_facts(store, str(tmp_path), months), "month")
        == [(JANUARY,)] * 3
    )


def test_delete_rewrites_only_affected_folders(store):
    folders_before = {table: store.folders(table) for table in (ORDERS, ORDER_ITEMS)}
    store.commit(append={ORDERS: store.read(ORDERS).withColumn("id", F.col("id") + 10)})
    delete_rows(store, ORDERS, F.col("id") == 11)
    assert ids(store, ORDERS) == [1, 2, 3, 12, 13]
    assert (store.folders(ORDERS)[:1], store.folders(ORDER_ITEMS)) == (
        *folders_before.values(),
    )


def test_quarantine_splits_branch_data_into_valid_and_invalid_rows(
    spark, shop, tmp_path
):
    violations_df = maintenance.quarantine_broken_rows(spark, shop, str(tmp_path))
    assert_matches_sql(violations_df, BRANCH_VIOLATIONS, shop)
    for table in TABLES:
        source_rows = {
            row.pop("row_no"): row for row in read_rows(shop, f"branch_{table.name}")
        }
        for row in read_rows(str(tmp_path), f"quarantined_{table.name}"):
            assert source_rows.pop(row["row_no"]).items() <= row.items()
        valid_rows = read_rows(str(tmp_path), f"stored_{table.name}")
        assert sorted(row["id"] for row in valid_rows) == sorted(
            row["id"] for row in source_rows.values()
        )


def test_summary_merge_is_idempotent_and_updates_only_affected_months(store):
    order_items_df = store.read(ORDER_ITEMS)
    merge_into_summary(store, order_items_df.filter("order_id > 1"), Step("opening"))
    for _ in range(2):
        merge_into_summary(store, order_items_df.filter("order_id = 1"), Step("late"))
    assert collect_sorted_rows(
        revenue_summary(store).read(), "month", "net", "last_writer"
    ) == [
        (JANUARY, Decimal(30), "late"),
        (MARCH, Decimal(10), "opening"),
    ]


def test_store_audit_detects_each_constraint_violation_type(spark, make_shop):
    shop = make_shop(
        stored_customers=[{"name": None, "email": "@"}, {"address": "{", "email": "@"}],
        stored_orders=[{"customer_id": 9, "status": "lost"}],
    )
    assert format_rows(audits.audit_store_rows(spark, shop)) == [
        "customers 1 not_null name -",
        "customers 2 type address {",
        "customers 2 unique email @",
        "orders 1 check status lost",
        "orders 1 reference customer_id 9",
    ]
    audit_df = audits.audit_store(spark, shop)
    assert_matches_sql(audit_df, AUDIT_STORE, shop)
    assert collect_sorted_rows(
        audit_df.filter("broken_rows > 0"), "column_name", "rule"
    ) == [
        ("address", "type"),
        ("customer_id", "reference"),
        ("email", "unique"),
        ("name", "not_null"),
        ("status", "check"),
    ]
