"""Tests that compare job output with hand-calculated results. All data is synthetic."""

import pytest

from tests.comparing import format_rows
from tests.shops import write_shop
from tillbook.plans import analytics, audits, loading, reports


@pytest.fixture(scope="module")
def corner_shop(tmp_path_factory):
    """Build a shop where orders 1, 3 and 4 net 0.125, 100.124 and 20, and order 2 is cancelled."""
    return write_shop(
        tmp_path_factory.mktemp("corner"),
        stored_customers=[{}, {}],
        stored_products=[{"brand": "Acme"}, {}, {"category": "toys"}, {}],
        stored_orders=[
            {"order_date": "2026-02-28T23:59:59"},
            {"order_date": "2026-03-02", "status": "cancelled"},
            {"order_date": "2026-04-01", "customer_id": 2},
            {"order_date": "2026-04-02", "customer_id": 2},
        ],
        stored_order_items=[
            {"unit_price": "0.25", "discount_percentage": "50"},
            {"order_id": 2},
            {"order_id": 3, "unit_price": "0.31", "discount_percentage": "60"},
            {"order_id": 3, "product_id": 2, "quantity": 10},
            {"order_id": 4, "product_id": 3, "quantity": 2},
        ],
        stored_payments=[
            {"amount": "0.08", "payment_date": "2026-02-28T23:59:59"},
            {"order_id": 2, "payment_date": "2026-03-02"},
            {"order_id": 3, "amount": "40", "payment_date": "2026-03-31"},
            {"order_id": 3, "amount": "50", "payment_date": "2026-06-01"},
        ],
    )


EXPECTED_ROWS = {
    # The exact change is 119.999, which rounds to one cent more than the difference of the rounded totals.
    reports.monthly_revenue: ["2026-02-01 0.13 - -", "2026-04-01 120.12 0.13 120.00"],
    reports.weekly_sales: [
        "2026-02-23 1 0 1 0.13 -",
        "2026-03-02 0 1 0 0.00 -0.13",
        *(f"2026-03-{day} 0 0 0 0.00 0.00" for day in ("09", "16", "23")),
        "2026-03-30 2 0 1 120.12 120.12",
    ],
    reports.discount_rollup: [
        "brand tools Acme 2 2 0.56 0.25 0.31",
        "brand tools - 1 10 100.00 100.00 0.00",
        "brand toys - 1 2 20.00 20.00 0.00",
        "category tools - 2 12 100.56 100.25 0.31",
        "category toys - 1 2 20.00 20.00 0.00",
        "total - - 3 14 120.56 120.25 0.31",
    ],
    analytics.payment_reconciliation: [
        "1 0.13 1 0.08 0.05 settled",
        "2 0.00 1 10.00 -10.00 refund_due",
        "3 100.12 2 90.00 10.12 underpaid",
        "4 20.00 0 0.00 20.00 unpaid",
    ],
    # As of 1 June, order 3 is 61 days old and order 4 is 60. The payment on that date is excluded.
    analytics.receivables_ageing: ["2 2 0.00 20.00 60.12 0.00 80.12"],
    analytics.customer_ledger: [
        "charge 1 1 2026-02-28T23:59:59 0.13 0.13",
        "charge 3 2 2026-04-01T00:00:00 100.12 60.12",
        "charge 4 2 2026-04-02T00:00:00 20.00 80.12",
        "payment 1 1 2026-02-28T23:59:59 -0.08 0.05",
        "payment 2 1 2026-03-02T00:00:00 -10.00 -9.95",
        "payment 3 2 2026-03-31T00:00:00 -40.00 -40.00",
        "payment 4 2 2026-06-01T00:00:00 -50.00 30.12",
    ],
    analytics.customer_rfm_scores: ["1 33 1 0.13 1 1 1", "2 0 2 120.12 3 3 3"],
    analytics.product_abc_classes: [
        "1 0.25 3 120.25 C",
        "2 100.00 1 100.00 A",
        "3 20.00 2 120.00 B",
        "4 0.00 4 120.25 C",
    ],
}


@pytest.mark.parametrize("job", EXPECTED_ROWS, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, corner_shop, job):
    assert format_rows(job(spark, corner_shop)) == EXPECTED_ROWS[job]


def test_top_customers_breaks_rounded_spend_tie_by_lower_id(spark, make_shop):
    prices = ["0.25", "0.26", "2", "4", "6", "8"]
    half_off = {"discount_percentage": "50"}
    shop = make_shop(
        stored_customers=[{}] * 6,
        stored_orders=[{"customer_id": n} for n in range(1, 7)],
        stored_order_items=[
            dict(half_off, order_id=n, unit_price=p) for n, p in enumerate(prices, 1)
        ],
    )
    top_df = reports.top_customers(spark, shop).select("customer_id", "total_spend")
    assert format_rows(top_df) == ["1 0.13", "3 1.00", "4 2.00", "5 3.00", "6 4.00"]


def test_repeated_orders_counts_lines_shared_with_original(spark, make_shop):
    shop = make_shop(
        stored_orders=[{}, {}, {"customer_id": 2}],
        stored_order_items=[{}, {"order_id": 2}, {"order_id": 2, "product_id": 2}],
    )
    assert format_rows(audits.repeated_orders(spark, shop)) == [
        "2 1 1 2026-01-15T12:00:00 2 1"
    ]


def test_upsert_products_applies_latest_valid_record(spark, make_shop):
    updates = [("1", "2026-03-01"), ("2", "2026-02-01"), ("-1", "2026-04-01")]
    feed_rows = [
        dict(title="Product 1", price=p, stock_quantity=9, updated_at=ts)
        for p, ts in updates
    ]
    feed_rows += [{"title": "Product 2", "price": "3"}, {"title": "New"}]
    shop = make_shop(stored_products=[{}, {}], products_raw=feed_rows)
    assert format_rows(loading.upsert_products(spark, shop)) == [
        "1 updated Product 1 1.00 0.00 9 Low Stock 2026-03-01T00:00:00",
        "2 kept Product 2 10.00 0.00 50 - 2026-01-15T12:00:00",
        "3 inserted New 10.00 0.00 50 In Stock 2027-01-01T00:00:00",
    ]


def test_orphans_caused_by_overlong_phone_are_traced_and_repaired(spark, make_shop):
    shop = make_shop(
        customers_raw=[{"phone": "1" * 21}, {}],
        products_raw=[{}],
        orders_raw=[{}, {"customer_id": 2}],
        order_items_raw=[{}],
        payments_raw=[{"order_id": 9}],
    )
    assert format_rows(audits.orphan_root_causes(spark, shop)) == [
        "order_items 1 orphan_order customers 1 phone_too_long 2",
        "orders 1 orphan_customer customers 1 phone_too_long 1",
        "payments 1 orphan_order orders - absent 1",
    ]
    assert format_rows(loading.replay_repaired_rejects(spark, shop)) == [
        "customers 1 inserted - 2",
        "order_items 1 inserted - 1",
        "orders 1 inserted - 2",
        "payments 1 rejected orphan_order -",
    ]
