"""Each load rule and the order between them. The broken feed rows are made up for the tests."""

from decimal import Decimal

import pytest

from tests.comparing import collect_sorted_rows
from tests.shops import at
from tillbook.plans.loading.rejects import REJECT_MESSAGES, build_reject_rows
from tillbook.plans.loading.run import check_feed, decide_feed
from tillbook.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS
from tillbook.sources.feeds import FeedFolder
from tillbook.sources.store import Store

LOAD_TIME = at("2027-02-03T04:05:06")
LONG_PHONE = "1" * 20 + " "


@pytest.fixture
def check(spark, frame, make_shop):
    """Provide a helper that asserts row outcomes and returns inserted rows and reject messages.

    Feed ids 1 and 2 resolve to stored ids 101 and 102, and 3 resolves to 102 as well.
    """
    id_map_df = frame("raw_id bigint, stored_id bigint", [(1, 101), (2, 102), (3, 102)])

    def run_cases(table, cases, **stored_tables):
        expected_outcomes, rows = zip(*cases)
        shop = make_shop(**stored_tables, **{f"{table.name}_raw": rows})
        checked_df = check_feed(table, FeedFolder(spark, shop).read(table), LOAD_TIME)
        outcomes_df = decide_feed(
            table, checked_df, Store(spark, shop), lambda _: id_map_df
        )
        actual = collect_sorted_rows(outcomes_df, "line_no", "reason", "outcome")
        assert (
            tuple(reason or outcome for _, reason, outcome in actual)
            == expected_outcomes
        )
        assert REJECT_MESSAGES[table].keys() <= set(expected_outcomes)
        messages = collect_sorted_rows(
            build_reject_rows(checked_df, outcomes_df, table), "rejection_reason"
        )
        return outcomes_df.filter("outcome = 'inserted'"), "\n".join(
            text for (text,) in messages
        )

    return run_cases


def test_customer_rules(check):
    first_row = {"id": 1, "name": " Ann ", "email": " A@X.example", "phone": "007"}
    inserted_df, messages = check(
        CUSTOMERS,
        [
            ("inserted", first_row),
            ("duplicate_row", {**first_row, "address": "N/A"}),
            ("duplicate_email", {"email": "a@x.example"}),
            ("missing_name", {"name": "\t", "email": ""}),
            ("missing_name", {"id": 5, "name": "NA", "email": "x"}),
            ("duplicate_row", {"id": 5, "name": None, "email": "x"}),
            ("missing_email", {"email": "\xa0"}),
            ("invalid_email", {"email": "ab.example", "phone": LONG_PHONE}),
            ("inserted", {"email": "@", "phone": "1" * 20}),
            ("matched", {"email": "KNOWN@x.example", "phone": LONG_PHONE}),
            ("matched", {"email": "known@x.example", "address": "{bad"}),
            ("inserted", {"email": "Upper@x.example"}),
            ("phone_too_long", {"email": "b@x.example", "phone": LONG_PHONE}),
            ("constraint_violation", {"email": "b@x.example", "address": "{bad"}),
            ("inserted", {"email": "b@x.example", "address": '{"a": 1, "a": 2}'}),
            ("duplicate_email", {"email": "b@x.example", "phone": LONG_PHONE}),
            ("constraint_violation", {"name": "n" * 101}),
            ("constraint_violation", {"created_at": None}),
        ],
        stored_customers=[{"email": "known@x.example"}, {"email": "Upper@x.example"}],
    )
    inserted_rows = collect_sorted_rows(
        inserted_df, "line_no", "name", "email", "phone"
    )
    assert inserted_rows[0] == (1, " Ann ", "a@x.example", "007")
    assert f"'{LONG_PHONE}'" in messages
    assert "address does not fit" in messages


def test_product_rules(check):
    inserted_df, _ = check(
        PRODUCTS,
        [
            ("missing_title", {"title": " ", "price": "x"}),
            ("matched", {"title": "Kettle\t", "price": "-1"}),
            (
                "inserted",
                {"title": "kettle", "price": "0", "stock_quantity": "9.9", "brand": ""},
            ),
            (
                "inserted",
                {"title": "kettle", "price": "1.005", "availability_status": "x" * 31},
            ),
            ("invalid_price", {"price": ""}),
            ("invalid_price", {"price": "12,5"}),
            ("negative_price", {"price": "-0.004"}),
            ("constraint_violation", {"price": "99999999.995"}),
            ("constraint_violation", {"discount_percentage": None}),
            ("constraint_violation", {"rating": "5.005"}),
            ("constraint_violation", {"minimum_order_quantity": "0.9"}),
        ],
        stored_products=[{"title": " Kettle"}],
    )
    assert collect_sorted_rows(
        inserted_df, "price", "brand", "availability_status", "updated_at"
    ) == [
        (Decimal("0.00"), None, "Low Stock", LOAD_TIME),
        (Decimal("1.01"), None, "In Stock", LOAD_TIME),
    ]


def test_order_rules(check):
    duplicate_order = {
        "id": 1,
        "customer_id": "2.0",
        "status": " SHIPPED ",
        "total_amount": "x",
    }
    inserted_df, messages = check(
        ORDERS,
        [
            ("inserted", duplicate_order),
            ("inserted", duplicate_order),
            ("missing_customer_id", {"customer_id": " ", "status": "lost"}),
            ("invalid_customer_id", {"customer_id": "x", "status": "lost"}),
            ("invalid_status", {"customer_id": 9, "status": "Lost"}),
            ("invalid_status", {"status": None}),
            ("orphan_customer", {"customer_id": 9, "order_date": "soon"}),
            ("constraint_violation", {"order_date": "2026-02-30"}),
        ],
        stored_customers=[{"id": 9}],
    )
    assert (
        collect_sorted_rows(inserted_df, "customer_id", "status", "total_amount")
        == [(102, "shipped", 0)] * 2
    )
    assert "'Lost'" in messages
    assert "'9'" in messages


def test_order_item_rules(check):
    inserted_df, _ = check(
        ORDER_ITEMS,
        [
            ("invalid_quantity", {"quantity": "two", "order_id": "x"}),
            ("nonpositive_quantity", {"quantity": "0.5"}),
            ("nonpositive_quantity", {"quantity": "-3e9"}),
            ("invalid_key", {"order_id": 9, "product_id": "x"}),
            ("invalid_key", {"order_id": " "}),
            ("orphan_order", {"order_id": None, "product_id": 9}),
            ("orphan_product", {"product_id": 9, "unit_price": "-1"}),
            ("constraint_violation", {"product_id": 2, "quantity": "3e9"}),
            ("inserted", {"product_id": 2, "quantity": "2.7"}),
            ("constraint_violation", {"product_id": 2, "discount_percentage": "101"}),
            ("duplicate_item", {"product_id": 3}),
        ],
    )
    assert collect_sorted_rows(inserted_df, "order_id", "product_id", "quantity") == [
        (101, 102, 2)
    ]


def test_payment_rules(check):
    inserted_df, messages = check(
        PAYMENTS,
        [
            ("inserted", {"amount": "10.5"}),
            ("duplicate_payment", {"amount": "10.50", "order_id": "1.0"}),
            ("inserted", {"amount": "10.5", "method": "CARD"}),
            ("inserted", {"amount": "10.501"}),
            ("invalid_amount", {"amount": "", "method": "cheque"}),
            ("nonpositive_amount", {"amount": "0"}),
            ("nonpositive_amount", {"amount": "0"}),
            ("invalid_method", {"method": "cheque", "order_id": "x"}),
            ("invalid_order_id", {"order_id": "x"}),
            ("orphan_order", {"order_id": None}),
            ("constraint_violation", {"amount": "0.004"}),
            ("constraint_violation", {"payment_date": "yesterday"}),
        ],
    )
    assert (
        collect_sorted_rows(inserted_df, "amount", "method")
        == [(Decimal("10.50"), "card")] * 3
    )
    assert "'cheque'" in messages
