"""Tests for generated feeds, customer file ingestion and sampling. Malformed files are synthetic."""

import csv
import io
import json
from collections import Counter, defaultdict
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal
from math import sqrt

import pytest

from tests.comparing import collect_sorted_rows
from tests.shops import at, read_rows
from tillbook.functions.text import MISSING_TOKENS
from tillbook.plans import exchange
from tillbook.plans.exchange.customer_files import ingest_customer_files
from tillbook.plans.exchange.exports import write_sample
from tillbook.plans.exchange.generator import FeedRecipe, generate_tables
from tillbook.schema import CUSTOMERS, ORDER_ITEMS, ORDER_STATUSES, PRODUCTS, TABLES
from tillbook.sources.csv_files import read_csv, build_string_schema
from tillbook.sources.store import Store

RECIPE = FeedRecipe(
    range(5, 45), range(7, 9), range(11, 111), end=at("2026-09-01T00:00:00")
)


def assert_binomial_count(count, trials, probability):
    assert abs(count - trials * probability) <= 5 * sqrt(
        trials * probability * (1 - probability)
    )


def assert_uniform(values, categories):
    counts = Counter(values)
    assert counts.keys() == set(categories)
    for count in counts.values():
        assert_binomial_count(count, counts.total(), 1 / len(categories))


def test_generated_feeds_are_consistent_and_match_expected_distributions(spark, shop):
    def get_next_ids(table):
        ids = [row["id"] for row in read_rows(shop, f"stored_{table}")]
        return set(range(max(ids) + 1, max(ids) + len(ids) + 1))

    def compute_rounded_net(line):
        net = line.quantity * line.unit_price * (1 - line.discount_percentage / 100)
        return net.quantize(Decimal("0.01"), ROUND_HALF_UP)

    lines = exchange.generate_feeds(spark, shop).collect()
    lines_by_order = defaultdict(list)
    for line in lines:
        lines_by_order[line.order_id].append(line)
        assert 2 <= line.unit_price <= 500
        assert 0 <= line.discount_percentage <= 20
        assert at("2026-01-01") <= line.order_date.astimezone() < at("2027-01-01")
        assert line.paid == line.order_total or (line.paid, line.status) == (
            None,
            "cancelled",
        )
    for order in lines_by_order.values():
        assert order[0].order_total == sum(map(compute_rounded_net, order))
        assert len({line.product_id for line in order}) == len(order)

    prices = {
        (line.product_id, line.unit_price, line.discount_percentage) for line in lines
    }
    assert len(prices) == len(
        {product_id for product_id, *_ in prices} & get_next_ids("products")
    )
    assert {line.customer_id for line in lines} <= get_next_ids("customers")
    assert lines_by_order.keys() == get_next_ids("orders")
    assert_uniform(
        (order[0].status for order in lines_by_order.values()), ORDER_STATUSES
    )
    assert_uniform(map(len, lines_by_order.values()), range(1, 5))
    assert_uniform((line.quantity for line in lines), range(1, 6))
    cancelled_payments = [
        order[0].paid
        for order in lines_by_order.values()
        if order[0].status == "cancelled"
    ]
    assert_binomial_count(cancelled_payments.count(None), len(cancelled_payments), 0.7)


def test_generator_is_deterministic_with_small_catalogue(spark):
    def generate_rows(config):
        return {
            table: collect_sorted_rows(df)
            for table, df in generate_tables(spark, config).items()
        }

    tables = generate_rows(RECIPE)
    reseeded = generate_rows(replace(RECIPE, seed=1))
    assert tables == generate_rows(RECIPE)
    assert all(tables[table] != reseeded[table] for table in TABLES)
    assert len({email for _, _, email, *_ in tables[CUSTOMERS]}) == len(
        RECIPE.customers
    )
    assert all(len(json.loads(address)) == 5 for *_, address, _ in tables[CUSTOMERS])
    assert len({line[1:3] for line in tables[ORDER_ITEMS]}) == len(tables[ORDER_ITEMS])
    with pytest.raises(ValueError, match="at least one"):
        replace(RECIPE, products=range(0))


def make_csv_file_rows(*texts):
    return [
        {"file_id": n, "file_name": f"{n}.csv", "csv_text": t}
        for n, t in enumerate(texts, 1)
    ]


def parse_with_csv_module(shop_dir):
    for file in sorted(
        read_rows(shop_dir, "customer_files"), key=lambda file: file["file_id"]
    ):
        content = io.StringIO(
            (file["csv_text"] or "").removeprefix("\ufeff"), newline=""
        )
        records = filter(None, csv.reader(content))
        header = next(records, [])
        for record_no, record in enumerate(records, 1):
            is_malformed = len(record) > len(header)
            fields = {} if is_malformed else dict(reversed(list(zip(header, record))))
            values = (fields.get(name, "") for name in CUSTOMERS.columns)
            cleaned = (None if value in MISSING_TOKENS else value for value in values)
            yield file["file_id"], record_no, is_malformed, *cleaned


def test_customer_file_parsing_matches_csv_module(spark, shop):
    records_df = exchange.read_customer_files(spark, shop)
    assert collect_sorted_rows(records_df) == list(parse_with_csv_module(shop))


def test_ingest_handles_csv_edge_cases_and_quarantines_records_with_extra_fields(
    spark, make_shop, tmp_path
):
    texts = [
        None,
        "",
        "id,name",
        '\ufeff\r\n"name",x,id,name\r\n"a,""b""\r\n\r\nc",,007,z\r\n\r\n c\\ \r\n1,2,3,4,\r\n""',
        "Email, phone\n1,2\n,\n \n",
    ]
    shop = make_shop(customer_files=make_csv_file_rows(*texts))
    quarantine_dir = str(tmp_path / "malformed")
    records_df = ingest_customer_files(spark, shop, quarantine_dir)
    assert collect_sorted_rows(records_df) == list(parse_with_csv_module(shop))
    schema = build_string_schema(["file_id", "file_name", "record_no", "record"])
    assert collect_sorted_rows(read_csv(spark, quarantine_dir, schema)) == [
        ("4", "4.csv", "3", "1,2,3,4,")
    ]


def test_customer_files_load_as_single_feed_in_arrival_order(spark, make_shop):
    first = "name,email,created_at\nA,a@x.example,2026-01-01\nK,known@x.example,\n"
    second = "created_at,email,name\n,,,\n2026-01-02,A@x.example,A\n2026-01-02,b@x.example,B\n"
    existing_customer = {"id": 7, "email": "known@x.example"}
    shop = make_shop(
        customer_files=make_csv_file_rows(first, second, first),
        stored_customers=[existing_customer],
    )
    assert collect_sorted_rows(exchange.load_customer_files(spark, shop)) == [
        (1, 1, "inserted", None, 8),
        (1, 2, "matched", None, 7),
        (2, 2, "rejected", "duplicate_email", None),
        (2, 3, "inserted", None, 9),
        (3, 1, "rejected", "duplicate_row", None),
        (3, 2, "rejected", "duplicate_row", None),
    ]


def test_customer_sample_is_deterministic_and_includes_all_related_rows(spark, shop):
    customers, _, orders, lines, payments = (
        read_rows(shop, f"stored_{t.name}") for t in TABLES
    )
    customer_by_order = {order["id"]: order["customer_id"] for order in orders}
    purchases = defaultdict(list)
    for line in lines:
        purchases[customer_by_order[line["order_id"]]].append(line["product_id"])
    order_counts = Counter(customer_by_order.values())
    payment_counts = Counter(customer_by_order[row["order_id"]] for row in payments)

    sample = write_sample(Store(spark, shop), 0.1)
    sampled_ids = [
        customer_id
        for (customer_id,) in collect_sorted_rows(sample.read(CUSTOMERS), "id")
    ]
    assert abs(len(sampled_ids) - len(customers) / 10) <= 1.2 * sqrt(len(customers))
    product_ids = {
        product_id for (product_id,) in collect_sorted_rows(sample.read(PRODUCTS), "id")
    }
    assert product_ids == {
        product_id
        for customer_id in sampled_ids
        for product_id in purchases[customer_id]
    }
    assert collect_sorted_rows(exchange.sample_store(spark, shop)) == [
        (
            c,
            order_counts[c],
            len(purchases[c]),
            payment_counts[c],
            len(set(purchases[c])),
        )
        for c in sampled_ids
    ]
