"""End-to-end tests of on-disk state after a load succeeds, fails or reruns. Feeds are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import format_rows, assert_matches_sql, collect_sorted_rows
from tests.shops import at
from tillbook.operators.constraints import (
    ConstraintError,
    check_tables,
    enforce_constraints,
)
from tillbook.plans.loading import erase_inactive_customers, load_resent_delivery, sql
from tillbook.plans.loading.erasure import erase_customers
from tillbook.plans.loading.merges import insert_absent_orders
from tillbook.plans.loading.opening import initialise_store, build_seed_report
from tillbook.plans.loading.recovery import build_failure_report
from tillbook.plans.loading.run import TRIAL_LOAD_TIME, Load, Stage, load_feeds
from tillbook.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS, TABLES
from tillbook.sources.feeds import FeedFolder
from tillbook.sources.scratch import output_scope
from tillbook.sources.store import Store

HALF_PRICE = {"unit_price": "0.25", "discount_percentage": "50"}


@pytest.fixture
def small_shop(make_shop):
    """Return a shop factory: one stored order whose total omits its discount, two feed orders."""

    def build(**overrides):
        tables = {
            "stored_customers": [{}],
            "stored_products": [{}],
            "stored_orders": [{"total_amount": "0.25"}],
            "stored_order_items": [HALF_PRICE],
            "customers_raw": [{}],
            "products_raw": [{}, {}],
            "orders_raw": [{"order_date": "2026-02-01"}, {"order_date": "2026-02-02"}],
            "order_items_raw": [HALF_PRICE, {**HALF_PRICE, "product_id": 2}],
            "payments_raw": [{}],
        }
        return make_shop(**tables | overrides)

    return build


def read_order_totals(store):
    return [
        str(total)
        for _, total in collect_sorted_rows(store.read(ORDERS), "id", "total_amount")
    ]


def test_rerun_completes_partially_failed_load(spark, awkward_shop):
    root = Store(spark, awkward_shop).fork().root

    def read_feed_with_failure(table):
        feed_df = FeedFolder(spark, awkward_shop).read(table)
        failing_predicate = F.assert_true(F.col("line_no") < 0).isNull()
        return feed_df.filter(failing_predicate) if table is ORDER_ITEMS else feed_df

    with pytest.raises((PySparkException, Py4JJavaError)):
        Load(Store(spark, root), TRIAL_LOAD_TIME, "monday").run(read_feed_with_failure)
    failed_load = Load(Store(spark, root), TRIAL_LOAD_TIME, "monday")
    report = {
        row.source_table: row for row in build_failure_report(failed_load).collect()
    }
    assert [
        (report[t.name].state, report[t.name].rejects_written > 0) for t in TABLES
    ] == [
        *[("loaded", True)] * 3,
        ("failed", False),
        ("not_run", False),
    ]
    assert (
        report["payments"].stored_rows
        == Store(spark, awkward_shop).read(PAYMENTS).count()
    )

    load = load_feeds(spark, awkward_shop, root, TRIAL_LOAD_TIME, run_id="monday")
    for table in TABLES:
        assert_matches_sql(
            load.store.read(table), sql.LOADED_TABLES[table], awkward_shop
        )
    assert_matches_sql(
        load.rejects().drop("rejection_reason"), sql.REJECTED_FIELDS, awkward_shop
    )
    enforce_constraints(
        check_tables({table: load.store.read(table) for table in TABLES})
    )

    paths_before = sorted(Path(root).rglob("*"))
    load_feeds(spark, awkward_shop, root, TRIAL_LOAD_TIME, run_id="monday")
    assert sorted(Path(root).rglob("*")) == paths_before


def test_restart_writes_rejects_after_failed_write(spark, small_shop, monkeypatch):
    shop = small_shop(customers_raw=[{"name": ""}])
    root = Store(spark, shop).fork().root

    def run_load():
        return load_feeds(
            spark,
            shop,
            root,
            TRIAL_LOAD_TIME,
            run_id="monday",
            stop_after=Stage.CUSTOMERS,
        )

    def raise_os_error(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr("tillbook.plans.loading.run.write_rejects", raise_os_error)
        run_load()
    assert collect_sorted_rows(run_load().rejects(), "line_no", "reason") == [
        (1, "missing_name")
    ]


def test_missing_feed_fails_load_after_committing_earlier_feeds(spark, tmp_path):
    records = [
        "id,email,created_at,name",
        "1,a@x,2026-01-01,Ann",
        "2,b@x,2026-01-01,Lee, Jr.",
    ]
    (tmp_path / "customers_raw.csv").write_text("\n".join(records))
    root = Store.create(spark).root
    with pytest.raises(FileNotFoundError, match="products"):
        load_feeds(spark, str(tmp_path), root, TRIAL_LOAD_TIME, run_id="partial")
    load = Load(Store(spark, root), TRIAL_LOAD_TIME, "partial")
    assert collect_sorted_rows(load.store.read(CUSTOMERS), "id", "name") == [(1, "Ann")]
    assert collect_sorted_rows(load.rejects(), "id", "rejection_reason") == [
        ("2", "the number of fields does not fit the table")
    ]


def test_order_totals_update_incrementally_after_first_load(spark, small_shop):
    shop = small_shop()
    root = Store(spark, shop).fork().root
    first_load = load_feeds(spark, shop, root, TRIAL_LOAD_TIME)
    assert read_order_totals(first_load.store) == ["0.13", "0.25", "0.00"]
    assert not Path(first_load.rejects_folder).exists()

    store = load_feeds(spark, shop, root, TRIAL_LOAD_TIME).store
    assert read_order_totals(store) == ["0.13", "0.25", "0.00", "0.25", "0.00"]
    assert set(first_load.store.folders(ORDERS)) < set(store.folders(ORDERS))

    store.commit(
        replace={ORDER_ITEMS: store.read(ORDER_ITEMS).withColumn("quantity", F.lit(8))}
    )
    store = load_feeds(spark, shop, root, TRIAL_LOAD_TIME).store
    assert read_order_totals(store) == [
        "1.00",
        "2.00",
        "0.00",
        "2.00",
        "0.00",
        "0.25",
        "0.00",
    ]


def test_empty_order_items_feed_leaves_totals_unchanged(spark, small_shop):
    shop = small_shop(order_items_raw=[])
    load = load_feeds(spark, shop, Store(spark, shop).fork().root, TRIAL_LOAD_TIME)
    assert read_order_totals(load.store) == ["0.25", "0.00", "0.00"]
    assert ("order_items", 0, 0, 1) in collect_sorted_rows(
        load.summary(), "source_table", "feed_rows", "inserted", "stored_rows"
    )


def test_insert_absent_orders_is_idempotent_and_allows_new_items(spark, small_shop):
    new_order = {"order_date": "2026-02-01T05:00:00+05:00"}
    shop = small_shop(
        orders_raw=[{}, new_order, {"order_date": "2026-02-01", "status": "shipped"}],
        order_items_raw=[{"order_id": 1, "product_id": 2}, {"order_id": 3}],
    )
    store = Store(spark, shop).fork()
    read_feed = FeedFolder(spark, shop).read
    expected = [["matched", "inserted", "repeat"], ["matched"] * 3]
    for outcomes in expected:
        load = Load(store, TRIAL_LOAD_TIME)
        load.run(read_feed, [Stage.CUSTOMERS, Stage.PRODUCTS])
        insert_absent_orders(load, read_feed(ORDERS))
        actual = collect_sorted_rows(load.outcomes(ORDERS), "line_no", "id", "outcome")
        assert actual == list(zip([1, 2, 3], [1, 2, 2], outcomes))
        load.run(read_feed)
        assert read_order_totals(store) == ["10.13", "10.00"]
        assert collect_sorted_rows(
            store.read(ORDER_ITEMS), "order_id", "product_id"
        ) == [(1, 1), (1, 2), (2, 1)]
        assert store.read(PAYMENTS).count() == 1
    enforce_constraints(check_tables({table: store.read(table) for table in TABLES}))


def test_resent_delivery_matches_previously_inserted_rows(spark, small_shop):
    long_phone = {"phone": "1" * 21}
    shop = small_shop(
        stored_products=[{}, {"title": "Product 1 "}],
        stored_order_items=[{"product_id": 2}],
        customers_raw=[
            {},
            {"email": "NEW@x.example", **long_phone},
            {"email": "new@x.example"},
        ]
        + [long_phone],
        products_raw=[{"price": "-1"}, {}, {"title": " Product 2"}],
        orders_raw=[
            {"customer_id": 2},
            {"id": 1},
            {"customer_id": 3},
            {"customer_id": 4},
        ],
        order_items_raw=[
            {},
            {"product_id": 2},
            {"product_id": 3},
            {"unit_price": "-1"},
        ],
        payments_raw=[{}, {"amount": "10.001", "method": "CARD"}, {"order_id": 3}],
    )
    first_run = [
        *(
            "customers 1 matched - 1",
            "customers 2 matched - 2",
            "customers 3 inserted - 2",
        ),
        "customers 4 rejected phone_too_long -",
        *(
            "order_items 1 matched - 1",
            "order_items 2 inserted - 2",
            "order_items 3 matched - 2",
        ),
        "order_items 4 rejected constraint_violation -",
        *("orders 1 inserted - 2", "orders 2 matched - 1", "orders 3 matched - 2"),
        "orders 4 rejected orphan_customer -",
        *(
            "payments 1 inserted - 1",
            "payments 2 matched - 1",
            "payments 3 inserted - 2",
        ),
        *(
            "products 1 matched - 2",
            "products 2 inserted - 3",
            "products 3 matched - 3",
        ),
    ]
    second_run = [f"2 {row.replace('inserted', 'matched')}" for row in first_run]
    assert (
        format_rows(load_resent_delivery(spark, shop))
        == [f"1 {row}" for row in first_run] + second_run
    )


def test_erasure_removes_inactive_customer_pii_from_all_files(
    spark, make_shop, tmp_path
):
    old_customer = {"created_at": "2025-06-30T23:59:59"}
    shop = make_shop(
        stored_customers=[
            {**old_customer, "email": "Gone@x.example", "phone": "555"},
            old_customer,
            {},
        ],
        stored_orders=[
            {"order_date": "2025-06-30"},
            {"order_date": "2025-07-01", "customer_id": 2, "status": "cancelled"},
        ],
        customers_raw=[{"email": " GONE@x.example", "phone": "555" * 7}, {"name": ""}],
    )
    with output_scope(str(tmp_path)):
        assert format_rows(erase_inactive_customers(spark, shop)) == [
            "rejects 1 True - - -",
            "rejects 2 False - person2@shop.example -",
            "store 1 True erased erased-1@invalid -",
            "store 2 False Test Person person2@shop.example -",
            "store 3 False Test Person person3@shop.example -",
        ]
    (erased_dir,) = (
        store_dir
        for store_dir in tmp_path.iterdir()
        if not (store_dir / "loads").exists()
    )
    contents = [file.read_text() for file in erased_dir.rglob("*.csv")]
    contents += [
        str(pq.read_table(file).to_pylist()) for file in erased_dir.rglob("*.parquet")
    ]
    assert not any("gone" in text.lower() or "555" in text for text in contents)

    rerun_store = erase_customers(spark, str(erased_dir), at("2025-07-01"))
    assert collect_sorted_rows(rerun_store.read(CUSTOMERS)) == collect_sorted_rows(
        Store(spark, str(erased_dir)).read(CUSTOMERS)
    )
    assert collect_sorted_rows(rerun_store.read(ORDERS)) == collect_sorted_rows(
        Store(spark, shop).read(ORDERS)
    )


def test_seed_data_is_renumbered_and_only_omitted_columns_get_defaults(spark, frame):
    seed_tables = {
        CUSTOMERS: frame(
            "id int, name string, email string", [(70, "B", "b@x"), (-5, "A", "a@x")]
        ),
        PRODUCTS: frame(
            "id int, title string, category string, price int, minimum_order_quantity int",
            [(3, "Kettle", "tools", 5, None)],
        ),
        ORDERS: frame("id int, customer_id int, total_amount int", [(8, 70, 12)]),
    }
    store = initialise_store(spark, seed_tables, at("2027-05-06T00:00:00"))
    assert collect_sorted_rows(store.read(ORDERS)) == [
        (1, 2, at("2027-05-06T00:00:00"), "pending", 12)
    ]
    default_columns = [
        "stock_quantity",
        "availability_status",
        "minimum_order_quantity",
    ]
    assert collect_sorted_rows(store.read(PRODUCTS), *default_columns) == [
        (0, "In Stock", None)
    ]
    assert collect_sorted_rows(build_seed_report(store), "old_id", "new_id") == [
        (-5, 1),
        (3, 1),
        (8, 1),
        (70, 2),
    ]


def test_seed_data_with_constraint_violations_is_not_written(spark, frame, tmp_path):
    seed_tables = {
        CUSTOMERS: frame(
            "id int, name string, email string", [(1, None, "@"), (2, "n" * 101, "@")]
        ),
        PAYMENTS: frame(
            "id int, order_id int, amount double, method string",
            [(1, 1, 0.004, "cash"), (2, 1, None, "cash")],
        ),
    }
    with pytest.raises(ConstraintError) as error:
        initialise_store(spark, seed_tables, TRIAL_LOAD_TIME, str(tmp_path))
    assert str(error.value).split("; ") == [
        "1 row(s) break the unique rule on customers(email)",
        "1 row(s) break the not_null rule on customers(name)",
        "1 row(s) break the type rule on customers(name)",
        "1 row(s) break the check rule on payments(amount)",
        "1 row(s) break the not_null rule on payments(amount)",
        "2 row(s) break the reference rule on payments(order_id)",
    ]
    assert not list(tmp_path.iterdir())
