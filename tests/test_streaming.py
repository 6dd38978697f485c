"""Tests for streaming jobs with batch retries, varying batch boundaries and extreme dates."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.shops import at
from tillbook import streaming
from tillbook.plans.loading.rejects import read_rejects
from tillbook.schema import CUSTOMERS, ORDERS, PAYMENTS
from tillbook.sources.feeds import FeedFolder
from tillbook.sources.store import Store
from tillbook.streaming import matching, sql
from tillbook.streaming.loads import (
    load_customer_stream,
    get_log_table_name,
    rejects_folder,
)
from tillbook.streaming.replay import ReplaySource, estimate_batch_count, replay
from tillbook.streaming.summaries import hourly_takings, keep_hourly_takings

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
DAILY_ORDERS = [{"order_date": f"2026-01-{day:02}"} for day in range(1, 31)]


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", "2")


class FailsBeforeCommit(Store):
    def commit(self, **changes):
        raise OSError("made up for the test")


class FailsAfterCommit(Store):
    def commit(self, **changes):
        super().commit(**changes)
        raise OSError("made up for the test")


def replay_with_failures(spark, job, source, root):
    """Run each batch three times: fail before the commit, fail after it, then succeed."""

    def run_query(store_cls):
        writer = job(source.stream(spark), store_cls(spark, root))
        writer.trigger(availableNow=True).start().awaitTermination()

    for batch_index in range(source.deliveries):
        source.deliver(batch_index)
        for failing_store_cls in (FailsBeforeCommit, FailsAfterCommit):
            with pytest.raises(StreamingQueryException, match="made up"):
                run_query(failing_store_cls)
        run_query(Store)


def test_customer_stream_is_exactly_once_across_failures(spark, make_shop):
    ann = {"id": 1, "email": "ann@x.example"}
    shop = make_shop(customers_raw=[ann, {"name": ""}, {}, ann, {**ann, "id": 9}, {}])
    root = Store.create(spark).root
    source = ReplaySource(
        FeedFolder(spark, shop).read_verbatim(CUSTOMERS), F.col("line_no"), 2
    )
    replay_with_failures(spark, load_customer_stream, source, root)
    store = Store(spark, root)
    assert collect_sorted_rows(store.read(CUSTOMERS), "id", "email") == [
        (1, "ann@x.example"),
        (2, "person3@shop.example"),
        (3, "person6@shop.example"),
    ]
    assert collect_sorted_rows(
        read_rejects(spark, rejects_folder(store, CUSTOMERS)), "line_no", "reason"
    ) == [
        (2, "missing_name"),
        (4, "duplicate_row"),
        (5, "duplicate_email"),
    ]


def test_customer_stream_detects_duplicates_after_compaction(
    spark, make_shop, monkeypatch
):
    monkeypatch.setattr("tillbook.streaming.sinks.BATCHES_PER_COMPACTION", 2)
    shop = make_shop(
        customers_raw=[{}, {}, {}, {"id": 1, "email": "person1@shop.example"}]
    )
    root = Store.create(spark).root
    source = ReplaySource(
        FeedFolder(spark, shop).read_verbatim(CUSTOMERS), F.col("line_no"), 4
    )
    replay(lambda feed: load_customer_stream(feed, Store(spark, root)), source)
    store = Store(spark, root)
    log_table = get_log_table_name(CUSTOMERS)
    assert len(store.folders(CUSTOMERS)) == len(store.folders(log_table)) == 1
    expected = [(1, None), (2, None), (3, None), (None, "duplicate_row")]
    assert collect_sorted_rows(store.read(log_table), "id", "reason") == expected


def test_hourly_aggregation_recovers_state_after_failures(
    spark, configure, awkward_shop
):
    configure(
        "spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE_PROVIDER
    )
    root = Store.create(spark).root
    source = ReplaySource(Store(spark, awkward_shop).read(PAYMENTS), F.hash("id"), 2)
    replay_with_failures(spark, keep_hourly_takings, source, root)
    takings_df = hourly_takings(Store(spark, root)).read()
    assert_matches_sql(takings_df, sql.STREAM_HOURLY_TAKINGS, awkward_shop)


def test_hourly_aggregation_drops_payments_behind_watermark(spark, make_shop):
    days = ["2026-01-01", "2026-03-01", "2026-03-01", "2026-01-01"]
    input_store = Store(
        spark, make_shop(stored_payments=[{"payment_date": d} for d in days])
    )
    root = Store.create(spark).root
    source = ReplaySource(input_store.read(PAYMENTS), F.col("id"), len(days))
    replay(
        lambda stream: keep_hourly_takings(stream, Store(spark, root), "7 days"), source
    )
    assert len(list(Path(root).glob("streams/*/checkpoint/commits/[0-9]*"))) >= len(
        days
    )
    assert collect_sorted_rows(
        hourly_takings(Store(spark, root)).read(), "hour_start", "paid"
    ) == [
        (at("2026-01-01"), Decimal(10)),
        (at("2026-03-01"), Decimal(20)),
    ]


def test_orders_with_extreme_dates_are_matched_or_flagged(spark, make_shop):
    times = [
        "0001-01-04",
        "1969-12-31",
        "1970-01-01",
        "2026-03-07T12:00:00",
        "9999-12-31T12:00:00",
    ]
    orders = [{"order_date": time} for time in times * 2]
    payments = [
        {"order_id": n, "payment_date": time} for n, time in enumerate(times, 1)
    ]
    payments.append({"order_id": 4, "payment_date": "2026-03-10T12:00:00"})
    shop = make_shop(stored_orders=orders, stored_payments=payments)
    matches_df = streaming.stream_order_payment_match(spark, shop)
    assert_matches_sql(matches_df, sql.STREAM_ORDER_PAYMENT_MATCH, shop)


@pytest.mark.parametrize("paid", [0, 1, 5])
def test_every_order_is_emitted_with_few_or_no_payments(spark, make_shop, paid):
    payments = [
        {"order_id": n, "payment_date": f"2026-01-0{n}"} for n in range(1, paid + 1)
    ]
    shop = make_shop(stored_orders=DAILY_ORDERS, stored_payments=payments)
    actual = collect_sorted_rows(
        streaming.stream_order_payment_match(spark, shop), "order_id", "payment_id"
    )
    assert actual == [(n, n if n <= paid else None) for n in range(1, 31)]


def test_restart_between_end_markers_loses_no_rows_and_records_late_arrivals(
    spark, make_shop, configure, tmp_path
):
    configure(
        "spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE_PROVIDER
    )
    payments = [{"order_id": day, "payment_date": f"2026-01-{day}"} for day in (20, 10)]
    shop = Store(spark, make_shop(stored_orders=DAILY_ORDERS, stored_payments=payments))
    orders_df = shop.read(ORDERS)
    payments_df = shop.read(PAYMENTS)
    root = Store.create(spark).root
    end_markers = {
        table: matching.build_end_marker(spark, table) for table in (ORDERS, PAYMENTS)
    }
    batches = [
        {ORDERS: orders_df.filter("id <= 20"), PAYMENTS: payments_df.filter("id = 1")},
        {PAYMENTS: payments_df.filter("id = 2").union(end_markers[PAYMENTS])},
        {ORDERS: orders_df.filter("id > 20").union(end_markers[ORDERS])},
    ]
    for batch in batches:
        for table, df in batch.items():
            df.write.parquet(str(tmp_path / table.name), "append")
        streams = (
            spark.readStream.schema(t.schema).parquet(str(tmp_path / t.name))
            for t in end_markers
        )
        writer = matching.match_orders_with_payments(*streams, Store(spark, root))
        writer.trigger(availableNow=True).start().awaitTermination()
    store = Store(spark, root)
    actual = collect_sorted_rows(store.read(matching.MATCHES), "order_id", "payment_id")
    assert actual == [(n, 1 if n == 20 else None) for n in range(1, 31)]
    assert collect_sorted_rows(store.read(matching.LATE_ARRIVALS)) == [
        ("payments", 2, at("2026-01-10"))
    ]


def test_batch_size_is_bounded_and_salt_count_grows_only_with_skew(
    spark, make_shop, monkeypatch
):
    monkeypatch.setattr("tillbook.streaming.replay._ROWS_PER_DELIVERY", 8)
    payments = [
        {"order_id": day, "payment_date": f"2026-01-{day}"} for day in (10, 10, 25)
    ]
    shop = make_shop(stored_orders=DAILY_ORDERS, stored_payments=payments)
    orders_df, payments_df = map(Store(spark, shop).read, (ORDERS, PAYMENTS))
    assert (
        estimate_batch_count(orders_df, payments_df),
        matching.estimate_salt_count(payments_df),
    ) == (4, 1)
    monkeypatch.setattr(matching, "_PAYMENTS_PER_SALT", 2)
    assert matching.estimate_salt_count(payments_df) == 2
    matches_df = streaming.stream_order_payment_match(spark, shop)
    assert_matches_sql(matches_df, sql.STREAM_ORDER_PAYMENT_MATCH, shop)
