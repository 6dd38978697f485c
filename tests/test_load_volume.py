"""How much a load shuffles and writes. The feed rows are made up for the tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tillbook.operators.constraints import check_references, check_uniqueness
from tillbook.plans.loading.rejects import build_reject_rows
from tillbook.plans.loading.run import (
    TRIAL_LOAD_TIME,
    check_feed,
    decide_feed,
    drop_unused_raw_numbers,
)
from tillbook.plans.loading.trials import land_feeds
from tillbook.schema import CUSTOMERS, ORDER_ITEMS, ORDERS
from tillbook.sources.feeds import FeedFolder
from tillbook.sources.files import get_size_bytes
from tillbook.sources.store import Store

LINES = 5000


@pytest.fixture
def delivery(make_shop):
    """Create a shop whose order items feed ends with a duplicate of its first item."""
    return make_shop(
        order_items_raw=[{"order_id": n % LINES} for n in range(LINES + 1)]
    )


@pytest.fixture
def checked(spark, delivery):
    return check_feed(
        ORDER_ITEMS, FeedFolder(spark, delivery).read(ORDER_ITEMS), TRIAL_LOAD_TIME
    )


def max_shuffle_records(df):
    """Return the maximum records written by any one shuffle. ``df`` must have run with AQE off."""

    def iter_shuffle_counts(node):
        metrics = node.metrics()
        children = node.children()
        if metrics.contains("shuffleRecordsWritten"):
            yield metrics.apply("shuffleRecordsWritten").value()
        for n in range(children.size()):
            yield from iter_shuffle_counts(children.apply(n))

    return max(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


def test_validated_feed_line_numbers_compress_to_under_one_byte_per_row(checked):
    file_metadata = map(pq.read_metadata, checked.inputFiles())
    column_index = checked.columns.index("line_no")
    row_groups = (
        metadata.row_group(n)
        for metadata in file_metadata
        for n in range(metadata.num_row_groups)
    )
    assert (
        0
        < sum(group.column(column_index).total_compressed_size for group in row_groups)
        < LINES
    )


def test_stored_sequential_ids_compress_to_under_one_byte_per_row(spark):
    store = Store.create(spark)
    store.commit(append={"ids": spark.range(100_000, numPartitions=1)})
    assert store.read("ids").distinct().count() == 100_000
    assert get_size_bytes(spark, *store.folders("ids")) < 100_000


def test_raw_values_are_shuffled_only_for_rejected_rows(
    checked, frame, configure, like_a_cluster
):
    configure("spark.sql.adaptive.enabled", "false")
    schema = "line_no bigint, outcome string, reason string, misfit string"
    rejects_df = build_reject_rows(
        checked, frame(schema, [(9, "rejected", "orphan_order", None)]), ORDER_ITEMS
    )
    assert [(row.line_no, row.order_id) for row in rejects_df.collect()] == [(9, "8")]
    assert max_shuffle_records(rejects_df) == 1


def test_landed_feeds_are_compressed_and_preserve_row_count(spark, delivery):
    landing_dir = land_feeds(spark, delivery, ORDER_ITEMS)
    assert {path.suffix for path in Path(landing_dir).rglob("part-*")} == {".gz"}
    assert FeedFolder(spark, landing_dir).read(ORDER_ITEMS).count() == LINES + 1


def test_deduplication_shuffles_only_rows_with_duplicate_keys(
    spark, checked, configure, like_a_cluster
):
    configure("spark.sql.adaptive.enabled", "false")
    id_map_df = spark.range(LINES).selectExpr("id AS raw_id", "id AS stored_id")
    outcomes_df = decide_feed(
        ORDER_ITEMS, checked, Store.create(spark), lambda _: id_map_df
    )
    rejected = [
        (row.line_no, row.reason) for row in outcomes_df.collect() if row.reason
    ]
    assert rejected == [(LINES + 1, "duplicate_item")]
    assert max_shuffle_records(outcomes_df) < 10


def test_raw_numeric_columns_are_dropped_after_validation(checked):
    dropped = set(checked.columns) - set(
        drop_unused_raw_numbers(ORDER_ITEMS, checked).columns
    )
    assert dropped == {"sent_quantity", "sent_unit_price", "sent_discount_percentage"}


def test_id_constraint_checks_use_bitmaps(spark, frame, configure, like_a_cluster):
    configure("spark.sql.adaptive.enabled", "false")
    ids_df = spark.range(-LINES, LINES).union(
        frame("id bigint", [(-1,), (63,), (63,), (None,)])
    )
    orders_df = ids_df.selectExpr("id", "id AS customer_id")
    uniqueness_report_df = check_uniqueness({ORDERS: orders_df})
    assert [row.broken_rows for row in uniqueness_report_df.collect()] == [3]
    assert max_shuffle_records(uniqueness_report_df) < LINES / 10
    for customers_df, orphan_count in (
        (ids_df, 0),
        (ids_df.filter("id NOT IN (-64, 63)"), 4),
    ):
        reference_report_df = check_references(
            {CUSTOMERS: customers_df, ORDERS: orders_df}
        )
        assert [row.broken_rows for row in reference_report_df.collect()] == [
            orphan_count
        ]
