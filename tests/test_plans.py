"""Tests for the query plan properties that let jobs scale to large and skewed data."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.shops import at
from tillbook.operators.baskets import page_rank, filter_multi_item_baskets
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import with_window_measures, running_count, sum_before
from tillbook.plans import analytics, audits, reports
from tillbook.plans.exchange.generator import FeedRecipe, generate_tables
from tillbook.plans.reports.published import sales_facts
from tillbook.sources.key_index import KeyIndex
from tillbook.sources.store import Store

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def test_revenue_prunes_columns_and_pushes_down_status_filter(spark, shop, plan_of):
    plan = plan_of(reports.revenue_by_category(spark, shop))
    assert "Not(EqualTo(status,cancelled))" in plan
    assert "ReadSchema: struct<id:bigint,status:string>" in plan
    assert "ReadSchema: struct<id:bigint,category:string>" in plan


def test_single_month_sales_facts_push_down_date_and_order_id_filters(
    spark, shop, plan_of, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_of(sales_facts(Store(spark, shop), [date(2026, 3, 1)]))
    assert re.search(r"PushedFilters: \[[^]]*LessThan\(order_date,", plan)
    assert re.search(r"PushedFilters: \[[^]]*LessThanOrEqual\(order_id,", plan)


@pytest.mark.parametrize(("key", "batch_size"), [("id", 20_000), ("email", 2)])
def test_index_scan_is_pruned_for_small_batch(spark, key, batch_size):
    def generate_keys(count):
        return spark.range(count).withColumn(
            "email", F.sha2(F.col("id").cast("string"), 256)
        )

    index = KeyIndex(Store.create(spark), "keys", key)
    index.store.commit(append=index.entries(generate_keys(400_000)))
    candidates_df = index.near(generate_keys(batch_size))
    assert set(range(batch_size)) <= {row.id for row in candidates_df.collect()}
    scan = candidates_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 50_000


def test_rankings_apply_limit_before_shuffle(spark, shop, plan_of):
    assert "rangepartitioning" not in plan_of(reports.top_customers(spark, shop))
    plan = plan_of(reports.top_products_by_category_month(spark, shop))
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        reports.revenue_by_category,
        reports.top_customers,
        reports.monthly_revenue,
        reports.weekly_sales,
        reports.daily_category_trend,
        reports.discount_rollup,
        reports.revenue_by_region,
        audits.audit_feed_values,
        audits.audit_feed_references,
        audits.parse_addresses,
        analytics.payment_reconciliation,
        analytics.stock_cover,
    ],
)
def test_jobs_avoid_forced_broadcasts_python_udfs_and_cross_joins(
    spark, shop, plan_of, job
):
    assert not re.search("Broadcast|Cartesian|EvalPython", plan_of(job(spark, shop)))


def test_feeds_are_generated_without_a_shuffle(spark, plan_of):
    config = FeedRecipe(range(10**8), range(10**6), range(10**10), end=at("2027-01-01"))
    for df in generate_tables(spark, config).values():
        assert "Exchange" not in plan_of(df)


@pytest.fixture
def hot_rows(spark, configure):
    """Return a skewed DataFrame of 90,000 rows, a third of which share one key."""
    configure("spark.sql.shuffle.partitions", "32")
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    return spark.range(90_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("value")
    )


def max_rows_per_task(df):
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def test_window_measures_split_skewed_key_across_partitions(hot_rows):
    assert (
        max_rows_per_task(
            with_window_measures(hot_rows, ["key"], ["value"], n=sum_before(F.lit(1)))
        )
        < 4_500
    )


def test_lookup_splits_skewed_key_across_partitions(hot_rows, configure):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    assert (
        max_rows_per_task(lookup(hot_rows, hot_rows.groupBy("key").count(), ["key"]))
        < 9_000
    )


def test_running_count_avoids_joins_and_shuffles_only_subtotals_to_one_partition(
    spark, plan_of
):
    df = spark.range(100).withColumn("payload", F.uuid())
    plan = plan_of(running_count(df, "id", "number"))
    assert plan.count("Exchange SinglePartition") == 1
    assert re.search(r"Exchange SinglePartition.*\n.*HashAggregate", plan)
    assert "Join" not in plan


def test_discount_rollup_does_not_aggregate_by_order_id(
    spark, make_shop, plan_of, monkeypatch
):
    monkeypatch.setattr("tillbook.plans.reports.trends._LINES_PER_TASK", 2)
    order_items = [{"order_id": n // 3 + 1, "product_id": n % 3 + 1} for n in range(30)]
    products = [{"brand": None}, {"brand": None}, {"brand": "Acme"}]
    shop = make_shop(
        stored_orders=[{}] * 10,
        stored_order_items=order_items,
        stored_products=products,
    )
    rollup_df = reports.discount_rollup(spark, shop)
    plan = plan_of(rollup_df)
    assert not re.search(r"Aggregate\(keys?=\[order_id", plan)
    assert re.search(r"hashpartitioning\(order_id#\w+, 15\)", plan)
    actual = sorted(
        (row.grain, row.order_count, row.units) for row in rollup_df.collect()
    )
    assert actual == [
        ("brand", 10, 10),
        ("brand", 10, 20),
        ("category", 10, 30),
        ("total", 10, 30),
    ]


def test_page_rank_preaggregates_small_baskets_into_edges(frame):
    baskets_df = frame(
        "basket bigint, item bigint", [(n, item) for n in range(500) for item in (1, 2)]
    )
    multi_item_df = filter_multi_item_baskets(baskets_df)
    ranked_df = page_rank(multi_item_df, 1)
    assert dict(ranked_df.collect()) == pytest.approx({1: 0.5, 2: 0.5})
    assert sum(pq.read_metadata(path).num_rows for path in ranked_df.inputFiles()) < 10
