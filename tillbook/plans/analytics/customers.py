"""Customer purchase behaviour and identity resolution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import micros_between, utc_day, utc_month, whole_seconds
from tillbook.functions.labels import is_not_cancelled
from tillbook.functions.money import round_to_cents, round_to_cents_or_zero
from tillbook.functions.text import normalised
from tillbook.operators.components import connected_components, link_by_shared_key
from tillbook.operators.joins import lookup, union_all
from tillbook.operators.ordered import (
    with_window_measures,
    number_rows,
    previous_row,
    sum_before,
)
from tillbook.plans.sales import read_orders_with_value
from tillbook.schema import CUSTOMERS
from tillbook.sources.feeds import FeedFolder
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Store

_MAX_SCORE = 5
_MIN_PHONE_DIGITS = 7


def compute_rfm_metrics(store: Store) -> DataFrame:
    """Return ``recency_days``, ``order_count`` and ``total_spend`` per purchasing customer.

    Recency is relative to the shop's latest non-cancelled order.
    """
    customers = materialize(
        read_orders_with_value(store)
        .filter(is_not_cancelled())
        .groupBy("customer_id")
        .agg(
            utc_day(F.max("order_date")).alias("last_day"),
            F.count("*").alias("order_count"),
            round_to_cents_or_zero(F.sum("net")).alias("total_spend"),
        )
    )
    recency = F.datediff(customers.agg(F.max("last_day")).scalar(), "last_day")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "order_count", "total_spend"
    )


def customer_rfm_scores(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Assign RFM scores of 1 to 5 by the share of purchasing customers who rank strictly lower."""
    rfm = compute_rfm_metrics(Store(spark, shop_dir))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": F.col("total_spend"),
    }
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    counts = (
        rfm.unpivot([], metric_cols, "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    counts = with_window_measures(
        counts, ["measure"], ["merit"], worse=sum_before(F.col("count"))
    )
    score = 1 + F.call_function("div", _MAX_SCORE * F.col("worse"), F.lit(rfm.count()))
    # The ranking reduces to one lower bound per metric and score: at most 15 values.
    bounds = counts.groupBy("measure", score.cast("int").alias("score"))
    bounds = (
        bounds.agg(F.min("merit").alias("least"))
        .agg(F.collect_list(F.struct("*")))
        .scalar()
    )

    def score_metric(name: str) -> Column:
        met = F.filter(
            "bands", lambda b: (b["measure"] == name) & (b["least"] <= metrics[name])
        )
        return F.array_max(met["score"]).alias(name)

    scores = map(score_metric, metrics)
    return rfm.withColumn("bands", bounds).select(*rfm.columns, *scores)


def customer_cohort_retention(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first order month."""
    # One row per customer and month, so the number of months bounds each window partition.
    monthly_activity = (
        read_orders_with_value(Store(spark, shop_dir))
        .filter(is_not_cancelled())
        .groupBy("customer_id", utc_month("order_date").alias("month"))
        .agg(F.sum("net").alias("net"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = monthly_activity.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"),
        round_to_cents_or_zero(F.sum("net")).alias("revenue"),
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def customer_order_sequence(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Compare each order with the same customer's previous order, excluding cancelled orders."""
    orders = read_orders_with_value(Store(spark, shop_dir)).filter(is_not_cancelled())
    sequenced = with_window_measures(
        orders.select("order_id", "customer_id", "order_date", "order_value"),
        ["customer_id"],
        ["order_date", "order_id"],
        earlier_orders=sum_before(F.lit(1)),
        previous=previous_row("order_id", "order_date", "order_value"),
    )
    return sequenced.select(
        "order_id",
        "customer_id",
        (F.col("earlier_orders") + 1).alias("order_no"),
        "order_value",
        F.col("previous.order_id").alias("previous_order_id"),
        whole_seconds(micros_between("previous.order_date", "order_date")).alias(
            "gap_seconds"
        ),
        round_to_cents(F.col("order_value") - F.col("previous.order_value")).alias(
            "value_change"
        ),
    )


def _build_contact_keys(customers: DataFrame, origin: str, id_column: str) -> DataFrame:
    """Build normalised email and phone match keys.

    The phone key is the digits before the first letter (an extension), without leading zeros.
    """
    email = normalised("email")
    digits = F.ltrim(F.regexp_replace("phone", "(?s)[A-Za-z].*|[^0-9]", ""), F.lit("0"))
    return customers.select(
        F.lit(origin).alias("origin"),
        F.col(id_column).alias("record_id"),
        F.when(email.contains("@"), email).alias("email"),
        F.when(F.length(digits) >= _MIN_PHONE_DIGITS, digits).alias("phone"),
    )


def customer_identity_clusters(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Cluster stored and feed customers that are transitively linked by email or phone.

    A cluster is identified by its first record: stored before feed, then lowest id or line number.
    """
    stored = _build_contact_keys(Store(spark, shop_dir).read(CUSTOMERS), "stored", "id")
    feed = _build_contact_keys(
        FeedFolder(spark, shop_dir).read(CUSTOMERS), "feed", "line_no"
    )
    records = number_rows(
        stored.union(feed), [F.col("origin") == "feed", "record_id"], "node"
    )
    edges = union_all(link_by_shared_key(records, key) for key in ("email", "phone"))
    non_root_nodes = connected_components(edges)
    clusters = records.join(
        non_root_nodes.groupBy("component").count(), F.col("node") == F.col("component")
    ).select(
        "component",
        F.col("origin").alias("first_origin"),
        F.col("record_id").alias("first_record_id"),
        "count",
    )
    members = records.join(non_root_nodes, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    return lookup(members, clusters, ["component"]).select(
        "origin",
        "record_id",
        F.coalesce("first_origin", "origin").alias("cluster_origin"),
        F.coalesce("first_record_id", "record_id").alias("cluster_record_id"),
        (F.zeroifnull("count") + 1).alias("cluster_size"),
    )
