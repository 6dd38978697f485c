"""Product recommendations based on customer category affinity and product popularity."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import instant
from tillbook.operators.joins import lookup, repartition_for_fanout, union_all
from tillbook.operators.ordered import with_window_measures, top_n_per_group, sum_before
from tillbook.plans.models.outputs import RunOutputs
from tillbook.plans.sales import read_active_order_lines, with_product_columns
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Store

# Smoothing prior: the global category distribution weighs as much as this many purchased products.
_PRIOR_PRODUCTS = 4
_RANKS_PER_ROW = 1_000


def _generate_candidates(purchases: DataFrame, top_n: int) -> DataFrame:
    """Return unpurchased candidate products guaranteed to include each customer's best ``top_n``.

    Products are ranked by buyer count within each category and overall (null ``shelf``). If a
    customer has bought k products in a ranking, its first k + top_n entries include ``top_n`` new
    ones, which no lower entry can outscore. The cost is therefore linear in the purchase history.
    """
    exploded = purchases.withColumn(
        "shelf", F.explode(F.array("category", F.lit(None)))
    )
    products = exploded.groupBy("shelf", "category", "product_id").agg(
        F.count("*").alias("buyers"), (-F.count("*")).alias("best_first")
    )
    rank = sum_before(F.lit(1))
    ranked_products = with_window_measures(
        products, ["shelf"], ["best_first", "product_id"], rank=rank
    )
    max_ranks = exploded.groupBy("customer_id", "shelf").agg(
        (F.count("*") + top_n - 1).alias("last")
    )
    block_starts = F.explode(F.sequence(F.lit(0), "last", F.lit(_RANKS_PER_ROW)))
    block_ranks = F.explode(
        F.sequence("first", F.least(F.col("first") + _RANKS_PER_ROW - 1, "last"))
    )
    ranks = repartition_for_fanout(
        max_ranks.withColumn("first", block_starts)
    ).withColumn("rank", block_ranks)
    return (
        lookup(ranks, ranked_products, ["shelf", "rank"], "inner")
        .select("customer_id", "product_id", "category", "buyers")
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .distinct()
    )


def _score_candidates(candidates: DataFrame, purchases: DataFrame) -> DataFrame:
    """Score by the customer's smoothed category share times the product's share of that category."""
    customer_counts = purchases.groupBy("customer_id", "category").agg(
        F.count("*").alias("own")
    )
    category_counts = purchases.groupBy("category").agg(F.count("*").alias("sold"))
    total_purchases = purchases.agg(F.count("*")).scalar()
    affinity = F.zeroifnull("own") / F.col("sold") + _PRIOR_PRODUCTS / total_purchases
    joined = lookup(
        lookup(candidates, customer_counts, ["customer_id", "category"]),
        category_counts,
        ["category"],
    )
    score = affinity * F.col("buyers")
    return joined.select("customer_id", "product_id", "buyers", score.alias("score"))


def recommend_products(
    spark: SparkSession,
    shop_dir: str,
    train_cutoff: datetime = datetime(2026, 4, 1, tzinfo=UTC),
    top_n: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend to each customer ``top_n`` products they had not bought before ``train_cutoff``.

    The recommendations are saved to ``output_dir``, with their hit count against later purchases
    and that of a popularity baseline.
    """
    outputs = RunOutputs(spark, "recommendations", output_dir)
    store = Store(spark, shop_dir)
    purchase_key = ["customer_id", "product_id"]
    lines = read_active_order_lines(store, "customer_id", "order_date")
    is_train = F.col("order_date") < instant(train_cutoff)
    train_df = lines.filter(is_train).select(*purchase_key).distinct()
    purchases = materialize(with_product_columns(train_df, store, "category"))
    scored = materialize(
        _score_candidates(_generate_candidates(purchases, top_n), purchases)
    )

    def select_top_by(score_column: str) -> DataFrame:
        top_products = top_n_per_group(
            scored, ["customer_id"], [F.desc(score_column), "product_id"], top_n
        )
        return top_products.select("customer_id", "place", "product_id")

    recommended = outputs.save_table("recommendations", select_top_by("score"))
    rankings = {"hits": recommended, "baseline_hits": select_top_by("buyers")}
    all_recommendations = union_all(
        df.withColumn("list", F.lit(name)) for name, df in rankings.items()
    )
    matched = all_recommendations.join(
        lines.filter(~is_train).select(*purchase_key).distinct(), purchase_key
    )
    hits = matched.agg(
        *(F.count_if(F.col("list") == name).alias(name) for name in rankings)
    )
    outputs.report_quality(**hits.first().asDict())
    return recommended
