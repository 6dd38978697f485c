"""Classifiers for order cancellation and product category."""

from datetime import UTC, datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import instant, utc_day, utc_hour
from tillbook.functions.labels import is_not_cancelled
from tillbook.plans.models.outputs import RunOutputs
from tillbook.plans.sales import read_orders_with_value
from tillbook.schema import CUSTOMERS, PRODUCTS
from tillbook.sources.feeds import FeedFolder
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Store

_SMOOTHING = 0.1


def _build_order_features(store: Store) -> DataFrame:
    """Build the cancellation label and features for each order.

    To avoid leakage, features use only data known at order time, and no other order's status.
    """
    accounts = store.read(CUSTOMERS).select(
        F.col("id").alias("customer_id"), "created_at"
    )
    account_age_days = F.greatest(
        F.datediff(utc_day("order_date"), utc_day("created_at")), F.lit(0)
    )
    orders = read_orders_with_value(store).join(accounts, "customer_id", "left")
    return orders.select(
        "order_id",
        "order_date",
        (~is_not_cancelled()).cast("double").alias("label"),
        F.log1p(F.greatest("order_value", F.lit(0))).alias("log_value"),
        F.log1p(F.zeroifnull("line_count")).alias("log_lines"),
        F.floor(utc_hour("order_date") / 3).alias("part_of_day"),
        F.floor(2 * F.log1p(account_age_days)).alias("account_age_band"),
    )


def _area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC, or None unless both classes are present.

    Risks are rounded to four decimal places to bound the window size.
    """
    risk_buckets = scored.groupBy(F.round("risk", 4).alias("level")).agg(
        F.count_if("cancelled").cast("double").alias("cancelled"),
        F.count_if(~F.col("cancelled")).cast("double").alias("kept"),
    )
    negatives_below = F.sum("kept").over(Window.orderBy("level")) - F.col("kept") / 2
    concordant_pairs = risk_buckets.withColumn(
        "wins", F.col("cancelled") * negatives_below
    )
    return concordant_pairs.agg(
        F.try_divide(F.sum("wins"), F.sum("cancelled") * F.sum("kept"))
    ).first()[0]


def predict_order_cancellation(
    spark: SparkSession,
    shop_dir: str,
    train_cutoff: datetime = datetime(2026, 4, 1, tzinfo=UTC),
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the cancellation risk of each order placed at or after ``train_cutoff``.

    Trains a logistic regression on earlier orders, and saves the model and its ROC AUC on the
    scored orders to ``output_dir``. With no training data, every risk is 0.5.
    """
    outputs = RunOutputs(spark, "order_cancellation", output_dir)
    orders = materialize(_build_order_features(Store(spark, shop_dir)))
    is_train = F.col("order_date") < instant(train_cutoff)
    train_df = orders.filter(is_train)
    test_df = orders.filter(~is_train)
    output_columns = ["order_id", F.col("label").cast("boolean").alias("cancelled")]
    if train_df.isEmpty():
        return test_df.select(*output_columns, F.lit(0.5).alias("risk"))

    categorical_columns = ["part_of_day", "account_age_band"]
    hasher = FeatureHasher(
        inputCols=["log_value", "log_lines", *categorical_columns],
        categoricalCols=categorical_columns,
        outputCol="features",
        numFeatures=2**12,
    )
    regression = LogisticRegression(family="binomial", regParam=1e-3, maxIter=30)
    model = outputs.save_model(Pipeline(stages=[hasher, regression]).fit(train_df))
    # Round off floating-point noise from the order in which partial sums merge during training.
    risk = F.round(vector_to_array(F.col("probability"))[1], 6).alias("risk")
    scored = outputs.save_table(
        "risks", model.transform(test_df).select(*output_columns, risk)
    )
    outputs.report_quality(area_under_roc=_area_under_roc(scored))
    return scored


def _fit_category_classifier(catalogue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit complement naive Bayes and return its category statistics and word gains as two tables.

    The rarer a word is in all other categories, the higher its weight for a category. The weight is
    the category's ``base``, shared by all words, plus a ``gain`` if the word occurs in the category.
    """
    tokens = catalogue.select("category", F.explode("words").alias("word"))
    counts = materialize(tokens.groupBy("category", "word").count())
    totals = materialize(
        counts.groupBy("word").agg((F.sum("count") + _SMOOTHING).alias("total"))
    )
    gain = F.log(F.col("total") / (F.col("total") - F.col("count"))).alias("gain")
    gains = counts.join(totals, "word").select("category", "word", gain)

    smoothed_total = (
        counts.agg(F.sum("count") + _SMOOTHING * F.count_distinct("word")).first()[0]
        or 1.0
    )
    category_stats = catalogue.groupBy("category").agg(
        F.count("*").alias("products"),
        F.log(smoothed_total - F.sum(F.size("words"))).alias("base"),
    )
    return category_stats, gains


def _predict_categories(
    feed_products: DataFrame, categories: DataFrame, gains: DataFrame
) -> DataFrame:
    """Return the ``predicted_category`` for each ``line_no`` with at least one word."""
    non_empty = feed_products.select(
        "line_no", "words", F.size("words").alias("length")
    ).filter("length > 0")
    matched = non_empty.select(
        "line_no", "length", F.explode("words").alias("word")
    ).join(gains, "word")
    # A category that matches none of a product's words can rank first only with the highest base.
    top_base_category = categories.orderBy(
        F.desc("base"), F.desc("products"), "category"
    ).first()["category"]
    fallback_candidates = non_empty.select(
        "line_no", "length", F.lit(top_base_category), F.lit(0.0)
    )
    # Decimal sums are order-independent, so ties are preserved.
    candidates = (
        matched.select("line_no", "length", "category", "gain")
        .union(fallback_candidates)
        .groupBy("line_no", "length", "category")
        .agg(F.sum(F.col("gain").cast("decimal(18,15)")).alias("gain"))
    )
    score = F.col("length") * F.col("base") + F.col("gain")
    best_category = F.min(F.struct(-score, -F.col("products"), "category"))["category"]
    return (
        candidates.join(categories, "category")
        .groupBy("line_no")
        .agg(best_category.alias("predicted_category"))
    )


def predict_product_category(
    spark: SparkSession, shop_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict an existing category for each feed product from its text using naive Bayes.

    The model is trained on all stored products, and its tables are saved to ``output_dir``. Ties and
    products without words resolve to the category with the most products, then by name. Predictions
    are null if the catalogue is empty.
    """
    # Deduplicate words per product so that a very long description does not dominate its category.
    # Model codes contain digits and never recur, so they are excluded.
    text = F.lower(F.concat_ws(" ", "title", "description"))
    words = F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"(?U)\b\p{L}++\b"), 0)
    ).alias("words")
    catalogue = materialize(
        Store(spark, shop_dir).read(PRODUCTS).select(words, "category")
    )
    feed = FeedFolder(spark, shop_dir).read(PRODUCTS)
    feed_products = materialize(
        feed.select("line_no", F.col("category").alias("feed_category"), words)
    )
    if catalogue.isEmpty():
        return feed_products.drop("words").withColumn(
            "predicted_category", F.lit(None).cast("string")
        )

    outputs = RunOutputs(spark, "product_category", output_dir)
    categories, gains = _fit_category_classifier(catalogue)
    categories = outputs.save_table("model/categories", categories)
    predictions = _predict_categories(
        feed_products, categories, outputs.save_table("model/words", gains)
    )
    largest_category = categories.orderBy(F.desc("products"), "category").first()[
        "category"
    ]
    return (
        feed_products.drop("words")
        .join(predictions, "line_no", "left")
        .fillna(largest_category, ["predicted_category"])
    )
