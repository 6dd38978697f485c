"""Anomaly detection for payments that pass validation.

A value is an outlier if it is far from its peer group's median and few peers have similar values.
Distance alone would flag a secondary mode, such as monthly instalments, and rarity alone would
flag the tail of every mode.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import MICROS_PER_SECOND, micros_between
from tillbook.operators.joins import lookup
from tillbook.plans.models.outputs import RunOutputs
from tillbook.plans.sales import read_orders_with_value
from tillbook.schema import PAYMENT_METHODS, PAYMENTS
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Store

_BIN_KEY = ["aspect", "peers", "bin"]

# Values are natural logarithms, so ten bins span a factor of e.
_BINS_PER_UNIT = 10
_NEARBY_BINS = 10
# Added to the spread so that one dominant value does not make every other value an outlier.
_MIN_SPREAD_BINS = 3
# Converts a median absolute deviation (MAD) to a standard deviation, assuming normality.
_MAD_SCALE_FACTOR = 1.4826
# Spacing between the encoded values of boolean and categorical features.
_METHOD_BIN_SPACING = 100


def _binned_features() -> Column:
    """Return an array with the name, peer group and histogram bin of each payment feature."""
    amount = F.col("amount").cast("double")
    delay_minutes = F.col("delay_seconds") / 60
    all_payments = F.lit("all")
    method = F.col("method")
    method_index = F.array_position(F.lit([*PAYMENT_METHODS]), method)
    features = {
        "amount": (all_payments, F.log(amount)),
        "before_order": (
            all_payments,
            _METHOD_BIN_SPACING * (delay_minutes < 0).cast("int"),
        ),
        "method": (
            F.floor(F.log10(amount)).cast("string"),
            _METHOD_BIN_SPACING * method_index,
        ),
        "share_of_order": (all_payments, F.log(F.try_divide(amount, "order_value"))),
        "timing": (method, F.signum(delay_minutes) * F.log1p(F.abs(delay_minutes))),
        "worthless_order": (
            all_payments,
            _METHOD_BIN_SPACING * (F.col("order_value") == 0).cast("int"),
        ),
    }

    def build_bin_key(feature: str, peer_group: Column, value: Column) -> Column:
        fields = (
            F.lit(feature),
            peer_group,
            F.round(value * _BINS_PER_UNIT).cast("int"),
        )
        return F.struct(*(field.alias(name) for field, name in zip(fields, _BIN_KEY)))

    return F.array(
        *(build_bin_key(feature, *spec) for feature, spec in features.items())
    )


def _fit_bin_statistics(features: DataFrame) -> DataFrame:
    """Compute each bin's ``distance`` from the median and ``rarity`` (share of other peers nearby).

    Payment methods are unordered, so a method's distance is the log2 ratio of the most common
    method's count to its own. The windows run only over histograms of a few hundred rows each.
    """
    peer_window = Window.partitionBy("aspect", "peers")
    count = F.col("count")

    def weighted_median(column: str) -> Column:
        return F.percentile(column, 0.5, count).over(peer_window)

    robust_z_score = F.col("gap") / (
        _MAD_SCALE_FACTOR * weighted_median("gap") + _MIN_SPREAD_BINS
    )
    log_count_ratio = F.log2(F.max(count).over(peer_window) / count)
    nearby_count = F.sum(count).over(
        peer_window.orderBy("bin").rangeBetween(-_NEARBY_BINS, _NEARBY_BINS)
    )
    bins = features.dropna(subset=_BIN_KEY).groupBy(*_BIN_KEY).count()
    return bins.withColumn("gap", F.abs(F.col("bin") - weighted_median("bin"))).select(
        *bins.columns,
        F.when(F.col("aspect") == "method", log_count_ratio)
        .otherwise(robust_z_score)
        .alias("distance"),
        F.try_divide(nearby_count - 1, F.sum(count).over(peer_window) - 1).alias(
            "rarity"
        ),
    )


def unusual_payments(
    spark: SparkSession,
    shop_dir: str,
    distance_threshold: float = 5.0,
    rarity_threshold: float = 0.05,
    output_dir: str | None = None,
) -> DataFrame:
    """Return payments that are outliers in amount, method, share of order value or timing.

    Payments made before the order, or for a zero-value order, are also flagged unless common.
    ``odd_in`` lists the features whose ``distance``, in robust standard deviations, is above
    ``distance_threshold`` and whose ``rarity`` is below ``rarity_threshold``. The fitted
    histograms are saved to ``output_dir``.
    """
    store = Store(spark, shop_dir)
    delay = micros_between("order_date", "payment_date") / MICROS_PER_SECOND
    payments = materialize(
        lookup(
            store.read(PAYMENTS), read_orders_with_value(store), ["order_id"]
        ).select(
            F.col("id").alias("payment_id"),
            "order_id",
            "amount",
            "payment_date",
            "method",
            "order_value",
            delay.alias("delay_seconds"),
        )
    )
    features = payments.select("*", F.inline(_binned_features()))
    outputs = RunOutputs(spark, "unusual_payments", output_dir)
    histograms = outputs.save_table("histograms", _fit_bin_statistics(features))
    is_outlier = (F.col("distance") > distance_threshold) & (
        F.col("rarity") < rarity_threshold
    )
    return (
        lookup(features, histograms.filter(is_outlier), _BIN_KEY, "inner")
        .groupBy(*payments.columns)
        .agg(
            F.array_join(F.sort_array(F.collect_set("aspect")), ",").alias("odd_in"),
            F.max("distance").alias("distance"),
            F.min("rarity").alias("rarity"),
        )
    )
