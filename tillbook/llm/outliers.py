"""Robust distances from minimum-covariance-determinant estimates, for any number of groups.

The concentration steps follow Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum
Covariance Determinant Estimator" (1999), initialised at the median. Each step is one aggregation of
moments by group and distance bin, so groups of any size are partially aggregated before the shuffle
and no estimates are collected to the driver.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.frames import alias_columns, materialise, unwrap_row, wrap_row
from tillbook.llm.prefix_sums import sum_before
from tillbook.operators.joins import lookup

# Features are rounded to thousandths and summed as integers to keep results deterministic.
_SCALE = 1000
_BANDS_PER_DOUBLING = 32
_MAX_STEPS = 20
# Stop iterating once no group's log-determinant decreases by more than this.
_CONVERGENCE_TOLERANCE = 0.01
_INLIER_LEVEL = 0.975


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at ``value`` for ``dof`` degrees of freedom."""
    half = value / 2
    base_term = math.erf(math.sqrt(half)) if dof % 2 else 1.0
    shapes = (k / 2 for k in range(dof % 2, dof, 2))
    return base_term - math.exp(-half) * sum(
        half**shape / math.gamma(shape + 1) for shape in shapes
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Find the chi-square quantile at ``probability`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _consistency_factor(support: float, n_features: int) -> float:
    """Return the covariance correction for a Gaussian trimmed to its central ``support`` fraction."""
    return support / chi_square_cdf(
        chi_square_quantile(support, n_features), n_features + 2
    )


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Return the inverse and ``log_det`` of a positive definite matrix stored in row-major order."""

    def eliminate(state: Column, k: Column) -> Column:
        cells = state["precision"]
        pivot = F.get(cells, k * size + k)

        def update_cell(value: Column, index: Column) -> Column:
            i, j = (index / size).cast("int"), index % size
            reduced_value = (
                value - F.get(cells, i * size + k) * F.get(cells, k * size + j) / pivot
            )
            pivot_row_value = F.when(j == k, 1.0).otherwise(value) / pivot
            return (
                F.when(i == k, pivot_row_value)
                .when(j == k, -value / pivot)
                .otherwise(reduced_value)
            )

        log_det = state["log_det"] + F.log(pivot)
        return F.struct(
            *alias_columns(precision=F.transform(cells, update_cell), log_det=log_det)
        )

    initial_state = F.struct(*alias_columns(precision=matrix, log_det=F.lit(0.0)))
    return F.aggregate(F.lit(list(range(size))), initial_state, eliminate)


def _squared_distance(n_features: int) -> Column:
    """Return the squared Mahalanobis distance of the row's ``point`` from its ``centre``."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * n_features + j}]"
        f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(n_features), 2)
    )
    return F.expr(" + ".join(terms))


def _moments(n_features: int) -> dict[str, str]:
    """Return the SQL expressions whose sums determine the count, means and covariance."""
    pairs = combinations_with_replacement(range(n_features), 2)
    sums = {f"sum_{i}": f"point[{i}]" for i in range(n_features)}
    return {
        "n": "1",
        **sums,
        **{f"sum_{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs},
    }


def _estimate(sums: DataFrame, support: float, ridge: Sequence[float]) -> DataFrame:
    """Estimate each stratum's centre and precision from moments of its central ``support`` fraction."""
    n_features = len(ridge)
    correction = _consistency_factor(support, n_features)
    covariance_terms = (
        f"(sum_{min(i, j)}_{max(i, j)} / n - sum_{i} / n * sum_{j} / n) * {correction}D"
        f" + {ridge[i] if i == j else 0}D"
        for i, j in product(range(n_features), repeat=2)
    )
    centre = F.array(*(F.col(f"sum_{i}") / F.col("n") for i in range(n_features)))
    inverse = _invert_matrix(
        F.expr(f"array({', '.join(covariance_terms)})"), n_features
    )
    estimates = sums.select("stratum", *alias_columns(centre=centre, scatter=inverse))
    return materialise(estimates.select("stratum", "centre", "scatter.*"))


def _concentration_step(
    points: DataFrame, estimates: DataFrame, support: float, ridge: Sequence[float]
) -> DataFrame:
    """Refit on the nearest ``support`` fraction of points, weighting the boundary bin proportionally."""
    moments = _moments(len(ridge))
    distance_bin = F.floor(
        F.log2(1 + _squared_distance(len(ridge))) * _BANDS_PER_DOUBLING
    ).alias("band")
    bins = (
        points.join(estimates, "stratum")
        .groupBy("stratum", distance_bin)
        .agg(*(F.expr(f"sum({term}) AS {name}") for name, term in moments.items()))
    )
    window = Window.partitionBy("stratum")
    remaining_quota = support * F.sum("n").over(window) - sum_before(
        "n", window.orderBy("band")
    )
    nearest = bins.withColumn(
        "part", F.least(remaining_quota / F.col("n"), F.lit(1.0))
    ).filter("part > 0")
    sums = nearest.groupBy("stratum").agg(
        *(F.expr(f"sum(part * {m}) AS {m}") for m in moments)
    )
    return _estimate(sums, support, ridge)


def _reweight(
    points: DataFrame, estimates: DataFrame, ridge: Sequence[float]
) -> DataFrame:
    """Refit on all points that the raw estimate classifies as inliers."""
    n_features = len(ridge)
    is_inlier = _squared_distance(n_features) <= chi_square_quantile(
        _INLIER_LEVEL, n_features
    )
    sums = (
        F.expr(f"sum({term}) AS {name}") for name, term in _moments(n_features).items()
    )
    inliers = points.join(estimates, "stratum").filter(is_inlier)
    return _estimate(inliers.groupBy("stratum").agg(*sums), _INLIER_LEVEL, ridge)


def _fit(points: DataFrame, support: float, ridge: Sequence[float]) -> DataFrame:
    """Fit a ``centre`` and a ``precision`` matrix for each ``stratum`` of points."""
    n_features = len(ridge)
    # The median aggregate stores one count per distinct value; rounding keeps the cardinality low.
    medians = F.array(*(F.median(F.col("point")[i]) for i in range(n_features)))
    initial_precision = [
        (i == j) / ridge[i] for i, j in product(range(n_features), repeat=2)
    ]
    initial_estimate = alias_columns(
        centre=medians, precision=F.lit(initial_precision), log_det=F.lit(math.inf)
    )
    estimates = materialise(points.groupBy("stratum").agg(*initial_estimate))
    for _ in range(_MAX_STEPS):
        previous = estimates.select("stratum", F.col("log_det").alias("earlier"))
        estimates = _concentration_step(points, estimates, support, ridge)
        has_improved = F.col("log_det") < F.col("earlier") - _CONVERGENCE_TOLERANCE
        if estimates.join(previous, "stratum").filter(has_improved).isEmpty():
            break
    return _reweight(points, estimates, ridge)


def with_robust_distance(
    rows: DataFrame,
    features: Sequence[tuple[Column, float]],
    group_columns: Sequence[str],
    *,
    support: float = 0.6,
    min_points: int = 30,
) -> DataFrame:
    """Add ``distance``, the robust Mahalanobis distance of each row's features from its group's centre.

    Args:
        features: Pairs of a column of moderate range and a positive tolerance. The tolerance
            regularises the covariance, so a near-constant feature cannot cause infinite distances.
        group_columns: The grouping columns, coarsest first; null is treated as a value. A group with
            fewer than ``min_points`` distinct vectors falls back to its parent group, and finally
            to the whole dataset. If that is also too small, its distances are null.
        support: The fraction of each group, at least 0.5, whose covariance determinant is minimised.

    Feature vectors are deduplicated so that duplicates cannot dominate the fit. Rows with a null
    feature are excluded from the fit and get a null distance.
    """
    if not 0.5 <= support <= 1:
        raise ValueError("The support must lie between a half and 1.")
    vector = F.array(*(F.round(value * _SCALE).cast("bigint") for value, _ in features))
    labels = [F.col(name).cast("string") for name in group_columns]
    strata = (
        F.to_json(F.array(F.lit(""), *labels[:depth]))
        for depth in range(len(labels) + 1)
    )
    wrapped = wrap_row(rows, point=vector, strata=F.array(*strata))

    complete_rows = wrapped.filter(F.forall("point", lambda value: value.isNotNull()))
    points = materialise(
        complete_rows.select(F.explode("strata").alias("stratum"), "point").distinct()
    )
    eligible_strata = (
        points.groupBy("stratum").count().filter(F.col("count") >= min_points)
    )
    groups = wrapped.select("strata").distinct()
    selected_strata = materialise(
        groups.select("strata", F.posexplode("strata").alias("depth", "stratum"))
        .join(eligible_strata, "stratum")
        .groupBy("strata")
        .agg(F.max_by("stratum", "depth").alias("stratum"))
    )
    ridge = [(tolerance * _SCALE) ** 2 for _, tolerance in features]
    estimates = _fit(
        materialise(points.join(selected_strata, "stratum", "semi")), support, ridge
    )
    with_estimates = lookup(
        wrapped, materialise(selected_strata.join(estimates, "stratum")), ["strata"]
    )
    distance = F.sqrt(F.abs(_squared_distance(len(features))))
    return unwrap_row(with_estimates.withColumn("distance", distance), "distance")
