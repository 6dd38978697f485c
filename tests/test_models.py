"""Tests for model quality on held-out data and model behaviour on edge-case datasets."""

import json
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.comparing import connect_duckdb, collect_sorted_rows
from tests.shops import at, edge_case_tables, read_rows
from tillbook.plans import models
from tillbook.plans.reports.sql import SALES

CUT_OFF = at("2026-04-01T00:00:00")


def quality(folder):
    return json.loads((folder / "quality.json").read_text())


def test_cancellation_model_meets_auc_threshold_on_holdout(spark, large_shop, tmp_path):
    scored_df = models.predict_order_cancellation(
        spark, large_shop, output_dir=str(tmp_path)
    )
    ids, cancelled, risk = map(np.array, zip(*collect_sorted_rows(scored_df)))
    orders = read_rows(large_shop, "stored_orders")
    labels = {
        o["id"]: o["status"] == "cancelled"
        for o in orders
        if o["order_date"] >= CUT_OFF
    }
    assert dict(zip(ids, cancelled)) == labels
    auc = (np.sign(risk[cancelled, None] - risk[~cancelled]).mean() + 1) / 2
    assert auc >= 0.65
    assert quality(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=1e-3)
    assert (tmp_path / "model").is_dir()


def test_holdout_labels_do_not_leak_into_cancellation_risk(
    spark, awkward_shop, make_shop
):
    tables = edge_case_tables()
    for order in tables["stored_orders"]:
        if order["order_date"] >= CUT_OFF:
            order["status"] = (
                "pending" if order["status"] == "cancelled" else "cancelled"
            )
    before, after = (
        collect_sorted_rows(
            models.predict_order_cancellation(spark, shop), "order_id", "risk"
        )
        for shop in (awkward_shop, make_shop(**tables))
    )
    assert before == after
    assert all(0 <= risk <= 1 for _, risk in before)


def test_category_model_meets_accuracy_threshold_on_unseen_products(spark, shop):
    stored = read_rows(shop, "stored_products")
    feed = read_rows(shop, "products_raw")
    titles = {p["title"].strip() for p in stored}
    categories = {p["category"] for p in stored}
    predictions_df = models.predict_product_category(spark, shop)
    predicted = dict(
        collect_sorted_rows(predictions_df, "line_no", "predicted_category")
    )
    assert len(predicted) == len(feed)
    assert set(predicted.values()) <= categories
    labelled = [p for p in feed if p["category"] in categories]
    unseen = [p for p in labelled if (p["title"] or "").strip() not in titles]
    assert np.mean([predicted[p["line_no"]] == p["category"] for p in unseen]) >= 0.55


def test_category_model_can_predict_every_class_at_high_cardinality(spark, make_shop):
    names = [
        "".join(chr(ord("a") + int(digit)) for digit in f"{n:04}") for n in range(1100)
    ]
    shop = make_shop(
        stored_products=[
            {"title": name, "category": name} for name in [*names, names[7]]
        ],
        products_raw=[
            {"title": title, "description": None} for title in [*names, "123"]
        ],
    )
    predictions = collect_sorted_rows(
        models.predict_product_category(spark, shop), "line_no", "predicted_category"
    )
    assert [category for _, category in predictions] == [*names, names[7]]


def recommendations_and_purchases(spark, shop_dir, output_dir):
    """Return recommendations, training purchases and holdout purchases, keyed by customer.

    Also assert that each customer is recommended ten products they have not bought before,
    or all such products if there are fewer than ten.
    """
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    purchases = connect_duckdb(shop_dir).sql(
        f"{SALES} SELECT customer_id, product_id, sales_day FROM sales"
    )
    for customer, product, day in purchases.fetchall():
        (history if day < CUT_OFF.date() else holdout)[customer].add(product)
    recommendations_df = models.recommend_products(
        spark, shop_dir, output_dir=str(output_dir)
    )
    for customer, rank, product in collect_sorted_rows(recommendations_df):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    sold_products = set().union(*history.values())
    assert recommendations.keys() <= history.keys()
    for customer, purchased in history.items():
        candidates = sold_products - purchased
        assert (
            len(recommendations[customer])
            == len(candidates & set(recommendations[customer]))
            == min(10, len(candidates))
        )
    return recommendations, history, holdout


def test_recommendations_outperform_popularity_baseline(spark, shop, tmp_path):
    recommendations, history, holdout = recommendations_and_purchases(
        spark, shop, tmp_path
    )
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = sum(
        len(holdout[customer] & set(recommendations[customer])) for customer in history
    )
    baseline_hits = sum(
        len(
            holdout[customer]
            & set([product for product in popular if product not in purchased][:10])
        )
        for customer, purchased in history.items()
    )
    assert hits > baseline_hits
    assert quality(tmp_path) == {"hits": hits, "baseline_hits": baseline_hits}


def test_recommends_remaining_products_when_few_are_unpurchased(
    spark, make_shop, tmp_path
):
    pairs = [*((1, product) for product in range(1, 1199)), (2, 1199), (2, 1200)]
    shop = make_shop(
        stored_products=[{"category": f"shelf {n // 1199}"} for n in range(1200)],
        stored_orders=[{"customer_id": 1}, {"customer_id": 2}],
        stored_order_items=[
            {"order_id": order, "product_id": product} for order, product in pairs
        ],
    )
    recommendations, _, _ = recommendations_and_purchases(spark, shop, tmp_path)
    assert recommendations[1] == [1199, 1200]


def test_segments_have_low_within_cluster_variance(spark, shop, tmp_path):
    rows = np.array(
        collect_sorted_rows(
            models.customer_segments(spark, shop, output_dir=str(tmp_path))
        ),
        float,
    )
    features, segments = np.log1p(rows[:, 1:4]), rows[:, 4]
    features = (features - features.mean(0)) / features.std(0)
    clusters = [features[segments == segment] for segment in range(5)]
    assert (
        sum(((c - c.mean(0)) ** 2).sum() for c in clusters) <= 0.4 * (features**2).sum()
    )
    saved_centroids = np.array(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "segments")))
    )
    expected_centroids = np.array(
        [(n, len(c), *c.mean(0)) for n, c in enumerate(clusters)]
    )
    assert saved_centroids == pytest.approx(expected_centroids)


def test_forecast_error_is_within_tolerance_of_naive_baselines(spark, shop, tmp_path):
    daily_sql = f"{SALES} SELECT category, sales_day, round(sum(net), 2) FROM sales GROUP BY 1, 2"
    sales = connect_duckdb(shop).sql(daily_sql).fetchall()
    revenue = Counter({(category, day): float(net) for category, day, net in sales})
    past_days = [date(2026, 6, 3) - timedelta(days) for days in range(1, 29)]
    errors = Counter()
    forecasts = collect_sorted_rows(
        models.forecast_category_revenue(spark, shop, output_dir=str(tmp_path))
    )
    for category, day, actual, forecast in forecasts:
        assert float(actual) == revenue[category, day]
        assert forecast >= 0
        predictions = {
            "forecast": forecast,
            "four_week_mean": np.mean(
                [revenue[category, past_day] for past_day in past_days]
            ),
            "same_weekday": next(
                revenue[category, d] for d in past_days if (day - d).days % 7 == 0
            ),
        }
        errors.update(
            {f"{name}_error": abs(p - float(actual)) for name, p in predictions.items()}
        )
    assert len(forecasts) == 28 * len(
        {category for category, day in revenue if day <= past_days[0]}
    )
    baseline_error = min(errors["four_week_mean_error"], errors["same_weekday_error"])
    assert errors["forecast_error"] <= 1.15 * baseline_error
    assert quality(tmp_path) == pytest.approx(dict(errors))


def test_future_orders_do_not_leak_into_forecasts(spark, make_shop):
    def run_forecast(num_days):
        orders = [
            {"order_date": at("2026-05-04T12:00:00") + timedelta(n)}
            for n in range(num_days)
        ]
        order_items = [{"order_id": n, "quantity": n} for n in range(1, num_days + 1)]
        shop = make_shop(
            stored_products=[{}], stored_orders=orders, stored_order_items=order_items
        )
        return collect_sorted_rows(
            models.forecast_category_revenue(spark, shop), "sales_day", "forecast"
        )

    assert run_forecast(30) == run_forecast(45)


def test_unusual_payments_flags_only_injected_anomalies(spark, make_shop):
    normal_rows = [{"order_id": n} for n in range(1, 1001)]
    anomalies = [
        {"order_id": 1, "amount": "9000"},
        {"order_id": 2, "payment_date": "2025-01-01"},
    ]
    shop = make_shop(
        stored_orders=[{}] * 1000,
        stored_order_items=normal_rows,
        stored_payments=normal_rows + anomalies,
    )
    assert collect_sorted_rows(
        models.unusual_payments(spark, shop), "payment_id", "odd_in"
    ) == [
        (1001, "amount,share_of_order"),
        (1002, "before_order,timing"),
    ]


@pytest.mark.parametrize("size", [100, 1000, 10_000])
def test_unusual_payments_detects_anomalies_across_dataset_sizes(
    spark, make_shop, size
):
    rng = random.Random(size)
    ordered_at = at("2026-01-15T12:00:00")
    order_items = []
    payments = []
    for order_id in range(1, size + 1):
        price = f"{rng.lognormvariate(3.5, 0.7):.2f}"
        delay_minutes = 43_200 if order_id % 8 == 0 else rng.lognormvariate(2, 0.7)
        payment_fields = {
            "payment_date": ordered_at + timedelta(minutes=delay_minutes),
            "amount": price,
        }
        payments.append(
            {
                "order_id": order_id,
                "method": rng.choice(["card", "online"]),
                **payment_fields,
            }
        )
        order_items.append({"order_id": order_id, "unit_price": price})
    anomalies = [{**payment, "amount": "9000"} for payment in payments[:4]]
    anomalies += [
        {"amount": "9000000", "payment_date": "2020-01-15"},
        {"order_id": size + 1},
    ]
    anomalies.append({**payments[5], "payment_date": ordered_at - timedelta(minutes=3)})
    shop = make_shop(
        stored_orders=[{}] * (size + 1),
        stored_order_items=order_items,
        stored_payments=payments + anomalies,
    )
    flagged_counts = Counter(
        n > size
        for (n,) in collect_sorted_rows(
            models.unusual_payments(spark, shop), "payment_id"
        )
    )
    assert flagged_counts[True] == len(anomalies)
    assert flagged_counts[False] <= size / 100


@pytest.mark.parametrize("name", models.__all__)
def test_models_handle_empty_and_single_sale_datasets(spark, make_shop, name):
    job = getattr(models, name)
    single_row_tables = [
        "stored_customers",
        "stored_products",
        "stored_order_items",
        "stored_payments",
    ]
    single_sale_shop = make_shop(
        **dict.fromkeys(single_row_tables, [{}]),
        stored_orders=[{}, {"order_date": "2026-05-01T00:00:00"}],
        products_raw=[{"title": None}],
    )
    empty_df = job(spark, make_shop())
    single_sale_df = job(spark, single_sale_shop)
    assert empty_df.dtypes == single_sale_df.dtypes
    assert empty_df.isEmpty()
    assert all(None not in row for row in collect_sorted_rows(single_sale_df))
