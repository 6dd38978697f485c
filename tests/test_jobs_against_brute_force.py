"""Compare graph, similarity and sketch jobs with exact brute-force results."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest

from tests import brute_force
from tests.comparing import connect_duckdb, collect_sorted_rows
from tests.shops import read_rows
from tillbook.functions import sql
from tillbook.functions.text import MISSING_TOKENS
from tillbook.plans import analytics, audits, reports
from tillbook.plans.reports.sql import SALES
from tillbook.schema import FOREIGN_KEYS


def query_sales(shop_dir, query):
    return connect_duckdb(shop_dir).sql(f"{SALES} {query}").fetchall()


def read_baskets(shop_dir):
    rows = query_sales(shop_dir, "SELECT list(product_id) FROM sales GROUP BY order_id")
    return [set(products) for (products,) in rows]


def test_frequent_product_sets(spark, shop_dir):
    expected = brute_force.frequent_itemsets(read_baskets(shop_dir), 20)
    assert collect_sorted_rows(
        analytics.frequent_product_sets(spark, shop_dir)
    ) == sorted(
        (",".join(map(str, products)), len(products), count)
        for products, count in expected
    )


def test_product_copurchase_rank(spark, shop_dir):
    weights = brute_force.pair_counts(read_baskets(shop_dir))
    ranked = collect_sorted_rows(analytics.product_copurchase_rank(spark, shop_dir))
    assert {product: count for product, count, _ in ranked} == Counter(
        a for a, _ in weights
    )
    scores = {product: score for product, _, score in ranked}
    assert scores == pytest.approx(brute_force.page_rank(weights, 20), rel=1e-9)


def test_customer_identity_clusters(spark, shop_dir):
    def get_match_keys(row):
        email = (row["email"] or "").strip().lower()
        base_number = re.split("[A-Za-z]", row["phone"] or "")[0]
        phone = "".join(re.findall("[0-9]", base_number)).lstrip("0")
        return {
            key
            for key, is_valid in [(email, "@" in email), (phone, len(phone) >= 7)]
            if is_valid
        }

    match_keys = {
        (0, row["id"]): get_match_keys(row)
        for row in read_rows(shop_dir, "stored_customers")
    }
    match_keys |= {
        (1, row["line_no"]): get_match_keys(row)
        for row in read_rows(shop_dir, "customers_raw")
    }
    edges = [
        (a, b) for a, b in combinations(match_keys, 2) if match_keys[a] & match_keys[b]
    ]
    root_by_node = brute_force.min_reachable_nodes(
        [*edges, *zip(match_keys, match_keys)]
    )
    cluster_sizes = Counter(root_by_node.values())
    origins = ["stored", "feed"]
    assert collect_sorted_rows(
        analytics.customer_identity_clusters(spark, shop_dir)
    ) == sorted(
        (origins[node[0]], node[1], origins[root[0]], root[1], cluster_sizes[root])
        for node, root in root_by_node.items()
    )


def test_similar_product_titles(spark, shop_dir):
    stored_titles = {
        row["id"]: row["title"].strip()
        for row in read_rows(shop_dir, "stored_products")
    }
    feed_titles = [
        (row["line_no"], title.strip().lower())
        for row in read_rows(shop_dir, "products_raw")
        if (title := row["title"] or "") not in MISSING_TOKENS
        and title.strip() not in ("", *stored_titles.values())
    ]
    candidate_titles = [
        (product_id, title.lower()) for product_id, title in stored_titles.items()
    ]
    expected = brute_force.close_pairs(feed_titles, candidate_titles, 2)
    assert expected
    assert (
        collect_sorted_rows(audits.similar_product_titles(spark, shop_dir)) == expected
    )


def test_distinct_buyers_are_within_five_percent(spark, shop_dir):
    exact = query_sales(
        shop_dir,
        """SELECT category, coalesce(strftime(month, '%Y-%m'), 'all'), count(*),
                  count(DISTINCT customer_id)
           FROM sales GROUP BY category, ROLLUP (month)""",
    )
    assert collect_sorted_rows(reports.approx_distinct_buyers(spark, shop_dir)) == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in sorted(exact)
    ]


def test_order_value_quantile_rank_error_is_within_half_a_percent(spark, shop_dir):
    values_by_month = dict(
        query_sales(
            shop_dir,
            f"""SELECT {sql.start_of("month", "order_date")}, list(order_value ORDER BY order_value)
                FROM valued WHERE live AND line_count > 0 GROUP BY 1""",
        )
    )
    estimates = collect_sorted_rows(
        reports.approx_order_value_quantiles(spark, shop_dir)
    )
    assert [row[:2] for row in estimates] == [
        (m, p) for m in sorted(values_by_month) for p in (50, 90, 99)
    ]
    for month, percentile, count, value in estimates:
        assert count == len(values_by_month[month])
        assert value in values_by_month[month]
        assert (
            100 * bisect_left(values_by_month[month], value)
            <= (percentile + 0.5) * count
        )
        assert (
            100 * bisect_right(values_by_month[month], value)
            >= (percentile - 0.5) * count
        )


def test_heavy_feed_keys_include_all_heavy_hitters_and_exclude_infrequent_keys(
    spark, shop_dir
):
    reported = collect_sorted_rows(audits.approx_heavy_feed_keys(spark, shop_dir))
    for child, key in FOREIGN_KEYS:
        ids = connect_duckdb(shop_dir).sql(
            f"SELECT {sql.integer(key.column)} FROM {child.name}_raw"
        )
        counts = Counter(raw_id for (raw_id,) in ids.fetchall() if raw_id is not None)
        total = counts.total()
        heavy_hitters = {
            row[2]: row[3:] for row in reported if row[:2] == (child.name, key.column)
        }
        assert heavy_hitters.keys() >= {
            raw_id for raw_id, n in counts.items() if n >= 0.01 * total
        }
        for raw_id, stats in heavy_hitters.items():
            assert counts[raw_id] >= 0.005 * total
            assert stats == (pytest.approx(counts[raw_id], abs=0.005 * total), total)
