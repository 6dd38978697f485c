"""Tests comparing operators with plain Python references on skewed, multi-partition inputs."""

import random
import statistics
from collections import Counter
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import collect_sorted_rows
from tillbook.operators import baskets, ordered
from tillbook.operators.calendar import fill_calendar
from tillbook.operators.changes import diff_rows
from tillbook.operators.components import connected_components
from tillbook.operators.dedup import find_first_occurrences, keep_last_per_key
from tillbook.operators.joins import lookup
from tillbook.operators.keys import assign_ids, id_map, lookup_stored_ids
from tillbook.operators.similarity import edit_distance_join, build_blocking_keys
from tillbook.operators.verdicts import decide, first_matching_case

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def rng():
    return random.Random(5)


def test_first_matching_case_determines_outcome(frame):
    value = F.col("value")
    cases = first_matching_case(negative=value < 0, matched=value < 2, small=value < 3)
    outcomes_df = decide(frame("value int", [(-1,), (1,), (2,), (3,), (None,)]), cases)
    assert collect_sorted_rows(outcomes_df) == [
        (-1, "rejected", "negative"),
        (1, "matched", None),
        (2, "rejected", "small"),
        (3, "inserted", None),
        (None, "inserted", None),
    ]


def test_lookup_keeps_all_rows_and_matches_null_keys(frame):
    df = frame("key int", [(1,), (1,), (2,), (None,)])
    lookup_df = frame(
        "key int, label string", [(1, "one"), (None, "none"), (3, "three")]
    )
    result_df = lookup(df, lookup_df, ["key"])
    assert collect_sorted_rows(result_df) == [
        (1, "one"),
        (1, "one"),
        (2, None),
        (None, "none"),
    ]


def test_first_occurrence_must_be_an_eligible_row(frame):
    records = ["a-", "a+", "a-", "b+", "c-", "c-", "d+"]
    df = frame(
        "line_no bigint, key string, sound boolean",
        [(n, key, flag == "+") for n, (key, flag) in enumerate(records)],
    )
    existing_keys_df = frame("key string", [("d",), ("e",)])
    result_df = find_first_occurrences(
        df, ["key"], "owner", eligible=F.col("sound"), taken=existing_keys_df
    )
    first_line_by_key = dict(collect_sorted_rows(result_df))
    assert first_line_by_key.keys() == {"a", "d"}
    assert first_line_by_key["a"] == 1
    assert first_line_by_key["d"] < 0


def test_keep_last_per_key_preserves_nulls_in_last_row(frame):
    versions = [(1, 1, "old"), (1, 2, None), (None, 1, "x")]
    df = frame("key int, version int, label string", versions)
    assert collect_sorted_rows(keep_last_per_key(df, ["key"], ["version"])) == [
        (1, 2, None),
        (None, 1, "x"),
    ]


def test_diff_rows_uses_null_safe_comparison(frame):
    schema = "id int, a string, b string"
    before_df = frame(
        schema, [(1, None, None), (2, "x", None), (3, None, None), (5, "x", "y")]
    )
    after_df = frame(
        schema, [(1, None, None), (2, None, "x"), (4, None, None), (5, "x", "z")]
    )
    assert collect_sorted_rows(diff_rows(before_df, after_df)) == [
        (2, "updated", "a,b"),
        (3, "deleted", None),
        (4, "inserted", None),
        (5, "updated", "b"),
    ]


def test_lookup_stored_ids_returns_only_batch_keys(frame):
    stored_df = frame(
        "id bigint, title string", [(1, "a"), (5, "a"), (2, "b"), (3, None)]
    )
    batch_df = frame("title string", [("a",), ("a",), ("c",), (None,)])
    assert collect_sorted_rows(lookup_stored_ids(stored_df, batch_df, ["title"])) == [
        ("a", 5)
    ]


def test_ids_follow_feed_order_and_id_map_prefers_inserted_rows(frame):
    outcomes_df = frame(
        "line_no bigint, raw_id bigint, outcome string, id bigint",
        [
            (9, 1, "matched", 4),
            (7, 1, "inserted", None),
            (2, 1, "inserted", None),
            (3, 2, "rejected", 4),
            (4, None, "inserted", None),
            (5, 3, "matched", 4),
            (6, 3, "matched", 8),
        ],
    )
    with_ids_df = assign_ids(outcomes_df, 100)
    expected_ids = {2: 101, 3: None, 4: 102, 5: 4, 6: 8, 7: 103, 9: 4}
    assert dict(collect_sorted_rows(with_ids_df, "line_no", "id")) == expected_ids
    assert collect_sorted_rows(id_map(with_ids_df)) == [
        (1, 103, 7, "inserted", 3),
        (3, 8, 6, "matched", 2),
    ]


def test_running_count_over_dense_sparse_and_extreme_positions(frame, rng):
    sparse_positions = (rng.randrange(-(2**63), 2**63) for _ in range(500))
    positions = sorted(
        {-(2**63), 2**63 - 1, *range(-20_000, 40_000, 7), *sparse_positions}
    )
    flags = [rng.random() < 0.6 for _ in positions]
    df = frame("position bigint, counts boolean", zip(positions, flags)).repartition(5)
    result_df = ordered.running_count(df, "position", "count", F.col("counts"))
    assert collect_sorted_rows(result_df) == list(
        zip(positions, flags, accumulate(map(int, flags)))
    )


def test_number_rows(frame, rng):
    words = sorted({f"{rng.random():.6f}" for _ in range(1000)})
    numbered_df = ordered.number_rows(
        frame("word string", zip(words)).repartition(5), ["word"], "n"
    )
    assert collect_sorted_rows(numbered_df, "n", "word") == list(enumerate(words, 1))


@pytest.mark.parametrize("within", [["owner"], []])
def test_window_measures_span_partition_boundaries(frame, rng, within):
    owners = ["hot", "hot", "hot", None, *"abcdefgh"]
    rows = [
        (n, rng.choice(owners), rng.choice([None, rng.randint(-50, n)]))
        for n in range(900)
    ]
    result_df = ordered.with_window_measures(
        frame("step int, owner string, value int", rows).repartition(5),
        within,
        ["step"],
        total=ordered.sum_before(F.col("value")),
        highest=ordered.max_before(F.col("value")),
        previous=ordered.previous_row("step"),
    )
    expected = []
    for step, owner, _ in rows:
        preceding_rows = [row for row in rows[:step] if row[1] == owner or not within]
        values = [row[2] for row in preceding_rows if row[2] is not None]
        previous_step = preceding_rows[-1][0] if preceding_rows else None
        expected.append((step, sum(values), max(values, default=None), previous_step))
    result_df = result_df.withColumn("previous", F.col("previous.step"))
    assert (
        collect_sorted_rows(result_df, "step", "total", "highest", "previous")
        == expected
    )


def test_exact_median(frame, rng):
    groups = {
        size: [rng.randint(-9, 9) for _ in range(size)] for size in (1, 2, 3, 4, 10, 11)
    }
    groups[600] = rng.sample(range(10**12), 600)
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    medians_df = ordered.exact_median(
        frame("key int, value bigint", rows), ["key"], "value", "median"
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(v) for key, v in groups.items()
    }


def test_fill_calendar_adds_zeros_only_between_active_days(frame):
    rows = [
        ("a", date(2024, 2, 28), 5),
        ("a", date(2024, 3, 1), 7),
        ("b", date(2024, 2, 1), 1),
    ]
    filled_df = fill_calendar(
        frame("key string, day date, sold int", rows), ["key"], "day"
    )
    assert collect_sorted_rows(filled_df) == sorted(
        [*rows, ("a", date(2024, 2, 29), 0)]
    )


def test_connected_components_on_chain_star_and_random_graphs(frame, rng):
    chain = rng.sample(range(1000, 1100), 100)
    edges = [*zip(chain, chain[1:]), *((2500, n) for n in range(2000, 2600)), (7, 7)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    roots = brute_force.min_reachable_nodes(edges)
    result_df = connected_components(frame("a bigint, b bigint", edges))
    assert collect_sorted_rows(result_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_edit_distance_join_finds_all_pairs_within_threshold(frame, rng):
    def generate_texts():
        short = ("".join(rng.choices("ab😀é", k=rng.randrange(8))) for _ in range(120))
        long = (
            "x" * 70 + rng.choice(["", "y", "yy", "yyy"]) + "z" * 70 for _ in range(4)
        )
        return list(enumerate([*short, *long]))

    left = [*generate_texts(), (-1, "x" * 5000)]
    right = generate_texts()
    result_df = edit_distance_join(
        frame("i int, a string", [*left, (-2, None)]),
        frame("j int, b string", right),
        "a",
        "b",
        2,
    )
    assert collect_sorted_rows(
        result_df, "i", "j", "distance"
    ) == brute_force.close_pairs(left, right, 2)


def test_repeated_characters_produce_no_duplicate_blocking_keys(frame):
    left_df = frame(
        "a string", [("x" * 199 + letter,) for letter in "abcdefghijklmnopqrst"]
    )
    right_df = frame("b string", [("x" * length,) for length in range(181, 201)])
    keys = collect_sorted_rows(build_blocking_keys(left_df, right_df, 2))
    assert len(set(keys)) == len(keys) <= 20 * (195 + 15)
    counts_df = (
        edit_distance_join(left_df, right_df, "a", "b", 2)
        .groupBy(F.length("b"), "distance")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [(198, 2, 20), (199, 1, 20), (200, 1, 20)]


def test_blocking_limits_candidate_pairs_for_titles_with_common_prefix(spark):
    title = F.concat(
        F.lit("stainless steel kitchen sink mixer "), F.md5(F.col("id").cast("string"))
    )
    right_df = spark.range(4000).select(F.left(title, F.lit(47)).alias("b"))
    left_df = right_df.limit(400).select(F.concat("b", F.lit("!")).alias("a"))
    blocks = build_blocking_keys(left_df, right_df, 1).groupBy("key")
    pair_counts_df = blocks.agg(
        (F.count_if("is_left") * F.count_if(~F.col("is_left"))).alias("pairs")
    )
    assert 400 <= pair_counts_df.agg(F.sum("pairs")).first()[0] <= 800


@pytest.fixture
def contents(rng):
    """Return small baskets with a frequent item and a frequent itemset, plus three large ones."""
    small_baskets = [{0, *rng.sample(range(40), rng.randrange(4))} for _ in range(200)]
    large_baskets = [set(rng.sample(range(330), size)) for size in (300, 280, 60)]
    return [*small_baskets, *[{1, 2, 3, 4}] * 4, {999}, *large_baskets]


def as_rows(frame, contents):
    rows = [(basket, item) for basket, items in enumerate(contents) for item in items]
    return frame("basket bigint, item bigint", rows)


@pytest.mark.parametrize("min_count", [1, 2, 5, 20])
def test_frequent_pair_counts_are_exact_with_large_baskets(
    frame, rng, contents, min_count
):
    contents += [set(rng.sample(range(330), 200)) for _ in range(5)]
    counts = brute_force.pair_counts(contents)
    expected = sorted(
        (a, b, n) for (a, b), n in counts.items() if a < b and n >= min_count
    )
    assert (
        collect_sorted_rows(
            baskets.find_frequent_pairs(as_rows(frame, contents), min_count)
        )
        == expected
    )


def test_large_basket_is_not_expanded_into_pairs(spark):
    large_basket_df = spark.range(100_000).select(
        F.lit(-1).alias("basket"), F.col("id").alias("item")
    )
    two_item_baskets_df = large_basket_df.withColumn(
        "basket", F.floor(F.col("item") / 2)
    )
    df = large_basket_df.union(two_item_baskets_df)
    assert baskets.find_frequent_itemsets(df, 2).count() == 50_000
    neighbours_df = baskets.count_neighbours(baskets.filter_multi_item_baskets(df))
    assert collect_sorted_rows(neighbours_df.groupBy("neighbour_count").count()) == [
        (99_999, 100_000)
    ]


def test_overlapping_large_baskets_are_not_expanded_into_pairs(spark):
    basket = F.floor(F.col("id") / 100_000)
    item = F.col("id") - 50_000 * basket
    df = spark.range(300_000).select(basket.alias("basket"), item.alias("item"))
    grouped = baskets.count_neighbours(baskets.filter_multi_item_baskets(df)).groupBy(
        "neighbour_count"
    )
    assert collect_sorted_rows(grouped.count()) == [
        (99_999, 100_000),
        (149_999, 100_000),
    ]


def test_frequent_itemsets_match_brute_force(frame, contents):
    itemsets = baskets.find_frequent_itemsets(as_rows(frame, contents), 4).collect()
    assert sorted(
        (tuple(items), n) for items, n in itemsets
    ) == brute_force.frequent_itemsets(contents, 4)


def test_neighbour_counts_and_page_rank_match_brute_force(frame, contents):
    weights = brute_force.pair_counts(contents)
    multi_item_df = baskets.filter_multi_item_baskets(as_rows(frame, contents))
    assert dict(
        collect_sorted_rows(baskets.count_neighbours(multi_item_df))
    ) == Counter(a for a, _ in weights)
    scores = dict(collect_sorted_rows(baskets.page_rank(multi_item_df, 7)))
    assert scores == pytest.approx(brute_force.page_rank(weights, 7), rel=1e-9)
