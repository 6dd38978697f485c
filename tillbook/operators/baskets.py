"""Exact co-occurrence metrics over distinct (``basket``, ``item``) rows.

Pair counts grow quadratically with basket size, so these operators avoid exploding an item's
largest baskets or collecting a large basket into one row. Large baskets are still fully counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup, union_all
from tillbook.operators.ordered import top_n_per_group
from tillbook.sources.scratch import materialize

# Size thresholds, in number of items.
_TINY_BASKET_SIZE = 8
_SMALL_BASKET_SIZE = 16
_LARGE_BASKET_SIZE = 128
_TILE_ITEMS = 256

# Iterations in one plan reuse the shuffles of their static input, but long plans slow down AQE.
_ITERATIONS_PER_PLAN = 5


def filter_multi_item_baskets(baskets: DataFrame) -> DataFrame:
    """Keep the rows of baskets with more than one item and add the basket ``size``."""
    sizes = (
        baskets.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    return materialize(lookup(baskets, sizes, ["basket"], "inner"))


def _join_within_baskets(probes: DataFrame, baskets: DataFrame) -> DataFrame:
    """Join each probe row (alias ``a``) to all rows in the same basket (alias ``b``).

    Oversized baskets are salted on both sides, forming a grid of tiles that spreads across tasks.
    """
    oversized = probes.filter(F.col("size") > _TILE_ITEMS).groupBy("basket")
    probe_counts = materialize(oversized.agg(F.count("*").alias("seekers")))

    def add_salt(df: DataFrame, own_axis: str, other_axis: str) -> DataFrame:
        def num_tiles(axis: str) -> Column:
            return F.ceil(F.coalesce(axis, F.lit(1)) / _TILE_ITEMS)

        return (
            lookup(df, probe_counts, ["basket"])
            .withColumn(
                f"{own_axis}_tile", F.pmod(F.xxhash64("item"), num_tiles(own_axis)) + 1
            )
            .withColumn(
                f"{other_axis}_tile",
                F.explode(F.sequence(F.lit(1), num_tiles(other_axis))),
            )
        )

    a = add_salt(probes, "seekers", "size").alias("a")
    b = add_salt(baskets, "size", "seekers").alias("b")
    return a.join(b.hint("merge"), ["basket", "seekers_tile", "size_tile"])


def find_frequent_pairs(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return pairs ``item_a < item_b`` whose support count ``together`` is at least ``min_count``.

    Infrequent items are pruned first. A frequent pair must occur outside any ``min_count - 1``
    baskets, so each item skips probing that many of its largest (listed in ``spared``). A
    co-occurrence is missed only when both items skip the basket, so intersecting their short skip
    lists completes the count.
    """
    frequent_items = baskets.groupBy("item").count().filter(F.col("count") >= min_count)
    multi_item = filter_multi_item_baskets(
        lookup(baskets, frequent_items, ["item"], "left_semi")
    )
    large = multi_item.filter(F.col("size") > _LARGE_BASKET_SIZE)
    largest = top_n_per_group(
        large, ["item"], [F.desc("size"), "basket"], min_count - 1
    )
    skipped = materialize(
        largest.groupBy("item").agg(F.collect_list("basket").alias("spared"))
    )
    is_probe = ~F.array_contains("spared", F.col("basket")).eqNullSafe(True)
    flagged = lookup(multi_item, skipped, ["item"]).withColumn("seeks", is_probe)
    a, b = F.col("a.item"), F.col("b.item")
    missed_count = F.zeroifnull(
        F.max(F.array_size(F.array_intersect("a.spared", "b.spared")))
    )
    return (
        _join_within_baskets(flagged.filter("seeks"), flagged)
        .filter((a < b) | ~F.col("b.seeks"))
        .groupBy(F.least(a, b).alias("item_a"), F.greatest(a, b).alias("item_b"))
        .agg((F.count("*") + missed_count).alias("together"))
        .filter(F.col("together") >= min_count)
    )


def with_item_counts(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add ``count_a`` and ``count_b``, the number of baskets containing each item of a pair."""
    counts = baskets.groupBy("item").count()
    for side in "ab":
        pairs = lookup(
            pairs, counts.toDF(f"item_{side}", f"count_{side}"), [f"item_{side}"]
        )
    return pairs


def _find_supporting_baskets(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return each ``basket`` that contains both items (``last`` and ``item``) of a pair.

    Small baskets enumerate their few pairs and semi-join to ``pairs``. Large baskets instead check
    only the given pairs that start at one of their items. This limits join fan-out from both large
    baskets and items with many pairs.
    """
    multi_item = filter_multi_item_baskets(baskets)
    pair_cols = ["last", "item"]
    is_small = F.col("size") <= _SMALL_BASKET_SIZE
    small, large = (
        multi_item.filter(cond).select("basket", "item")
        for cond in (is_small, ~is_small)
    )
    small_matches = (
        small.toDF("basket", "last")
        .join(small, "basket")
        .join(pairs, pair_cols, "left_semi")
    )
    candidates = large.toDF("basket", "last").join(pairs.select(*pair_cols), "last")
    return small_matches.unionByName(
        candidates.join(large, ["basket", "item"], "left_semi")
    )


def find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return itemsets of two or more items that occur in at least ``min_count`` baskets.

    Each row has the sorted ``items`` and their support count, ``together``. Itemsets are extended
    one item at a time until none is frequent. Extensions follow frequent pairs toward the more
    frequent item, which avoids fan-out from popular items.
    """
    pairs = with_item_counts(find_frequent_pairs(baskets, min_count), baskets)
    a_is_rarer = F.col("count_a") <= F.col("count_b")
    directed_pairs = materialize(
        pairs.select(
            F.when(a_is_rarer, F.col("item_a"))
            .otherwise(F.col("item_b"))
            .alias("last"),
            F.when(a_is_rarer, F.col("item_b"))
            .otherwise(F.col("item_a"))
            .alias("item"),
            "together",
        )
    )
    pair_baskets = materialize(_find_supporting_baskets(directed_pairs, baskets))
    items = F.array("last", "item").alias("items")
    levels = [directed_pairs.select(items, "together")]
    occurrences = pair_baskets.select("basket", items)
    while not levels[-1].isEmpty():
        candidates = materialize(
            occurrences.withColumn("last", F.element_at("items", -1))
            .join(pair_baskets, ["basket", "last"])
            .select("basket", F.array_append("items", F.col("item")).alias("items"))
        )
        support_counts = candidates.groupBy("items").agg(F.count("*").alias("together"))
        levels.append(
            materialize(support_counts.filter(F.col("together") >= min_count))
        )
        occurrences = candidates.join(levels[-1], "items", "left_semi")
    return union_all(levels).withColumn("items", F.sort_array("items"))


def _group_equivalent_items(large_baskets: DataFrame) -> DataFrame:
    """Group items that appear in exactly the same baskets.

    Each item gets its group's minimum item as ``leader`` and its largest basket as ``home``.
    """
    digests = (
        F.bit_xor(F.xxhash64(F.lit(seed), "basket")).alias(f"set_{seed}")
        for seed in (0, 1)
    )
    largest = F.max(
        F.struct(F.col("size").alias("home_size"), F.col("basket").alias("home"))
    )
    items = materialize(
        large_baskets.groupBy("item").agg(*digests, largest.alias("largest"))
    )
    leaders = items.groupBy("set_0", "set_1").agg(F.min("item").alias("leader"))
    return lookup(items, leaders, ["set_0", "set_1"]).select(
        "item", "leader", "largest.*"
    )


def _find_pairs_outside_largest_basket(
    large_baskets: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return (``leader``, ``mate_leader``) pairs found only outside the leader's largest basket."""
    leader_rows = filter_multi_item_baskets(
        large_baskets.drop("size").join(groups.filter("item = leader"), "item")
    )
    pairs = _join_within_baskets(leader_rows.filter("basket <> home"), leader_rows)
    pairs = pairs.selectExpr("a.leader", "a.home", "b.leader AS mate_leader").distinct()
    basket_members = leader_rows.selectExpr("basket AS home", "leader AS mate_leader")
    return pairs.join(basket_members, ["home", "mate_leader"], "left_anti").drop("home")


def count_neighbours(baskets: DataFrame) -> DataFrame:
    """Count the distinct co-occurring items for each item from :func:`filter_multi_item_baskets`.

    Items in exactly the same large baskets have the same neighbours there, so one represents the
    group. Its largest basket is counted by size alone, and only its other large baskets are joined.
    Small baskets then add the neighbours not found in any large basket.
    """
    is_large = F.col("size") > _LARGE_BASKET_SIZE
    large = baskets.filter(is_large)
    small = baskets.filter(~is_large).select("basket", "item")
    groups = materialize(_group_equivalent_items(large))
    extra_pairs = materialize(_find_pairs_outside_largest_basket(large, groups))
    group_sizes = groups.groupBy(F.col("leader").alias("mate_leader")).count()
    extra_counts = (
        lookup(extra_pairs, group_sizes, ["mate_leader"])
        .groupBy("leader")
        .agg(F.sum("count").alias("n"))
    )
    large_counts = lookup(groups, extra_counts, ["leader"]).selectExpr(
        "item", "home_size - 1 + zeroifnull(n)"
    )

    pairs = small.join(small.toDF("basket", "mate"), "basket").filter("item <> mate")
    pairs = lookup(pairs.select("item", "mate").distinct(), groups, ["item"])
    small_counts = (
        lookup(
            pairs, groups.selectExpr("item AS mate", "leader AS mate_leader"), ["mate"]
        )
        .join(
            large.selectExpr("basket AS home", "item AS mate"),
            ["home", "mate"],
            "left_anti",
        )
        .join(extra_pairs, ["leader", "mate_leader"], "left_anti")
        .selectExpr("item", "1")
    )
    counts = large_counts.union(small_counts).toDF("item", "mates")
    return counts.groupBy("item").agg(F.sum("mates").alias("neighbour_count"))


def _build_transitions(
    baskets: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the PageRank edges from items to intermediate nodes (``pot``) and back to items.

    ``gives`` is the fraction of an item's score sent along an outgoing edge. Each item has its
    ``own`` node, which receives directly from its neighbours in tiny baskets. A larger basket is one
    node shared by all its items. A negative weight on an item's own node cancels its self-loops.
    """
    is_tiny = F.col("size") <= _TINY_BASKET_SIZE
    tiny, larger = (
        baskets.filter(cond).select("basket", "item") for cond in (is_tiny, ~is_tiny)
    )
    item_lists = tiny.groupBy("basket").agg(
        F.collect_list(F.struct("item")).alias("items")
    )
    pairs = item_lists.select("items", F.inline("items")).select(
        "item", F.inline("items").alias("pot")
    )
    weighted = pairs.withColumn("weight", F.lit(1)).union(
        items.selectExpr("item", "item", "-baskets")
    )
    item_edges = (
        weighted.groupBy("item", "pot")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight <> 0")
    )
    basket_edges = larger.selectExpr("item", "basket AS pot", "false AS own")
    edges = item_edges.selectExpr("item", "pot", "true AS own", "weight").union(
        basket_edges.selectExpr("*", "1")
    )
    edges_with_degree = lookup(edges, items.hint("shuffle_hash"), ["item"])
    out_edges = edges_with_degree.selectExpr(
        "item", "pot", "own", "weight / links AS gives"
    )
    return materialize(out_edges), materialize(
        basket_edges.union(items.selectExpr("item", "item", "true"))
    )


def page_rank(baskets: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute each item's PageRank ``score``, weighting edges by the number of shared baskets.

    Item-to-item edges are built only for tiny baskets and aggregated once. Each larger basket
    propagates scores through one intermediate node, so an iteration is at most linear in the number
    of rows from :func:`filter_multi_item_baskets`.
    """
    degrees = [F.count("*").alias("baskets"), F.sum(F.col("size") - 1).alias("links")]
    items = materialize(baskets.groupBy("item").agg(*degrees))
    out_edges, in_edges = _build_transitions(baskets, items)
    uniform_score = 1 / max(items.count(), 1)
    scores = items.select("item", F.lit(uniform_score).alias("score"))
    contribution_sum = F.sum(F.col("score") * F.col("gives")).alias("content")
    score = ((1 - damping) * uniform_score + damping * F.sum("content")).alias("score")
    for iteration in range(1, iterations + 1):
        # A sort-merge join would re-sort all edges in every iteration.
        contributions = lookup(
            out_edges, scores.hint("shuffle_hash"), ["item"], "inner"
        )
        node_totals = contributions.groupBy("pot", "own").agg(contribution_sum)
        scores = (
            lookup(in_edges, node_totals, ["pot", "own"], "inner")
            .groupBy("item")
            .agg(score)
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
    return scores
