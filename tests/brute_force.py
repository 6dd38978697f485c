"""Brute-force reference implementations for results that are hard to express in SQL."""

from collections import Counter, defaultdict
from itertools import permutations


def min_reachable_nodes(edges):
    """Map each node in the edge list to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def edit_distance(a, b):
    """Return the Levenshtein distance between two strings."""
    prev_row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
        prev_row = row
    return prev_row[-1]


def close_pairs(left, right, max_edits):
    """Return the ids and distance of all pairs within ``max_edits`` from two (id, text) lists."""
    return sorted(
        (left_id, right_id, distance)
        for left_id, a in left
        for right_id, b in right
        if abs(len(a) - len(b)) <= max_edits
        and (distance := edit_distance(a, b)) <= max_edits
    )


def pair_counts(baskets):
    """Count the baskets containing each pair of items, in both directions."""
    return Counter(pair for basket in baskets for pair in permutations(basket, 2))


def frequent_itemsets(baskets, min_count):
    """Return (sorted itemset, count) for itemsets of size 2+ in at least ``min_count`` baskets."""

    def extend_itemset(prefix, supporting_baskets):
        counts = Counter(item for basket in supporting_baskets for item in basket)
        for item, count in counts.items():
            if count >= min_count and all(item > other for other in prefix):
                yield (*prefix, item), count
                yield from extend_itemset(
                    (*prefix, item), [b for b in supporting_baskets if item in b]
                )

    return sorted(entry for entry in extend_itemset((), baskets) if len(entry[0]) > 1)


def page_rank(weights, iterations):
    """Compute weighted PageRank using edge weights from :func:`pair_counts`."""
    out_weights = Counter()
    for (item, _), weight in weights.items():
        out_weights[item] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(iterations):
        next_scores = dict.fromkeys(out_weights, 0.15 / len(out_weights))
        for (src, dst), weight in weights.items():
            next_scores[dst] += 0.85 * scores[src] * weight / out_weights[src]
        scores = next_scores
    return scores
