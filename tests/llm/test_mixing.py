"""Test source targets against exact fractions, and how closely the sampled mix meets them."""

from collections import defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    assert_clashing_columns_intact,
    row_multiset,
    edge_case_docs,
    read_corpus_rows,
    with_clashing_columns,
    write_corpus,
)
from tillbook.llm import queries
from tillbook.llm.mixing import fill_targets, plan_mix, repeat_rows

SOURCES_SCHEMA = "source string, source_size bigint, weight double"
WEIGHTS_SCHEMA = "source string, weight double"


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(frame):
    # Equal shares of 250 clamp a; shares of 323.3 then clamp b; c and d split the remaining 670.
    sources = frame(
        SOURCES_SCHEMA, [("a", 10, 1), ("b", 100, 1), ("c", 200, 1), ("d", 690, 1)]
    )

    def compute_targets(budget: int) -> list[float]:
        return [
            row.target for row in sorted(fill_targets(sources, budget, 3).collect())
        ]

    assert compute_targets(1000) == [30, 300, 335, 335]
    assert compute_targets(9000) == [30, 300, 600, 2070]
    assert compute_targets(0) == [0, 0, 0, 0]


def test_every_source_is_within_half_a_document_of_its_target(spark, corpus, tmp_path):
    docs = [
        (n, "w " * (n % 40), None, "hot" if n % 2 else "Zbé😀"[n % 7 % 4])
        for n in range(900)
    ]
    docs += [(*doc, None, None) for doc in edge_case_docs()] + [
        (5, "same row", None, "copies")
    ] * 900
    docs += [
        (901, "", None, "wordless"),
        (902, "w", None, ""),
        (903, "w " * 9000, None, "long"),
    ]
    for folder in (corpus, write_corpus(tmp_path, docs)):
        input_rows = read_corpus_rows(folder, "documents", "doc_id", "source", "text")
        mix, rows_by_source = queries.source_mix(spark, folder).collect(), defaultdict(
            list
        )
        expected = (
            (doc_id, source, len(brute_force.words(t)))
            for doc_id, source, t in input_rows
        )
        assert row_multiset(
            (row.doc_id, row.source, row.size) for row in mix
        ) == row_multiset(expected)
        for row in sorted(mix, key=lambda row: (row.source is None, row.source)):
            rows_by_source[row.source].append(row)

        sizes = {
            source: sum(row.size for row in rows)
            for source, rows in rows_by_source.items()
        }
        targets = brute_force.source_targets(sizes, dict(zip(sizes, cycle([5, 2, 1]))))
        for source, rows in rows_by_source.items():
            assert all(row.source_size == sizes[source] for row in rows)
            assert all(
                row.target == pytest.approx(float(targets[source])) for row in rows
            )
            assert all(
                row.taken == row.size * row.repeats <= 3 * row.size for row in rows
            )
            assert (
                max(row.repeats for row in rows) <= min(row.repeats for row in rows) + 1
            )
            deviation = abs(sum(row.taken for row in rows) - targets[source])
            assert deviation <= (max(row.size for row in rows) + 1) / 2


def test_sampling_depends_on_seed_but_not_partitioning(spark, frame, like_a_cluster):
    source_col = F.lit(["a", "b", "unweighted"])[(F.col("id") % 3).cast("int")].alias(
        "source"
    )
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("w").alias("text"), source_col
    )
    weights = frame(WEIGHTS_SCHEMA, [("a", 5), ("b", 1), ("absent", 9)])
    baseline_df, same_seed_df, other_seed_df = (
        repeat_rows(
            plan_mix(
                with_clashing_columns(docs.repartition(num_partitions)),
                weights,
                seed=seed,
            )
        )
        for num_partitions, seed in ((2, 0), (5, 0), (2, 1))
    )
    samples = [
        row_multiset(df.select("doc_id", "epoch"))
        for df in (baseline_df, same_seed_df, other_seed_df)
    ]
    assert samples[0] == samples[1] != samples[2]
    expected_counts = [("a", 1, 1000), ("a", 2, 1000), ("a", 3, 500), ("b", 1, 500)]
    assert row_multiset(baseline_df.groupBy("source", "epoch").count()) == row_multiset(
        expected_counts
    )
    assert_clashing_columns_intact(baseline_df)
