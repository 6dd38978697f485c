"""Test text statistics against plain Python, and outlier detection on synthetic and labelled data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    SOURCED_DOCS_SCHEMA,
    TextGenerator,
    assert_clashing_columns_intact,
    row_multiset,
    edge_case_docs,
    read_corpus_rows,
    with_clashing_columns,
    write_corpus,
)
from tillbook.llm import queries
from tillbook.llm.outliers import chi_square_quantile, with_robust_distance
from tillbook.llm.quality import drop_low_quality


@pytest.mark.parametrize(
    ("freedom", "tabled"), [(1, 5.024), (2, 7.378), (5, 12.833), (6, 14.449)]
)
def test_chi_square_quantiles(freedom, tabled):
    assert chi_square_quantile(0.975, freedom) == pytest.approx(tabled, abs=1e-3)


def test_per_group_distances_are_robust_to_25_percent_outliers(frame, like_a_cluster):
    rng = np.random.default_rng(0)
    transform = np.array([[1, 0.9, 0], [0, 0.45, 0.3], [0, 0, 0.5]])
    inliers = rng.normal(size=(2, 1500, 3))
    outliers = rng.normal([0, 9, 0], 0.1, (500, 3))
    groups = {
        "a": np.vstack([inliers[0], outliers]) @ transform,
        None: inliers[1] @ transform.T + 20,
    }
    rows = [
        (g, n, *point)
        for g, points in groups.items()
        for n, point in enumerate(points.tolist())
    ]
    rows += [rows[1999]] * 5000 + [("a", -1, None, 0, 0)]
    points = frame("g string, n int, x double, y double, z double", rows)
    scored_df = with_robust_distance(
        points, [(F.col(name), 0.01) for name in "xyz"], ["g"]
    )
    distances = {(row.g, row.n): row.distance for row in scored_df.collect()}
    for group, expected in zip(groups, np.linalg.norm(inliers, axis=2)):
        assert [distances[group, n] for n in range(1500)] == pytest.approx(
            expected, rel=0.15, abs=0.15
        )
    assert min(distances["a", n] for n in range(1500, 2000)) > 7
    assert distances["a", -1] is None


def test_statistics_match_reference_on_edge_case_and_long_texts(spark, tmp_path):
    rng = random.Random(0)
    long_text = TextGenerator(7).words(100_000)
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "#<|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        " ",
        "\0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(300)]
    vocab = [f"w{n}" for n in range(50)]
    boundary_cases = [
        vocab[:49],
        vocab,
        vocab[:45] + vocab[:15],
        vocab[:44] + vocab[:15],
    ]
    texts += [
        "a a a",
        "a a a a",
        f"{long_text} {long_text[:5000]}",
        *map(" ".join, boundary_cases),
    ]
    docs = [*enumerate(texts), *edge_case_docs()]
    folder = write_corpus(tmp_path, [(*doc, None, None) for doc in docs])
    rows = queries.quality_rules(spark, folder).collect()
    assert row_multiset(r[:7] for r in rows) == row_multiset(
        (n, *brute_force.text_statistics(t)) for n, t in docs
    )
    assert not any(row.base_failed and row.kept for row in rows)


def test_quality_outliers_are_detected_per_source(frame):
    generator = TextGenerator(8)

    def make_table_text() -> str:
        return generator.prose(100).replace(" ", " | ")

    clean = [(n, generator.prose(60 + 5 * n), "en", "books") for n in range(60)]
    clean += [(100 + n, make_table_text(), "en", "tables") for n in range(40)]
    clean += [
        (200, generator.prose(90), "en", None),
        (None, generator.prose(90), None, "tiny"),
        clean[0],
    ]
    low_quality = [
        (0, make_table_text(), "en", "books"),
        (301, generator.prose(90).upper(), None, "tiny"),
    ]
    low_quality += [
        (302, None, "en", "books"),
        *[(303, generator.words(70).upper(), "en", "books")] * 200,
    ]
    filtered_df = drop_low_quality(
        with_clashing_columns(frame(SOURCED_DOCS_SCHEMA, clean + low_quality))
    )
    assert row_multiset(
        filtered_df.select("doc_id", "text", "lang", "source")
    ) == row_multiset(clean)
    assert_clashing_columns_intact(filtered_df)


def test_quality_rules_match_reference_and_labels_on_sample_corpus(spark, corpus):
    rows = queries.quality_rules(spark, corpus).collect()
    docs = read_corpus_rows(corpus, "documents", "doc_id", "text")
    assert row_multiset(r[:7] for r in rows) == row_multiset(
        (n, *brute_force.text_statistics(t)) for n, t in docs
    )
    labels = dict(read_corpus_rows(corpus, "labels", "doc_id", "quality"))
    matches = [
        r.kept == labels[r.doc_id]
        for r in rows
        if r.doc_id in labels and not r.base_failed
    ]
    assert sum(matches) >= 0.99 * len(matches)
