"""Test the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    DOCS_SCHEMA,
    TextGenerator,
    assert_clashing_columns_intact,
    row_multiset,
    edge_case_docs,
    read_corpus_rows,
    with_clashing_columns,
)
from tillbook.llm import queries
from tillbook.llm.jaccard import drop_near_duplicates, jaccard_classes


def make_near_duplicate_docs(seed: int) -> list[tuple[int, str]]:
    """Generate shuffled duplicates, edit chains, templates and edits above and below the threshold."""
    generator = TextGenerator(seed)
    texts = [generator.words(40) for _ in range(10)] + [
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
    ]
    for length in (12, 30, 60, 200):
        original = latest = generator.words(length)
        texts += [original, original.upper(), f"{original} {original}"]
        texts += [
            generator.edited(original, generator.random.randint(1, 4))
            for _ in range(25)
        ]
        texts += [latest := generator.edited(latest, 1) for _ in range(8)]
        texts += [
            f"{original} {generator.words(suffix_length)}"
            for suffix_length in (1, 1, 1, 6, 6, 12, 12)
        ]
    generator.random.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("words", "percent", "block"), [(5, 80, 400), (2, 55, 1 << 18)]
)
def test_components_and_degrees_match_brute_force(
    frame, like_a_cluster, words, percent, block
):
    docs = make_near_duplicate_docs(words) + edge_case_docs()
    options = dict(words=words, threshold=percent / 100, block_shingles=block)
    result_df = jaccard_classes(
        with_clashing_columns(frame(DOCS_SCHEMA, docs)), **options
    )
    assert row_multiset(result_df) == row_multiset(
        brute_force.jaccard_classes(docs, words, percent)
    )


def test_handles_inclusive_threshold_large_clusters_and_long_texts(frame):
    generator = TextGenerator(1)
    template = generator.words(60)
    long_text = generator.words(150_000)
    templated_docs = [(100 + n, f"{template} n{n % 3000}") for n in range(6000)]
    boundary_docs = [
        (1, "a b c d e f g h"),
        (2, "a b c d e f g h i"),
        (3, "j k l m n o p"),
    ]
    docs = [
        *boundary_docs,
        (4, "j k l m n o p q"),
        (5, long_text),
        (6, f"x {long_text} y"),
        *templated_docs,
    ]
    actual = {
        row.doc_id: row[2:]
        for row in jaccard_classes(frame(DOCS_SCHEMA, docs)).collect()
    }
    assert [actual.pop(n) for n in range(1, 7)] == [
        (1, 1),
        (1, 1),
        (3, 0),
        (4, 0),
        (5, 1),
        (5, 1),
    ]
    assert len(actual) == 6000
    assert set(actual.values()) == {(100, 5999)}


def test_keeps_one_row_per_component(frame):
    deduped_df = drop_near_duplicates(
        with_clashing_columns(frame(DOCS_SCHEMA, edge_case_docs()))
    )
    expected = [edge_case_docs()[i] for i in (0, 1, 2, 3, 4, 6, 9, 10, 11)]
    assert row_multiset(deduped_df.select("doc_id", "text")) == row_multiset(expected)
    assert_clashing_columns_intact(deduped_df)


def test_skipping_connected_members_preserves_components(frame):
    docs = make_near_duplicate_docs(3)
    deduped_df = drop_near_duplicates(frame(DOCS_SCHEMA, docs), block_shingles=200)
    component_ids = {
        component_id for _, _, component_id, _ in brute_force.jaccard_classes(docs)
    }
    assert row_multiset(deduped_df) == row_multiset(
        docs[doc_id] for doc_id in component_ids
    )


def test_sample_corpus_matches_brute_force(spark, corpus):
    expected = brute_force.jaccard_classes(
        read_corpus_rows(corpus, "documents", "doc_id", "text")
    )
    assert row_multiset(queries.jaccard_join(spark, corpus)) == row_multiset(expected)


def test_deduplication_cleans_up_intermediate_tables(frame, monkeypatch, tmp_path):
    monkeypatch.setattr("tillbook.sources.scratch.shared_root", lambda _: str(tmp_path))
    deduped_df = drop_near_duplicates(
        frame(DOCS_SCHEMA, [(1, "a b c d e f"), (2, "a b c d e f"), (3, "g h")] * 2)
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3]
    assert len(list(tmp_path.iterdir())) == 2
