"""Test pruning of near-duplicate candidates by how many shingles they share with other documents."""

from collections import Counter
from fractions import Fraction

from tests.llm.corpora import DOCS_SCHEMA, TextGenerator, row_multiset
from tillbook.llm import shingles


def test_per_bucket_counts_sum_to_the_exact_shared_shingle_count(frame, monkeypatch):
    monkeypatch.setattr(shingles, "bucket_count", lambda docs, text_bytes_each: 60)
    generator = TextGenerator(7)
    originals = [generator.words(84) for _ in range(40)]
    extended = [
        f"{text} {generator.words(extra_words)}"
        for extra_words, text in enumerate(originals)
    ]
    docs = list(enumerate(originals + extended, start=-30))
    words = {doc_id: text.lower().split() for doc_id, text in docs}
    shingles_by_id = {
        doc_id: {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
        for doc_id, w in words.items()
    }
    doc_freq = Counter(
        shingle for shingle_set in shingles_by_id.values() for shingle in shingle_set
    )
    expected = [
        (
            doc_id,
            len(shingle_set),
            5 * sum(doc_freq[shingle] > 1 for shingle in shingle_set)
            >= 4 * len(shingle_set),
        )
        for doc_id, shingle_set in shingles_by_id.items()
    ]
    assert {is_candidate for _, _, is_candidate in expected} == {True, False}

    shingles_df = shingles.shingle_sets(
        frame(DOCS_SCHEMA, docs).toDF("doc", "text"), 5, Fraction(4, 5)
    )
    assert row_multiset(
        shingles_df.selectExpr("doc", "size", "size(shingles) > 0")
    ) == row_multiset(expected)
