"""Test suffix-array repeat detection against a brute-force substring search."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
from tillbook.llm.repeats import cut_repeats, find_repeats, repeat_groups
from tillbook.llm.suffix_arrays import find_maximal_repeats

_FRAGMENT = st.lists(
    st.sampled_from([b"\0\0\0\0", b"abab", b"abab\xff"]), min_size=2, max_size=6
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), _FRAGMENT.map(b"".join)), min_size=1, max_size=6
    )
)
def test_finds_every_maximal_repeat_with_all_occurrences(doc_fragments):
    doc_ids, fragments = zip(*doc_fragments)
    offsets = np.cumsum([0, *map(len, fragments)])
    groups = defaultdict(list)
    for length, starts, first_starts in find_maximal_repeats(
        b"".join(fragments), offsets, np.array(doc_ids), 8
    ):
        for start, first_start in zip(starts, first_starts):
            groups[length, first_start].append(start)
    assert all(
        first_start == min(starts) for (_, first_start), starts in groups.items()
    )
    actual = {(length, tuple(sorted(starts))) for (length, _), starts in groups.items()}
    assert actual == brute_force.maximal_repeats(fragments, doc_ids, 8)


def make_docs_with_repeats() -> list[tuple[int, str]]:
    """Generate boilerplate, near-duplicates, periodic text and repeats around the minimum length."""
    generator = TextGenerator(2)
    footer = generator.words(12)
    original = generator.words(80)
    passage = "0123456789" * 4 + "ABCDEFGHIJ"
    texts = [f"{generator.words(9)} {footer} {generator.words(9)}" for _ in range(120)]
    texts += [generator.edited(original, edits % 4) for edits in range(30)]
    texts += [
        "a" * 49,
        "a" * 50,
        "a" * 400,
        "a" * 333,
        "xy" * 100,
        "yx" * 90,
        "\0" * 70,
        "\0" * 60,
    ]
    texts += [
        f"<{passage}>",
        f"({passage})",
        f"[{passage[:49]}]",
        passage[:25],
        passage[25:],
    ]
    texts += [generator.words(10) * 3]
    generator.random.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(50, 1 << 20), (50, 40), (9, 2000)]
)
def test_spans_cover_text_repeated_from_earlier_documents(
    frame, like_a_cluster, length, bucket_bytes
):
    docs = make_docs_with_repeats() + edge_case_docs()
    spans_df = find_repeats(
        frame(DOCS_SCHEMA, docs), min_length=length, bucket_bytes=bucket_bytes
    )
    expected = brute_force.repeated_spans(docs, length)
    assert row_multiset(spans_df) == row_multiset(
        (*doc, spans) for doc, spans in zip(docs, expected)
    )


def test_very_long_repeats_are_matched_in_full(frame):
    long_text = TextGenerator(3).words(200_000)
    dashes = "-" * 1_000_000
    docs = [(1, long_text), (2, f"{long_text}!"), (3, dashes), (4, f"!{dashes}")]
    spans_df = find_repeats(frame(DOCS_SCHEMA, docs)).select("doc_id", "spans")
    expected = [
        (1, []),
        (2, [(0, len(long_text.encode()))]),
        (3, []),
        (4, [(1, 1_000_001)]),
    ]
    assert row_multiset(spans_df) == row_multiset(expected)


def test_repeat_group_lists_every_occurrence_of_the_full_passage(frame):
    passage = TextGenerator(4).words(60).encode("ascii", "ignore").decode()
    delimiters = [chr(code) for code in range(33, 91)]
    docs = [
        (n, f"{delimiter * (n % 7 + 1)}{passage}{delimiter}")
        for n, delimiter in enumerate(delimiters)
    ]
    groups = repeat_groups(frame(DOCS_SCHEMA, [*docs, docs[5], (99, None)]).coalesce(2))
    assert row_multiset(groups) == row_multiset(
        (0, 1, len(passage), n, n % 7 + 1) for n, _ in docs
    )


def test_repeat_groups_contain_identical_passages_and_cover_all_spans(frame):
    docs = make_docs_with_repeats()
    encoded = [text.encode() for _, text in docs]
    covered = defaultdict(set)
    for first_id, first_start, length, doc_id, start in repeat_groups(
        frame(DOCS_SCHEMA, docs)
    ).collect():
        assert (
            encoded[doc_id][start : start + length]
            == encoded[first_id][first_start : first_start + length]
        )
        covered[doc_id].update(
            range(start, start + length) if doc_id > first_id else ()
        )
    for doc_id, spans in enumerate(brute_force.repeated_spans(docs, 50)):
        assert covered[doc_id] == {offset for span in spans for offset in range(*span)}


def test_cut_repeats_preserves_multibyte_characters_and_other_columns(frame):
    passage = "0123456789" * 6
    docs = [(1, f"é{passage}é"), (2, f"©{passage}è"), (3, None)]
    cleaned_df = cut_repeats(with_clashing_columns(frame(DOCS_SCHEMA, docs)))
    assert row_multiset(cleaned_df.select("doc_id", "text")) == row_multiset(
        [docs[0], (2, "©è"), docs[2]]
    )
    assert_clashing_columns_intact(cleaned_df)


def test_repeated_passages_match_reference_on_sample_corpus(spark, corpus):
    def build_expected_row(
        doc_id: int, text: str, spans: list[tuple[int, int]]
    ) -> tuple:
        original = cleaned = text.encode()
        for start, end in reversed(spans):
            cleaned = cleaned[:start] + cleaned[end:]
        return (
            doc_id,
            len(original),
            len(original) - len(cleaned),
            len(spans),
            sha256(cleaned).hexdigest(),
        )

    docs = read_corpus_rows(corpus, "documents", "doc_id", "text")
    expected = (
        build_expected_row(*d, spans)
        for d, spans in zip(docs, brute_force.repeated_spans(docs, 50))
    )
    assert row_multiset(queries.repeated_passages(spark, corpus)) == row_multiset(
        expected
    )
