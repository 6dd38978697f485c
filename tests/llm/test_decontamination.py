"""Test benchmark n-gram decontamination against a brute-force scan of every word position."""

import pytest

from tests.comparing import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCS_SCHEMA,
    TextGenerator,
    assert_clashing_columns_intact,
    row_multiset,
    edge_case_docs,
    with_clashing_columns,
)
from tillbook.llm import queries, sql, words
from tillbook.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def make_contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    generator = TextGenerator(9)
    item_words = generator.words(30).split()
    shared_ngram = generator.words(10)
    items = [
        (2, " ".join(item_words)),
        (10, f"{shared_ngram} one"),
        (9, f"two {shared_ngram}"),
        (9, f"two {shared_ngram}"),
    ]
    items += [
        (3, "Short, ITEM!"),
        (4, "éclair"),
        (None, "no id"),
        (5, ""),
        (6, None),
        (7, "?!"),
    ]
    texts = [
        *(" ".join(item_words[:count]) for count in (9, 10, 11, 30)),
        " -\n".join(item_words[5:25]).encode().upper().decode(),
        " ".join([*item_words[:12], "gap", *item_words[12:]]),
        " ".join(item_words[:5]),
        " ".join(item_words[5:10]),
        f"short_item {shared_ngram} short item",
        "Éclair shortitem no id",
        f"{generator.words(200_000)} éclair",
    ]
    return [*enumerate(texts), *edge_case_docs()], items


@pytest.mark.parametrize("max_bytes", [1 << 20, 1000])
def test_matches_are_independent_of_broadcast_size_limit(frame, max_bytes):
    docs, items = make_contaminated_corpus()
    result_df = find_contamination(
        frame(DOCS_SCHEMA, docs),
        frame(BENCHMARK_SCHEMA, items),
        max_broadcast_bytes=max_bytes,
    )
    expected = brute_force.contamination(docs, items)
    assert row_multiset(
        result_df.select("doc_id", "n_words", "n_hit", "items")
    ) == row_multiset(expected)


def test_matches_are_verified_on_hash_collision(frame, monkeypatch):
    monkeypatch.setattr(
        words, "_word_hashes", lambda _, starts, ends: (ends - starts).astype("u8") % 2
    )
    docs, items = make_contaminated_corpus()
    result_df = find_contamination(
        frame(DOCS_SCHEMA, docs), frame(BENCHMARK_SCHEMA, items)
    )
    expected = brute_force.contamination(docs, items)
    assert row_multiset(
        result_df.select("doc_id", "n_words", "n_hit", "items")
    ) == row_multiset(expected)


def test_removes_contaminated_spans_or_documents(frame):
    docs = [
        (1, "Ünï: THE secret, answer; é the secret answer"),
        (2, "the answer"),
        (3, None),
    ]
    docs_df = with_clashing_columns(frame(DOCS_SCHEMA, docs))
    benchmark_df = frame(BENCHMARK_SCHEMA, [(1, "the secret answer")])
    cleaned_df = cut_contamination(docs_df, benchmark_df)
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert row_multiset(cleaned_df.select("doc_id", "text")) == row_multiset(
        [(1, "Ünï: ; é "), *docs[1:]]
    )
    assert row_multiset(filtered_df.select("doc_id", "text")) == row_multiset(docs[1:])
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 3
    assert_clashing_columns_intact(cleaned_df.union(filtered_df))


def test_sample_corpus_matches_sql(spark, corpus):
    result_df = queries.decontamination(spark, corpus)
    assert_matches_sql(result_df, sql.DECONTAMINATION, corpus)
    assert not result_df.filter("contaminated").isEmpty()
