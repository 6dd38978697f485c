"""Test the toxicity classifier on unseen documents. The toxic terms here are synthetic."""

from zlib import crc32

import pytest

from tests.llm.corpora import (
    DOCS_SCHEMA,
    TextGenerator,
    assert_clashing_columns_intact,
    row_multiset,
    edge_case_docs,
    read_corpus_rows,
    with_clashing_columns,
    write_corpus,
)
from tillbook.llm import queries
from tillbook.llm.toxicity import load_model, save_model, score_toxicity, train_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 4 == 2


def make_labelled_docs() -> tuple[list[tuple], list[tuple]]:
    generator = TextGenerator(5)
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    suffix_factories = [lambda: "", lambda: f"grxq{generator.word()} snÿx"]
    return [
        (n, f"{generator.words(40)} {suffix_factories[toxic]()}") for n, toxic in labels
    ], labels


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_corpus):
    labels = dict(read_corpus_rows(large_corpus, "labels", "doc_id", "toxic"))
    rows = queries.toxicity(spark, large_corpus).collect()
    assert len(rows) == 10_000
    assert all(r.held_out == is_held_out(r.doc_id) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    clean_predictions, toxic_predictions = (
        [r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == label]
        for label in (0, 1)
    )
    assert sum(toxic_predictions) >= 0.9 * len(toxic_predictions)
    assert sum(clean_predictions) <= 0.01 * len(clean_predictions)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    docs, labels = make_labelled_docs()
    flipped_labels = [(n, toxic ^ is_held_out(n)) for n, toxic in labels]
    documents = [(*doc, None, None) for doc in docs]
    baseline_df, flipped_df = (
        queries.toxicity(
            spark,
            write_corpus(tmp_path_factory.mktemp("c"), documents, labels=label_rows),
        )
        for label_rows in (labels, flipped_labels)
    )
    assert row_multiset(baseline_df) == row_multiset(flipped_df)


def test_saved_model_scores_edge_case_and_long_texts_without_truncation(
    spark, frame, tmp_path
):
    docs, labels = make_labelled_docs()
    edge_case_labels = [
        (None, 1),
        (1, None),
        (5, 0),
        (9001, 0),
        (9005, 0),
        (9005, 0),
        (123456, 1),
    ]
    train_df = with_clashing_columns(frame(DOCS_SCHEMA, docs + edge_case_docs()))
    trained_model = train_toxicity(
        train_df, frame(LABELS_SCHEMA, labels + edge_case_labels)
    )
    save_model(spark, trained_model, str(tmp_path / "model.json"))
    loaded_model = load_model(spark, str(tmp_path / "model.json"))
    assert loaded_model == trained_model

    long_text = TextGenerator(6).words(200_000)
    unseen_docs = [
        (1, "Bade GRXQliwa fimo SNŸX"),
        (2, long_text),
        (3, long_text + " grxqba snÿx" * 5000),
    ]
    scored_df = score_toxicity(
        with_clashing_columns(frame(DOCS_SCHEMA, unseen_docs + edge_case_docs())),
        loaded_model,
    )
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert {n for n, score in scores.items() if score >= 0.3} == {1, 3}
    assert scores[9001] == scores[9002]
    assert_clashing_columns_intact(scored_df)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.1), ([(9005, 0)], 0.05), ([(9005, 1)], 0.55)]
)
def test_score_is_constant_when_a_class_is_missing(frame, labels, score):
    docs = frame(DOCS_SCHEMA, edge_case_docs())
    scored_df = score_toxicity(docs, train_toxicity(docs, frame(LABELS_SCHEMA, labels)))
    assert {row.score for row in scored_df.collect()} == {score}
