"""Test PII detection and masking. All addresses, numbers and tokens here are synthetic."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_clashing_columns_intact,
    row_multiset,
    edge_case_docs,
    read_corpus_rows,
    with_clashing_columns,
)
from tillbook.llm import queries
from tillbook.llm.pii import HIGH_CONFIDENCE_DETECTORS, find_personal_data, mask_spans


def collect_pii_spans(frame, texts: list[str], **options) -> list[list[tuple]]:
    pii_df = find_personal_data(frame(DOCS_SCHEMA, enumerate(texts)), **options)
    return [
        list(map(tuple, spans))
        for _, spans in sorted(pii_df.select("doc_id", "spans").collect())
    ]


def test_high_confidence_detectors_match_reference_regexes(frame):
    fragments = [
        *(
            "a@b.c",
            "jo.1",
            "@",
            "@x",
            "_",
            "%",
            ".",
            "..",
            "-",
            " ",
            "  ",
            "+",
            "(",
            ")",
            "\n",
            "😀",
        ),
        *(
            "1.2.3.4",
            "255",
            "256",
            "0",
            "007",
            "99999999999",
            "4111111111111111",
            "4111 1111 ",
        ),
        *("+1 (555) 010-0199", " version ", " order ", "é"),
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    actual = collect_pii_spans(frame, texts, detectors=HIGH_CONFIDENCE_DETECTORS)
    for text, spans in zip(texts, actual, strict=True):
        assert [span[:3] for span in spans] == brute_force.find_pii_spans(text), text


def test_detection_validates_checksums_and_scores_context(frame):
    expected = {
        "GB82 WEST 1234 5698 7654 32": [("iban", 0, 27, 0.8)],
        "IBAN DE89370400440532013000.": [("iban", 5, 27, 1.0)],
        "IBAN DE88370400440532013000.": [],
        "4111111111111111": [("card", 0, 16, 0.75)],
        "4111111111111111 is my Visa": [("card", 0, 16, 1.0)],
        "order 4111111111111111": [("card", 6, 22, 0.55)],
        "card 4111111111111112": [],
        "SSN: 219-09-9999": [("ssn", 5, 16, 0.65)],
        "219-09-9999": [],
        "SSN: 000-09-9999": [],
        f"SSN {'and so on ' * 5}219-09-9999": [],
        "call (555) 010-0199": [("national_phone", 5, 19, 0.6)],
        "recall (555) 010-0199": [],
        "call +1 (555) 010-0199": [("phone", 5, 22, 1.0)],
        'token = "0123456789abcdef01234567"': [("credential", 9, 33, 0.6)],
        "0123456789abcdef01234567": [],
    }
    assert dict(zip(expected, collect_pii_spans(frame, list(expected)))) == expected


def test_long_runs_and_many_matches_take_linear_time(frame):
    runs = [
        "a" * 10**6,
        "1" * 10**6,
        "1 " * 300_000,
        "+1" + "(" * 10**6,
        "a@b" + ".c" * 300_000,
    ]
    actual = collect_pii_spans(frame, [*runs, "é 1.2.3.4 " * 30_000])
    assert actual[:5] == [[], [], [], [], [("email", 0, 600_003, 0.85)]]
    assert actual[5] == [("ip", 10 * n + 2, 10 * n + 9, 0.7) for n in range(30_000)]


def test_masking_replaces_only_detected_spans(frame):
    cases = [
        ("😀 a@b.example, 1.2.3.4 é", "😀 [EMAIL], [IP] é"),
        ("a@b.example", "[EMAIL]"),
        ("x1.2.3.4y@b.example!", "[EMAIL]!"),
        ("1.2.3.4+1 555 010 0199", "[IP][PHONE]"),
        *((text, text) for _, text in edge_case_docs()),
    ]
    docs = frame(DOCS_SCHEMA, [(None, text) for text, _ in cases]).withColumn(
        "spans", F.lit(0)
    )
    pii_df = find_personal_data(with_clashing_columns(docs))
    assert row_multiset(
        pii_df.select("text", mask_spans(F.col("text"), F.col("spans")))
    ) == row_multiset(cases)
    assert_clashing_columns_intact(pii_df)


def test_pii_matches_reference_on_sample_corpus(spark, corpus):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, corpus).collect()
    }
    for doc_id, text in read_corpus_rows(corpus, "documents", "doc_id", "text"):
        spans = brute_force.find_pii_spans(text)
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(s[0] == kind for s in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert rows_by_id[doc_id][1:6] == (
            *counts,
            sha256(",".join(span_strings).encode()).hexdigest(),
        )
        span_diff = set(filter(None, rows_by_id[doc_id].spans.split(","))) ^ set(
            span_strings
        )
        assert all(span.startswith("credential:") for span in span_diff)
