"""Test the pipeline on a corpus with known defects, and every job on empty tables."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    TextGenerator,
    assert_clashing_columns_intact,
    row_multiset,
    with_clashing_columns,
    write_corpus,
)
from tillbook.llm import queries
from tillbook.llm.frames import materialise

EXPECTED_COLUMNS = {
    queries.jaccard_join: "doc_id n_shingles component_id n_links",
    queries.warc_round_trip: "page_id payload_bytes payload_digest record_type refers_to",
    queries.toxicity: "doc_id held_out score predicted",
    queries.personal_data: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    queries.balanced_shards: "doc_id size text_crc32 law shard slot grown_shard",
    queries.source_mix: "doc_id size source_size target taken source repeats",
    queries.quality_rules: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words"
    " base_failed kept distance",
    queries.decontamination: "doc_id n_words n_hit n_items items_sha256 contaminated",
    queries.repeated_passages: "doc_id n_bytes n_removed n_spans kept_sha256",
    queries.line_dedup: "doc_id n_removed removed text",
    corpus_pipeline.run: "doc_id text lang source shard slot",
}


@pytest.mark.parametrize("job", EXPECTED_COLUMNS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    result = job(spark, write_corpus(tmp_path))
    assert (result.columns, result.collect()) == (EXPECTED_COLUMNS[job].split(), [])


def test_each_stage_removes_only_the_expected_rows(spark, tmp_path):
    generator = TextGenerator(13)
    benchmark_text = generator.words(15)
    clean = [
        (n, generator.prose(150), "en", ["a", "b", None][n % 3]) for n in range(120)
    ]
    clean += [
        (None, generator.prose(150), None, "a"),
        (120, generator.prose(30_000), "en", "b"),
    ]
    low_quality = [
        (200, None, None, None),
        (201, "", "en", "a"),
        (202, "spam " * 90, "en", "a"),
    ]
    low_quality.append((203, generator.prose(90).replace(" ", "$$$ "), "en", "a"))
    duplicates = [
        clean[0],
        (300, clean[1][1], "en", "a"),
        (301, generator.edited(clean[2][1], 1), "en", "b"),
    ]
    contaminated = [(400, f"{generator.prose(150)} {benchmark_text}", "en", "a")]
    folder = write_corpus(
        tmp_path,
        clean + low_quality + duplicates + contaminated,
        benchmark=[(1, benchmark_text)],
    )

    docs = with_clashing_columns(queries.read_table(spark, folder, "documents"))
    columns, outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialise(stage(spark, docs, folder))
        outputs.append(row_multiset(docs.select(columns[:4])))

    assert outputs[:3] == [
        row_multiset(clean + duplicates + contaminated),
        row_multiset(clean + contaminated),
        row_multiset(clean),
    ]
    assert outputs[3] == outputs[4]
    assert outputs[3].keys() <= outputs[2].keys()
    assert {count for doc, count in outputs[3].items() if doc[3] == "a"} == {3}
    assert docs.columns == [*columns, "shard", "slot"]
    assert set(row_multiset(docs.select("shard", "slot")).values()) == {1}
    assert_clashing_columns_intact(docs)
