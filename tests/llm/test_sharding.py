"""Test shard assignment against a sequential reference implementation."""

import random
from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_clashing_columns_intact,
    row_multiset,
    edge_case_docs,
    read_corpus_rows,
    with_clashing_columns,
)
from tillbook.llm import queries
from tillbook.llm.prefix_sums import with_prefix_sums
from tillbook.llm.sharding import assign_shards, write_shards


def size(text: str | None) -> int:
    return len((text or "").encode()) + 1


def assign_shards_sequentially(docs: list[tuple], num_shards: int) -> list[tuple]:
    total_size = sum(size(text) for _, text in docs)
    offset = 0
    row_counts = Counter()
    assignments = []
    for doc_id, text in sorted(
        docs, key=lambda d: (d[0] is not None, d[0], size(d[1]))
    ):
        shard = (2 * offset + size(text)) * num_shards // (2 * total_size)
        assignments.append((doc_id, text, shard, row_counts[shard]))
        offset, row_counts[shard] = offset + size(text), row_counts[shard] + 1
    return assignments


@pytest.mark.parametrize("shards", [1, 7, 5000])
def test_shards_are_balanced_by_byte_size(frame, like_a_cluster, shards):
    rng = random.Random(0)
    docs = [(rng.randrange(300), "é" * rng.randrange(2000)) for _ in range(900)]
    docs += [*edge_case_docs(), (150, "x" * 10**6), *[(7, "copy")] * 500]
    docs_df = with_clashing_columns(frame(DOCS_SCHEMA, docs)).withColumn(
        "Shard", F.lit("replaced")
    )
    sharded_df = assign_shards(docs_df, shards)
    assert row_multiset(
        sharded_df.select("doc_id", "text", "shard", "slot")
    ) == row_multiset(assign_shards_sequentially(docs, shards))
    assert_clashing_columns_intact(sharded_df)


def test_prefix_sums_spread_a_skewed_key_across_partitions(spark, like_a_cluster):
    skewed_df = spark.range(80_000, numPartitions=16).select(F.lit(1).alias("key"))
    indexed_df = with_prefix_sums(skewed_df, ["key"], index=F.lit(1)).withColumn(
        "task", F.spark_partition_id()
    )
    table = indexed_df.toArrow()
    assert sorted(table["index"].to_pylist()) == list(range(80_000))
    assert max(Counter(table["task"].to_pylist()).values()) <= 20_000


def test_write_shards_preserves_row_order(frame, like_a_cluster, tmp_path):
    docs = frame(DOCS_SCHEMA, [(n * 7 % 100, "abc") for n in range(100)])
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"))
    for shard in range(2):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        ids = [
            n for path in part_files for n in pq.read_table(path)["doc_id"].to_pylist()
        ]
        assert ids == list(range(50 * shard, 50 * shard + 50))


def test_shards_match_reference_on_sample_corpus(spark, corpus):
    expected = (
        (doc_id, size(text), crc32(text.encode()), "bytes", shard, slot, None)
        for doc_id, text, shard, slot in assign_shards_sequentially(
            read_corpus_rows(corpus, "documents", "doc_id", "text"), 8
        )
    )
    assert row_multiset(queries.balanced_shards(spark, corpus)) == row_multiset(
        expected
    )
