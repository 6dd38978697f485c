"""Word shingling, with a prefilter that prunes most documents before pairwise comparison."""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import factorize, is_first_occurrence, mix64, text_chunk_slices
from tillbook.llm.frames import materialise
from tillbook.llm.parcels import (
    ANY_BUCKET,
    Batches,
    BucketFilter,
    BucketShuffle,
    bucket_count,
    map_buckets,
)
from tillbook.llm.spans import to_list_array
from tillbook.llm.words import split_words, build_word_byte_table

_WORD_BYTES = build_word_byte_table(rb"[^\x20\x09-\x0D]")
_BATCH_TEXT_BYTES = 2 << 20
# A posting represents `weight` shingles of a document. Bucket and key come from the shingle hash.
_POSTING = pa.schema(
    dict(bucket=pa.int32(), key=pa.uint32(), doc=pa.int64(), weight=pa.int32())
)
# Partial count of a document's shingles that also occur elsewhere, bucketed by document hash.
_SUBTOTAL = pa.schema(dict(bucket=pa.int32(), tag=pa.int64(), shared=pa.int64()))
# There is at most one subtotal per posting, so bucket sizes stay bounded even with fewer buckets.
_POSTING_BUCKETS_PER_REPLY = 8


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of each shingle, deduplicated within each text."""
    text_indices, hashes = [], []
    for chunk in text_chunk_slices(texts):
        text_idx, _, chunk_hashes = split_words(texts[chunk], _WORD_BYTES).windows(
            width, or_fewer=True
        )
        is_first = is_first_occurrence(
            factorize(chunk_hashes + mix64(text_idx).view(np.int64))
        )
        text_indices.append(text_idx[is_first] + chunk.start)
        hashes.append(chunk_hashes[is_first])
    return np.concatenate(text_indices), np.concatenate(hashes)


def _postings(batches: Batches, due: BucketFilter, width: int, buckets: int) -> Batches:
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"], _BATCH_TEXT_BYTES):
            text_idx, hashes = _shingles(batch["text"][chunk], width)
            doc_tags = batch["tag"][chunk].take(text_idx)
            weights = np.ones(len(text_idx), np.int32)
            columns = [
                (hashes >> 32) % buckets,
                hashes.astype(np.uint32),
                doc_tags,
                weights,
            ]
            yield pa.record_batch(columns, _POSTING).filter(due(columns[0]))


def _combine_shared_postings(postings: pa.RecordBatch) -> pa.RecordBatch:
    """Sum the weights of shared shingles by document, and keep one posting per shingle.

    A batch then emits each shingle only once, however many documents share it.
    """
    bucket, key, doc, weight = (column.to_numpy() for column in postings.columns)
    codes = factorize(bucket.astype(np.int64) << 32 | key)
    is_aggregated = bucket == ANY_BUCKET
    is_shared = is_aggregated | (np.bincount(codes)[codes] > 1)
    is_first = is_first_occurrence(codes) & ~is_aggregated
    deduped = [
        bucket[is_first],
        key[is_first],
        doc[is_first],
        np.where(is_shared, 0, weight)[is_first],
    ]

    sums = (
        pa.table(postings.filter(is_shared))
        .group_by("doc")
        .aggregate([("weight", "sum")])
    )
    sentinel_keys = np.full(len(sums), ANY_BUCKET), np.zeros(len(sums), np.uint32)
    aggregated = [*sentinel_keys, sums["doc"].to_numpy(), sums["weight_sum"].to_numpy()]
    return pa.concat_batches(
        [pa.record_batch(deduped, _POSTING), pa.record_batch(aggregated, _POSTING)]
    )


def _subtotals(whole_buckets: Batches, due: BucketFilter, buckets: int) -> Batches:
    """Yield per-document counts of shared shingles for each bucket of postings."""
    for postings in map(_combine_shared_postings, whole_buckets):
        sums = postings.filter(postings["bucket"].to_numpy() == ANY_BUCKET)
        bucket = (mix64(sums["doc"].to_numpy()) % buckets).astype(np.int32)
        columns = [bucket, sums["doc"], sums["weight"].cast(pa.int64())]
        yield pa.record_batch(columns, _SUBTOTAL).filter(due(bucket))


def _sum_subtotals(subtotals: pa.RecordBatch) -> pa.RecordBatch:
    sums = (
        pa.table(subtotals).group_by(["bucket", "tag"]).aggregate([("shared", "sum")])
    )
    return pa.record_batch(
        [sums[name].to_numpy() for name in ("bucket", "tag", "shared_sum")], _SUBTOTAL
    )


def _shared_counts(subtotals: pa.RecordBatch) -> Batches:
    yield _sum_subtotals(subtotals).drop_columns("bucket")


def shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Replace the ``text`` of each ``doc`` with its set of ``shingles`` and the set's ``size``.

    A document can only reach the similarity ``threshold`` if at least that fraction of its shingles
    occurs elsewhere in the corpus. Shared shingles are counted across the whole corpus, and
    documents below the threshold get an empty set. Hash collisions and duplicate ids can only
    increase the count, so the filter has no false negatives.
    """

    @F.arrow_udf("size bigint, shingles array<bigint>")
    def build_shingle_sets(texts: pa.Array, shared_counts: pa.Array) -> pa.Array:
        def process_chunk(chunk: slice) -> pa.Array:
            num_rows = chunk.stop - chunk.start
            text_idx, hashes = _shingles(texts[chunk], width)
            sizes = np.bincount(text_idx, minlength=num_rows)
            is_candidate = (
                shared_counts[chunk].to_numpy() * threshold.denominator
                >= sizes * threshold.numerator
            )
            sets = to_list_array(
                hashes[is_candidate[text_idx]],
                text_idx[is_candidate[text_idx]],
                num_rows,
            )
            return pa.record_batch(dict(size=sizes, shingles=sets)).to_struct_array()

        return pa.concat_arrays(
            [process_chunk(chunk) for chunk in text_chunk_slices(texts)]
        )

    tagged_docs = docs.withColumn("tag", F.coalesce("doc", F.xxhash64("text")))
    buckets = bucket_count(docs, _BATCH_TEXT_BYTES)
    build_postings = partial(_postings, width=width, buckets=buckets)
    sorted_docs = tagged_docs.select("tag", "text").sortWithinPartitions("tag", "text")
    posting_shuffle = BucketShuffle(
        _POSTING, build_postings, _combine_shared_postings, buckets
    )
    sum_buckets = buckets // _POSTING_BUCKETS_PER_REPLY + 1
    sum_shuffle = BucketShuffle(
        _SUBTOTAL, partial(_subtotals, buckets=sum_buckets), _sum_subtotals, sum_buckets
    )
    counts = map_buckets(
        sorted_docs,
        posting_shuffle,
        _shared_counts,
        "tag bigint, shared bigint",
        sum_shuffle,
    )
    shared_totals = materialise(
        counts.groupBy("tag").agg(F.sum("shared").alias("shared"))
    )
    with_counts = tagged_docs.join(shared_totals, "tag", "left")
    with_sets = with_counts.withColumn(
        "set", build_shingle_sets("text", F.zeroifnull("shared"))
    )
    return materialise(with_sets.select(*docs.drop("text").columns, "set.*"))
