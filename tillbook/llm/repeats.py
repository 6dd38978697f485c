"""Exact substring deduplication across documents, using one small suffix array per bucket.

The corpus is split into overlapping fragments and bucketed so that all occurrences of a
minimum-length substring are co-located. Each bucket's suffix array yields the repeat groups that are
maximal within its fragments. A longer passage appears as a chain of groups, which are then merged.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    factorize,
    expand_counts,
    is_first_occurrence,
    flatten_bytes,
    merge_ranges,
    is_run_start,
)
from tillbook.llm.fragments import fragment_shuffle, shares_anchor
from tillbook.llm.frames import alias_columns, materialise, unwrap_row, wrap_row
from tillbook.llm.parcels import map_buckets
from tillbook.llm.spans import SPANS_TYPE, to_span_array, remove_spans
from tillbook.llm.suffix_arrays import find_maximal_repeats
from tillbook.operators.joins import lookup

# A position's low bits are an offset into the text. Its high bits distinguish texts with the same id.
_OFFSET_BITS = 32
_CORPUS_ORDER = [("doc", "ascending"), ("position", "ascending")]
_RANGES_PER_GROUP = 1 << 14
_OCCURRENCES_SCHEMA = (
    "first_doc bigint, first_position bigint, length bigint, doc bigint, position bigint,"
    " fragment bigint"
)


class _Bucket:
    """A bucket's fragments, deduplicated within each document and concatenated in document order."""

    def __init__(self, records: pa.RecordBatch) -> None:
        is_copy = records["copy_length"].to_numpy() > 0
        self.copies = records.filter(is_copy)
        fragments = records.filter(~is_copy & shares_anchor(records)).sort_by(
            _CORPUS_ORDER
        )
        docs = fragments["doc"].to_numpy()
        fragment_ids = factorize(
            np.cumsum(is_run_start(docs)) << 32 | factorize(fragments["text"])
        )
        self.data, self.offsets = flatten_bytes(
            fragments["text"].filter(is_first_occurrence(fragment_ids))
        )
        self.docs = docs[is_first_occurrence(fragment_ids)]
        self._recurrences = np.bincount(fragment_ids)
        self._first_recurrence = np.cumsum(self._recurrences) - self._recurrences
        self._positions = fragments["position"].to_numpy()[
            np.argsort(fragment_ids, kind="stable")
        ]

    def fragment_at(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Return the index of the fragment containing each byte offset in ``data``."""
        return np.searchsorted(self.offsets, byte_offsets, "right") - 1

    def in_corpus(
        self, byte_offsets: np.ndarray, *, once: bool = False
    ) -> tuple[np.ndarray, ...]:
        """Map ``data`` offsets to the corpus as (input index, doc, fragment start, position)."""
        fragment = self.fragment_at(byte_offsets)
        indices, occurrence = expand_counts(
            np.ones_like(fragment) if once else self._recurrences[fragment]
        )
        fragment = fragment[indices]
        starts = self._positions[self._first_recurrence[fragment] + occurrence]
        return (
            indices,
            self.docs[fragment],
            starts,
            starts + byte_offsets[indices] - self.offsets[fragment],
        )


def _duplicate_ranges(
    records: pa.RecordBatch, min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges covered by a bucket's repeat groups, except in each group's first document."""
    bucket = _Bucket(records)
    match_lengths = np.zeros(len(bucket.data), np.int32)
    for length, *byte_offsets in find_maximal_repeats(
        bucket.data, bucket.offsets, bucket.docs, min_length
    ):
        doc, first_doc = (
            bucket.docs[bucket.fragment_at(offsets)] for offsets in byte_offsets
        )
        match_lengths[byte_offsets[0][doc > first_doc]] = length
    starts = np.flatnonzero(match_lengths > 0)
    _, starts, ends = merge_ranges(
        bucket.fragment_at(starts), starts, starts + match_lengths[starts]
    )
    indices, doc, _, position = bucket.in_corpus(starts)
    names = ["doc", "position", "length"]
    yield pa.record_batch(
        [doc, position, (ends - starts)[indices].astype(np.int32)], names
    )
    yield bucket.copies.select(["doc", "position", "copy_length"]).rename_columns(names)


def _occurrences(records: pa.RecordBatch, min_length: int) -> Iterator[pa.RecordBatch]:
    """Yield all occurrences of a bucket's repeat groups, then its copies with a null ``fragment``."""
    bucket = _Bucket(records)
    names = ["first_doc", "first_position", "length", "doc", "position", "fragment"]
    for length, *byte_offsets in find_maximal_repeats(
        bucket.data, bucket.offsets, bucket.docs, min_length
    ):
        indices, doc, fragment, position = bucket.in_corpus(byte_offsets[0])
        _, first_doc, _, first_position = bucket.in_corpus(
            byte_offsets[1][indices], once=True
        )
        lengths = np.full(len(doc), length)
        yield pa.record_batch(
            [first_doc, first_position, lengths, doc, position, fragment], names
        )
    copies = bucket.copies.select(
        ["origin_doc", "origin_position", "copy_length", *names[3:5]]
    )
    columns = [*copies.columns, pa.nulls(len(copies))]
    yield pa.record_batch([column.cast(pa.int64()) for column in columns], names)


def _with_base_positions(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Wrap each row with its ``doc`` id and the ``base`` offset for positions in its text."""
    has_duplicate_ids = (
        not docs.groupBy(F.col(key).alias("doc")).count().filter("count > 1").isEmpty()
    )
    version = (
        F.shiftrightunsigned(F.xxhash64(text), _OFFSET_BITS + 1)
        if has_duplicate_ids
        else F.lit(0)
    )
    base = F.shiftleft(version.cast("bigint"), _OFFSET_BITS)
    return wrap_row(docs, doc=F.col(key).cast("bigint"), base=base, text=F.col(text))


def _scan_buckets(
    df: DataFrame,
    consumer: Callable,
    output_schema: str,
    min_length: int,
    bucket_bytes: int,
) -> DataFrame:
    if min_length < 8:
        raise ValueError("A repeat has at least 8 bytes.")
    texts = df.select("doc", "base", "text").dropna()
    shuffle = fragment_shuffle(texts, min_length, bucket_bytes)
    sorted_df = texts.sortWithinPartitions("doc", "base")
    return map_buckets(
        sorted_df, shuffle, partial(consumer, min_length=min_length), output_schema
    )


def _offset(position: str) -> Column:
    return F.col(position) % (1 << _OFFSET_BITS)


def _spans_by_text(ranges: pa.Table) -> pa.Table:
    """Merge ranges into ``doc``, ``base`` and ``spans`` per text. Requires all of a text's ranges."""
    ranges = ranges.sort_by(_CORPUS_ORDER)
    doc, position, length = (
        ranges[name].to_numpy() for name in ("doc", "position", "length")
    )
    base = position >> _OFFSET_BITS << _OFFSET_BITS
    is_new_text = is_run_start(doc, base)
    text_id = np.cumsum(is_new_text) - 1
    starts = (text_id << _OFFSET_BITS) + position - base
    text_id, *bounds = merge_ranges(text_id, starts, starts + length)
    spans = to_span_array(
        text_id,
        *(bound - (text_id << _OFFSET_BITS) for bound in bounds),
        is_new_text.sum(),
    )
    return pa.table(dict(doc=doc[is_new_text], base=base[is_new_text], spans=spans))


def find_repeats(
    docs: DataFrame,
    *,
    min_length: int = 50,
    bucket_bytes: int = 1 << 20,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add a ``spans`` column with the maximal UTF-8 byte ranges duplicated from earlier documents.

    A byte is in a span if it belongs to a substring of ``min_length`` bytes that also occurs in a
    text with a smaller integer ``key``. ``bucket_bytes`` sets the size of each suffix array and
    does not affect the result.

    Null texts and texts shorter than ``min_length`` have no spans. Rows with a null key are not
    compared with any other row, and rows with the same key are not compared with each other. An
    existing ``spans`` column is replaced; other columns pass through. Empty input gives empty output.
    """
    wrapped_df = _with_base_positions(docs, key, text)
    schema = "doc bigint, position bigint, length int"
    ranges = _scan_buckets(
        wrapped_df, _duplicate_ranges, schema, min_length, bucket_bytes
    )
    num_groups = ranges.count() // _RANGES_PER_GROUP + 1
    grouped = ranges.withColumn(
        "lot", F.pmod(F.xxhash64("doc"), F.lit(num_groups))
    ).groupBy("lot")
    spans = materialise(
        grouped.applyInArrow(
            _spans_by_text, f"doc bigint, base bigint, spans {SPANS_TYPE}"
        )
    )
    joined_df = wrapped_df.join(spans.hint("shuffle_hash"), ["doc", "base"], "left")
    return unwrap_row(
        joined_df.withColumn("spans", F.coalesce("spans", F.array())), "spans"
    )


def cut_repeats(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options: int
) -> DataFrame:
    """Remove the characters fully contained in a :func:`find_repeats` span, keeping all rows."""
    repeats_df = find_repeats(
        wrap_row(docs, doc_id=F.col(key), text=F.col(text)), **options
    )
    cleaned_text = remove_spans(
        F.col("text"), F.col("spans"), whole_characters=True
    ).cast("string")
    return unwrap_row(
        repeats_df.withColumn("row", F.col("row").withField(text, cleaned_text))
    )


def _resolve_copies(matches: DataFrame) -> DataFrame:
    """Propagate occurrences to each copy from its source fragment, which may itself be a copy."""
    copies = matches.filter("fragment IS NULL").selectExpr(
        "first_doc AS doc",
        "first_position AS fragment",
        "doc AS to_doc",
        "position AS to_fragment",
    )
    remapped_cols = {
        "doc": F.col("to_doc"),
        "position": F.expr("position - fragment + to_fragment"),
        "fragment": F.col("to_fragment"),
    }
    occurrences = frontier = matches.filter("fragment IS NOT NULL")
    while not frontier.isEmpty():
        propagated_df = frontier.join(copies, ["doc", "fragment"]).withColumns(
            remapped_cols
        )
        frontier = materialise(propagated_df.select(matches.columns))
        occurrences = occurrences.union(frontier)
    return occurrences.drop("fragment").distinct()


def repeat_groups(
    docs: DataFrame,
    *,
    min_length: int = 50,
    bucket_bytes: int = 1 << 20,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return all occurrences of passages of at least ``min_length`` bytes shared across documents.

    A group is identified by ``first_doc``, ``first_start`` and ``length``. It has one row per
    occurrence, including the first, with its ``key`` and ``start``. A passage extends as far as the
    same set of occurrences matches. If it contains a substring of ``min_length`` bytes that also
    occurs elsewhere, it may be returned as two groups that overlap that substring.

    Duplicate rows count once. Otherwise rows are handled as in :func:`find_repeats`.
    """
    wrapped_df = _with_base_positions(docs, key, text)
    matches = _scan_buckets(
        wrapped_df, _occurrences, _OCCURRENCES_SCHEMA, min_length, bucket_bytes
    )
    occurrences = materialise(_resolve_copies(matches))

    # Groups with the same occurrence offsets, relative to their first, are segments of the same passages.
    segment_keys = ["first_doc", "first_position", "length"]
    layout_hash = F.bit_xor(
        F.xxhash64("doc", F.col("position") - F.col("first_position"))
    )
    segments = occurrences.groupBy(segment_keys).agg(layout_hash.alias("layout"))
    end = F.col("first_position") + F.col("length")
    layout_window = Window.partitionBy("first_doc", "layout").orderBy(
        "first_position", "length"
    )
    prev_max_end = F.max(end).over(
        layout_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    passages = (
        segments.withColumn(
            "opens", F.coalesce(F.col("first_position") > prev_max_end, F.lit(True))
        )
        .withColumn("passage", F.count_if("opens").over(layout_window))
        .withColumn(
            "end", F.max(end).over(Window.partitionBy("first_doc", "layout", "passage"))
        )
        .filter("opens")
    )
    return lookup(occurrences, passages, segment_keys, "inner").select(
        "first_doc",
        *alias_columns(
            first_start=_offset("first_position"), length=F.expr("end - first_position")
        ),
        *alias_columns(**{key: F.col("doc"), "start": _offset("position")}),
    )
