"""Partition a corpus so that identical substrings of a given length land in the same bucket.

A window is the substring of that length at one position of a text. Its anchor (minimizer) is the
minimum hash of its shorter substrings, and determines its bucket. Adjacent windows usually share an
anchor, so they are shuffled together as one text fragment. Every window belongs to exactly one
fragment. For hot anchors that would skew a bucket, longer substrings are hashed instead.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    update_hashes,
    factorize,
    uint64_windows,
    expand_counts,
    flatten_bytes,
    is_run_start,
    mix64,
)
from tillbook.llm.parcels import (
    ANY_BUCKET,
    Batches,
    BucketFilter,
    BucketShuffle,
    bucket_count,
)
from tillbook.llm.suffix_arrays import to_padded_matrix, sketch

# A copy record has no text and references its origin, an identical fragment in an earlier document.
FRAGMENT_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "anchor": pa.uint32(),
        "doc": pa.int64(),
        "position": pa.int64(),
        "text": pa.binary(),
        "copy_length": pa.int32(),
        "origin_doc": pa.int64(),
        "origin_position": pa.int64(),
    }
)

# Anchor lengths as fractions of the window length, in the order they are tried.
_ANCHOR_FRACTIONS = (0.4, 0.7, 1.0)
_MAX_WINDOWS = 64
_CHUNK_BYTES = 1 << 16
_CHUNKS_PER_BATCH = 128
# An anchor is hot if at least this many sampled fragments have it, equivalent to about half a bucket.
_HOT_ANCHOR_SAMPLES = 32
_MAX_HOT_ANCHORS = 1 << 23
_TEXTS_PER_SAMPLED_TEXT = 16


def _window_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes."""
    lanes = uint64_windows(data).copy()
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        update_hashes(hashes, lanes[offset : offset + len(hashes)])
    return hashes


def _anchors(chunk: bytes, length: int, level: int) -> np.ndarray:
    """Compute the anchor of every window in the chunk."""
    anchor_length = max(8, round(length * _ANCHOR_FRACTIONS[level]))
    min_hashes = _window_hashes(chunk, anchor_length)
    covered = 1
    num_substrings = length - anchor_length + 1
    while covered < num_substrings:
        step = min(covered, num_substrings - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _gather_bytes(chunk: bytes, starts: np.ndarray, sizes: np.ndarray) -> bytes:
    matrix, valid_mask = to_padded_matrix(chunk, starts, sizes)
    return matrix[valid_mask].tobytes()


def _split_into_fragments(
    chunk: bytes,
    text_ends: np.ndarray,
    length: int,
    crowded: Sequence[np.ndarray],
    level: int = 0,
) -> list[np.ndarray]:
    """Return the start, size and anchor of each fragment in a chunk, given its text end offsets.

    ``crowded`` holds the hot anchors per level. Their fragments are split again at the next level.
    """
    anchors = _anchors(chunk, length, level)
    is_boundary = is_run_start(anchors)
    text_boundaries = np.append(text_ends, np.maximum(text_ends - length + 1, 0))
    is_boundary[text_boundaries[text_boundaries < len(is_boundary)]] = True
    run_starts = np.flatnonzero(is_boundary)
    in_one_text = (
        run_starts + length
        <= text_ends[np.searchsorted(text_ends, run_starts, "right")]
    )
    window_counts = np.diff(run_starts, append=len(is_boundary)) * in_one_text

    run_idx, fragment_idx = expand_counts(-(-window_counts // _MAX_WINDOWS))
    starts, anchors = (
        run_starts[run_idx] + fragment_idx * _MAX_WINDOWS,
        anchors[run_starts[run_idx]],
    )
    sizes = (
        np.minimum(window_counts[run_idx] - fragment_idx * _MAX_WINDOWS, _MAX_WINDOWS)
        + length
        - 1
    )
    hot_anchors = crowded[level] if level < len(crowded) else anchors[:0]
    is_hot = np.searchsorted(hot_anchors, anchors) < np.searchsorted(
        hot_anchors, anchors, "right"
    )
    if not is_hot.any():
        return [starts, sizes, anchors]

    text_ends = np.cumsum(sizes[is_hot])
    subfragments = _split_into_fragments(
        _gather_bytes(chunk, starts[is_hot], sizes[is_hot]),
        text_ends,
        length,
        crowded,
        level + 1,
    )
    subfragments[0] += (starts[is_hot] + sizes[is_hot] - text_ends)[
        np.searchsorted(text_ends, subfragments[0], "right")
    ]
    return [
        np.append(original[~is_hot], resplit)
        for original, resplit in zip((starts, sizes, anchors), subfragments)
    ]


def _iter_chunks(data: bytes, offsets: np.ndarray, length: int) -> Iterator[tuple]:
    """Yield each chunk's start, bytes and text end offsets. Every window is in exactly one chunk."""
    for start in range(0, len(data) - length + 1, _CHUNK_BYTES):
        chunk = data[start : start + _CHUNK_BYTES + length - 1]
        low, high = np.searchsorted(offsets, [start + 1, start + len(chunk)])
        yield start, chunk, offsets[low : high + 1] - start


def _sample_fragments(
    batches: Batches, length: int, crowded: Broadcast, one_in: int
) -> Batches:
    for batch in batches:
        samples = [np.empty((2, 0), np.uint64)]
        for _, chunk, text_ends in _iter_chunks(*flatten_bytes(batch["text"]), length):
            starts, sizes, anchors = _split_into_fragments(
                chunk, text_ends, length, crowded.value
            )
            content_hashes = sketch(chunk, starts, sizes)
            samples.append(
                np.stack([anchors, content_hashes])[:, content_hashes % one_in == 0]
            )
        yield pa.record_batch(
            [*np.hstack(samples).view(np.int64)], ["anchor", "content"]
        )


def _find_hot_anchors(texts: DataFrame, length: int, bucket_bytes: int) -> Broadcast:
    """Broadcast, for each level, the anchors shared by enough distinct fragments to skew a bucket.

    Hot anchors are estimated from a sample. At most 64 MB are kept per level, in ascending order.
    Missing one only makes its bucket larger and does not affect the results.
    """
    one_in = max(1, bucket_bytes // _HOT_ANCHOR_SAMPLES**2)
    text_sample_interval = min(one_in, _TEXTS_PER_SAMPLED_TEXT)
    sampled_texts = texts.select("text").sample(1 / text_sample_interval, seed=0)
    broadcast = texts.sparkSession.sparkContext.broadcast
    hot_anchors = broadcast([])
    for _ in _ANCHOR_FRACTIONS[:-1]:
        sampler = partial(
            _sample_fragments,
            length=length,
            crowded=hot_anchors,
            one_in=one_in // text_sample_interval,
        )
        samples = sampled_texts.mapInArrow(
            sampler, "anchor bigint, content bigint"
        ).distinct()
        counts = (
            samples.groupBy("anchor")
            .count()
            .filter(F.col("count") >= _HOT_ANCHOR_SAMPLES)
        )
        most_frequent = counts.orderBy(F.desc("count"), "anchor").limit(
            _MAX_HOT_ANCHORS
        )
        anchors = (
            most_frequent.select("anchor")
            .toArrow()["anchor"]
            .to_numpy()
            .view(np.uint64)
        )
        if not len(anchors):
            break
        hot_anchors = broadcast([*hot_anchors.value, np.sort(anchors)])
    return hot_anchors


def _iter_fragment_batches(
    batches: Batches, due: BucketFilter, length: int, buckets: int, crowded: Broadcast
) -> Batches:
    def build_fragment_batch(
        start: int, chunk: bytes, text_ends: np.ndarray
    ) -> pa.RecordBatch:
        fragments = _split_into_fragments(chunk, text_ends, length, crowded.value)
        bucket = mix64(fragments[-1]) % buckets
        is_selected = due(bucket)
        starts, sizes, anchors, bucket = (
            column[is_selected] for column in (*fragments, bucket)
        )
        value_offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(value_offsets),
            pa.py_buffer(_gather_bytes(chunk, starts, sizes)),
        ]
        text_idx = np.searchsorted(offsets, start + starts, "right") - 1
        positions = (
            batch["base"].to_numpy()[text_idx] + start + starts - offsets[text_idx]
        )
        fragment_texts = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        location_columns = [
            bucket,
            anchors.astype(np.uint32),
            batch["doc"].take(text_idx),
            positions,
        ]
        return pa.record_batch(
            [*location_columns, fragment_texts, *[np.zeros_like(starts)] * 3],
            FRAGMENT_SCHEMA,
        )

    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        for chunks in batched(_iter_chunks(data, offsets, length), _CHUNKS_PER_BATCH):
            yield pa.concat_batches([build_fragment_batch(*chunk) for chunk in chunks])


def shares_anchor(fragments: pa.RecordBatch) -> np.ndarray:
    """Flag fragments whose anchor also occurs in another document, a precondition for duplicates."""
    doc_ids = fragments["doc"].to_numpy()
    anchor_codes = factorize(fragments["anchor"])
    representative_doc = np.zeros_like(doc_ids)
    representative_doc[anchor_codes] = doc_ids
    return (
        np.bincount(anchor_codes, doc_ids != representative_doc[anchor_codes])[
            anchor_codes
        ]
        > 0
    )


def _combine_duplicate_fragments(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Keep duplicate fragments in their first and last document; replace the rest with copy records.

    Two documents are enough to detect a duplicate, so even a passage that occurs in a third of the
    corpus does not skew a bucket.
    """
    is_shared = shares_anchor(fragments)
    unshared, fragments = fragments.filter(~is_shared), fragments.filter(is_shared)
    doc_ids = fragments["doc"].to_numpy()
    positions = fragments["position"].to_numpy()
    text_codes = factorize(fragments["text"])
    sizes = pc.binary_length(fragments["text"]).to_numpy()

    def reduce_by_text(
        reducer: np.ufunc, values: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        reduced = np.zeros(len(values), np.int64)
        reduced[text_codes[mask]] = values[mask]
        reducer.at(reduced, text_codes[mask], values[mask])
        return reduced[text_codes]

    first_doc, last_doc = (
        reduce_by_text(reducer, doc_ids, sizes > 0)
        for reducer in (np.minimum, np.maximum)
    )
    is_copy = (sizes > 0) & (first_doc < doc_ids) & (doc_ids < last_doc)
    copy_values = {
        "bucket": pa.scalar(ANY_BUCKET, pa.int32()),
        "text": b"",
        "copy_length": sizes,
        "origin_doc": first_doc,
        "origin_position": reduce_by_text(np.minimum, positions, doc_ids == first_doc),
    }
    columns = (
        (
            pc.if_else(is_copy, copy_values[name], fragments[name])
            if name in copy_values
            else fragments[name]
        )
        for name in FRAGMENT_SCHEMA.names
    )
    return pa.concat_batches(
        [unshared, pa.record_batch(list(columns), FRAGMENT_SCHEMA)]
    )


def fragment_shuffle(texts: DataFrame, length: int, bucket_bytes: int) -> BucketShuffle:
    """Plan the shuffle of ``doc``, ``base`` and ``text`` into buckets of :data:`FRAGMENT_SCHEMA` records.

    Each bucket receives the windows at about ``bucket_bytes`` positions, which are offset by ``base``.
    Fragments overlap and total four times the size of the texts, so they are shuffled in two waves.
    """
    hot_anchors = _find_hot_anchors(texts, length, bucket_bytes)
    buckets = bucket_count(texts, bucket_bytes)
    producer = partial(
        _iter_fragment_batches, length=length, buckets=buckets, crowded=hot_anchors
    )
    return BucketShuffle(
        FRAGMENT_SCHEMA, producer, _combine_duplicate_fragments, buckets, waves=2
    )
