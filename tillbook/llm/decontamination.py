"""Finding passages of benchmark items in training texts, and taking them out.

The benchmark's word windows are broadcast as a set of hashes. Every window of every text is looked
up in it, and each hit is verified against the window's own words. The texts are never shuffled.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import expand_counts, merge_ranges, text_chunk_slices
from tillbook.llm.frames import alias_columns, materialise, unwrap_row, wrap_row
from tillbook.llm.spans import (
    SPANS_TYPE,
    to_list_array,
    to_span_array,
    remove_spans,
    span_bounds,
)
from tillbook.llm.words import TokenizedTexts, split_words, build_word_byte_table

# Digits, letters and everything beyond ASCII.
_WORD_BYTES = build_word_byte_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_WINDOWS_SCHEMA = "hash bigint, width int, phrase binary, item string"
_MATCHES_SCHEMA = (
    f"n_words bigint, n_hit bigint, items array<string>, spans {SPANS_TYPE}"
)
# What a window takes in a broadcast besides its phrase and its item: a hash, a width and offsets.
_WINDOW_OVERHEAD = 24


def _item_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_chunk_slices(batch["text"]):
            words = split_words(batch["text"][rows], _WORD_BYTES)
            item, first, hashes = words.windows(width, or_fewer=True)
            widths = np.minimum(words.counts[item], width).astype(np.int32)
            phrases = words.phrases(first, widths)
            items = batch["item"][rows].take(item)
            yield pa.record_batch(
                dict(hash=hashes, width=widths, phrase=phrases, item=items)
            )


def _broadcast_window_sets(
    items: DataFrame, width: int, max_bytes: int
) -> Iterator[Broadcast]:
    """The distinct windows with their ``items``, sorted by hash, in sets of about ``max_bytes``."""
    windows = materialise(
        items.mapInArrow(
            partial(_item_windows, width=width), _WINDOWS_SCHEMA
        ).distinct()
    )
    size = (
        F.octet_length("phrase")
        + F.zeroifnull(F.octet_length("item"))
        + _WINDOW_OVERHEAD
    )
    sets = ceil((windows.agg(F.sum(size)).first()[0] or 1) / max_bytes)
    for number in range(sets):
        share = windows.filter(
            F.pmod(F.xxhash64("hash", "item"), F.lit(sets)) == number
        )
        grouped = share.groupBy("hash", "width", "phrase").agg(
            F.collect_set("item").alias("items")
        )
        table = grouped.toArrow().sort_by("hash").combine_chunks()
        widths = table["width"].unique().to_pylist()
        yield items.sparkSession.sparkContext.broadcast((table, widths))


def _verified_hits(words: TokenizedTexts, windows: pa.Table, width: int) -> np.ndarray:
    """The text, first word, next word and known window of each occurrence of ``width`` words."""
    known = windows["hash"].to_numpy()
    text, first, hashes = words.windows(width)
    low = np.searchsorted(known, hashes)
    seen = np.flatnonzero(known.take(low, mode="clip") == hashes)
    hit, nth = expand_counts(np.searchsorted(known, hashes[seen], "right") - low[seen])
    text = text[seen[hit]]
    first = first[seen[hit]]
    window = low[seen[hit]] + nth
    phrases = words.phrases(first, np.full(len(first), width))
    same = pc.equal(phrases, windows["phrase"].take(window)).to_numpy(
        zero_copy_only=False
    )
    return np.stack([text, first, first + width, window])[:, same]


def _match_windows(
    texts: pa.Array, earlier: pa.Array, windows: pa.Table, widths: list[int]
) -> pa.Array:
    """What one set of windows finds in the texts. The spans include the ``earlier`` ones."""
    words = split_words(texts, _WORD_BYTES)
    by_width = (_verified_hits(words, windows, width) for width in widths)
    hits = np.hstack([np.empty((4, 0), np.int64), *by_width])

    pairs = (
        pa.table(dict(text=hits[0], window=hits[3]))
        .group_by(["text", "window"])
        .aggregate([])
    )
    lists = windows["items"].take(pairs["window"])
    owners = pairs["text"].take(pc.list_parent_indices(lists))
    items = pa.table(dict(text=owners, item=pc.list_flatten(lists)))
    items = items.group_by(["text", "item"]).aggregate([]).sort_by("text")

    text, *bounds = span_bounds(earlier)
    in_words = (
        np.searchsorted(words.starts, words.offsets[text] + bound) for bound in bounds
    )
    runs = np.hstack([hits[:3], np.stack([text, *in_words])])
    text, first, after = merge_ranges(*runs[:, np.argsort(runs[1])])
    base = words.offsets[text]
    fields = dict(
        n_words=words.counts,
        n_hit=np.bincount(text, after - first, len(texts)).astype(np.int64),
        items=to_list_array(
            items["item"].combine_chunks(), items["text"].to_numpy(), len(texts)
        ),
        spans=to_span_array(
            text, words.starts[first] - base, words.ends[after - 1] - base, len(texts)
        ),
    )
    return pa.record_batch(fields).to_struct_array()


def _scan_window_set(text: Column, earlier: Column, window_set: Broadcast) -> Column:
    @F.arrow_udf(_MATCHES_SCHEMA)
    def scan(texts: pa.Array, spans: pa.Array) -> pa.Array:
        known = window_set.value
        return pa.concat_arrays(
            [
                _match_windows(texts[r], spans[r], *known)
                for r in text_chunk_slices(texts)
            ]
        )

    # Marked like this, it is not run a second time for a filter on its result.
    return scan.asNondeterministic()(text, earlier)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    max_broadcast_bytes: int = 128 << 20,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``spans``: what each text shares with the benchmark.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are runs of digits, letters and
    non-ASCII characters, with A to Z in lower case. A window is ``window`` consecutive words of an
    item, or all words of a shorter one. ``n_hit`` counts the words inside any occurrence of a
    window, ``spans`` gives their runs as ranges of UTF-8 bytes, and ``items`` has the ids of the
    windows' items as sorted strings.

    The windows are measured before they are broadcast. If they exceed ``max_broadcast_bytes`` they
    are dealt into sets of that size, and the texts are scanned once per set with the same result.

    A null text has no words, in either table. An item without an id makes hits but is not listed,
    and a repeated item counts once. Every document row is treated on its own. Other columns pass
    through, but for those named like the results. An empty benchmark hits nothing.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    items = benchmark.select(
        *alias_columns(item=F.col("item_id").cast("string"), text=F.col("text"))
    )
    rows = wrap_row(
        docs, items=F.array().cast("array<string>"), spans=F.array().cast(SPANS_TYPE)
    )
    for number, window_set in enumerate(
        _broadcast_window_sets(items, window, max_broadcast_bytes)
    ):
        found = _scan_window_set(F.col("row")[text], F.col("spans"), window_set)
        all_items = F.sort_array(F.array_union("items", "found.items")).alias("items")
        rows = (materialise(rows) if number else rows).withColumn("found", found)
        rows = rows.select(
            "row", "found.n_words", "found.n_hit", all_items, "found.spans"
        )
    return unwrap_row(rows, "n_words", "n_hit", "items", "spans")


def _with_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str, **options: int
) -> DataFrame:
    return find_contamination(wrap_row(docs, text=F.col(text)), benchmark, **options)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **options: int
) -> DataFrame:
    """The rows in which :func:`find_contamination`, given ``options``, finds nothing."""
    return unwrap_row(
        _with_contamination(docs, benchmark, text, **options).filter("n_hit = 0")
    )


def cut_contamination(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **options: int
) -> DataFrame:
    """All rows, with the spans that :func:`find_contamination` finds cut out of their texts."""
    cleaned = remove_spans(F.col("text"), F.col("spans")).cast("string")
    scanned = _with_contamination(docs, benchmark, text, **options)
    return unwrap_row(scanned.withColumn("row", F.col("row").withField(text, cleaned)))
