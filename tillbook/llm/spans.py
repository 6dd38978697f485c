"""Helpers for spans: half-open ``[start, end)`` ranges of UTF-8 bytes in a text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def to_list_array(
    values: pa.Array | np.ndarray, row_idx: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into ``num_rows`` lists by ``row_idx``, which must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(num_rows + 1)), values
    )


def to_span_array(
    row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ranges into ``num_rows`` span lists by ``row_idx``, which must be sorted ascending."""
    return to_list_array(
        pa.record_batch(dict(start=starts, end=ends)).to_struct_array(),
        row_idx,
        num_rows,
    )


def span_bounds(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span."""
    starts, ends = spans.flatten().flatten()
    return pc.list_parent_indices(spans).to_numpy(), starts.to_numpy(), ends.to_numpy()


def _remove_span_bytes(
    data: bytes, spans: list[dict[str, int]], whole_characters: bool
) -> bytes:
    def align_offset(offset: int, step: int) -> int:
        while (
            whole_characters and 0 < offset < len(data) and data[offset] & 0xC0 == 0x80
        ):
            offset += step
        return offset

    starts = [0, *(align_offset(span["end"], -1) for span in spans)]
    ends = [*(align_offset(span["start"], 1) for span in spans), len(data)]
    return b"".join(data[start:end] for start, end in zip(starts, ends))


def remove_spans(
    text: Column, spans: Column, *, whole_characters: bool = False
) -> Column:
    """Return the bytes of ``text`` outside ``spans``, which must be sorted and non-overlapping.

    Null stays null. With ``whole_characters``, a character only partly covered by a span is kept.
    """

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = (
            (data.as_py(), ranges.as_py()) for data, ranges in zip(texts, span_lists)
        )
        cleaned = [
            _remove_span_bytes(data, ranges, whole_characters) if ranges else data
            for data, ranges in rows
        ]
        return pa.array(cleaned, pa.binary())

    return remove_spans_udf(text.cast("binary"), spans)
