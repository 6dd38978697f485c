"""NumPy and Arrow helpers used by the text operators on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 generator.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for multiplier in _MULTIPLIERS:
        mixed ^= mixed >> 30
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def update_hashes(hashes: np.ndarray, values: np.ndarray) -> None:
    """Update each running 64-bit hash in place with one more value."""
    hashes += values
    hashes *= _MULTIPLIERS[0]
    hashes ^= hashes >> 32


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return nested-loop index arrays that pair each ``i`` with ``0 .. counts[i] - 1``."""
    outer = np.repeat(np.arange(len(counts)), counts)
    return outer, np.arange(len(outer)) - (np.cumsum(counts) - counts)[outer]


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first position and every position where any key changes."""
    run_starts = np.zeros(len(keys[0]), bool)
    run_starts[:1] = True
    for key in keys:
        run_starts[1:] |= key[1:] != key[:-1]
    return run_starts


def in_duplicate_run(run_starts: np.ndarray) -> np.ndarray:
    """Return a mask of positions in runs longer than one, given an :func:`is_run_start` mask."""
    return ~(run_starts & np.roll(run_starts, -1))


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as integer codes, numbered from 0 in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy()


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask of each value's first occurrence, given codes from :func:`factorize`."""
    return is_run_start(np.maximum.accumulate(codes))


def merge_ranges(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each group.

    ``starts`` must be sorted in ascending order, and ranges from different groups must be disjoint.
    """
    running_max_end = np.maximum.accumulate(ends)
    is_new_range = is_run_start(group_ids)
    is_new_range[1:] |= starts[1:] > running_max_end[:-1]
    return (
        group_ids[is_new_range],
        starts[is_new_range],
        running_max_end[np.roll(is_new_range, -1)],
    )


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices of about ``target_size`` each. A far larger item gets its own."""
    chunk_ids = (np.cumsum(sizes) - sizes // 2) // target_size
    boundaries = [*np.flatnonzero(is_run_start(chunk_ids)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def text_chunk_slices(texts: pa.Array, target_bytes: int = 1 << 18) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` each, to bound memory use when processing texts."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts' concatenated bytes and boundary offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    sizes = pc.binary_length(values).to_numpy()
    list_array = pa.LargeListArray.from_arrays([0, len(values)], values)
    joined = pc.binary_join(list_array, pa.scalar(b"", pa.large_binary()))
    return joined[0].as_py(), np.append(0, np.cumsum(sizes))


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the 8-byte window at each offset of ``data`` as a uint64, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
