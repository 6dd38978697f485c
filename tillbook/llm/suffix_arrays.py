"""Find maximal repeats in one bucket of text fragments using an enhanced suffix array.

Longest common prefix (LCP) intervals are traversed bottom-up with a stack, as in Abouelhoda, Kurtz
and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays" (2004). An interval is
right-maximal by construction; it is a maximal repeat if its preceding bytes differ too.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm.arrays import (
    update_hashes,
    uint64_windows,
    expand_counts,
    in_duplicate_run,
    is_run_start,
)

# Sentinel for the preceding byte at the start of a fragment, or when it differs across occurrences.
_LEFT_DIVERSE = -1


def sketch(data: bytes, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Hash the first, middle and last eight bytes of each string. Equal strings get equal hashes."""
    windows = uint64_windows(data)
    hashes = np.zeros(len(starts), np.uint64)
    for sample_idx in range(3):
        update_hashes(hashes, windows[starts + (lengths - 8) * sample_idx // 2])
    return hashes


def to_padded_matrix(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a byte matrix with one row per start, and a mask of the bytes within each length."""
    width = int(lengths.max(initial=1))
    rows = sliding_window_view(np.frombuffer(data + bytes(width), np.uint8), width)
    return rows[starts], np.tri(width + 1, width, -1, bool)[lengths]


def _find_candidate_suffixes(
    hashes: np.ndarray, left_bytes: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return the suffixes whose prefix, compared by hash, is left-diverse and in multiple documents.

    The rest are in subtrees with no cross-document maximal repeat and do not need sorting.
    """
    index_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    packed = packed[in_duplicate_run(is_run_start(packed >> index_bits))]
    is_subtree_start = is_run_start(packed >> index_bits)
    suffix_idx = (packed % (1 << index_bits)).astype(np.int64)
    subtree_idx = np.cumsum(is_subtree_start) - 1

    def any_in_subtree(mask: np.ndarray) -> np.ndarray:
        return np.bincount(subtree_idx, mask)[subtree_idx] > 0

    left_bytes = left_bytes[suffix_idx]
    doc_ids = doc_ids[suffix_idx]
    is_diverse = any_in_subtree(
        (left_bytes == _LEFT_DIVERSE) | (is_run_start(left_bytes) & ~is_subtree_start)
    )
    return suffix_idx[
        is_diverse & any_in_subtree(is_run_start(doc_ids) & ~is_subtree_start)
    ]


def _sort_suffixes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sort order of the suffixes and the LCP length of each suffix with the next."""
    rows, valid_mask = to_padded_matrix(data, starts, lengths)
    rows *= valid_mask
    order = np.lexsort([lengths, rows.view(f"S{rows.shape[1]}").ravel()])
    rows, lengths = rows[order], lengths[order]
    mismatches = rows[:-1] != rows[1:]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1])
    return order, np.append(np.minimum(lcp, np.minimum(lengths[:-1], lengths[1:])), 0)


def _iter_left_diverse_intervals(
    lcp: list[int], left_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the depth, first rank and size of each LCP interval whose preceding bytes differ."""
    stack = [[0, 0, _LEFT_DIVERSE]]
    for rank, (depth, left_byte) in enumerate(zip(lcp, left_bytes)):
        first_rank = rank
        while stack[-1][0] > depth:
            interval_depth, first_rank, interval_left_byte = stack.pop()
            if left_byte != interval_left_byte or left_byte == _LEFT_DIVERSE:
                left_byte = _LEFT_DIVERSE
                yield interval_depth, first_rank, rank + 1 - first_rank
        if stack[-1][0] < depth:
            stack.append([depth, first_rank, left_byte])
        elif stack[-1][2] != left_byte:
            stack[-1][2] = _LEFT_DIVERSE


def find_maximal_repeats(
    data: bytes, offsets: np.ndarray, doc_ids: np.ndarray, min_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Find all occurrences of cross-document maximal repeats of at least ``min_length`` bytes.

    ``offsets`` delimits the fragments in ``data``, and ``doc_ids`` gives each fragment's document.
    Yields one tuple per repeat length, shortest first: the length, the start of each occurrence
    and the start of the first occurrence in its group.
    """
    fragment, position = expand_counts(np.diff(offsets) - min_length + 1)
    starts = offsets[fragment] + position
    left_bytes = np.frombuffer(data, np.uint8)[starts - 1].astype(np.int16)
    left_bytes[position == 0] = _LEFT_DIVERSE
    candidates = _find_candidate_suffixes(
        sketch(data, starts, min_length), left_bytes, doc_ids[fragment]
    )
    if not len(candidates):
        return

    order, lcp = _sort_suffixes(
        data, starts[candidates], offsets[fragment[candidates] + 1] - starts[candidates]
    )
    lcp[lcp < min_length] = 0
    suffix_array, left_bytes, docs = (
        arr[candidates[order]] for arr in (starts, left_bytes, doc_ids[fragment])
    )
    intervals = _iter_left_diverse_intervals(lcp.tolist(), left_bytes.tolist())
    depths, first_ranks, sizes = np.fromiter(intervals, (np.int64, 3)).T
    for depth in np.flatnonzero(np.bincount(depths)).tolist():
        depth_mask = depths == depth
        group, group_position = expand_counts(sizes[depth_mask])
        ranks = first_ranks[depth_mask][group] + group_position
        group_starts = np.flatnonzero(group_position == 0)
        cross_doc = np.minimum.reduceat(
            docs[ranks], group_starts
        ) < np.maximum.reduceat(docs[ranks], group_starts)
        first_starts = np.minimum.reduceat(suffix_array[ranks], group_starts)
        yield depth, suffix_array[ranks][cross_doc[group]], first_starts[group][
            cross_doc[group]
        ]
