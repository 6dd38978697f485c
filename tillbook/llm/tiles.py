"""Task-local similarity join of a tile, which is one or two blocks of shingle sets.

A tile has one row per ``member`` with its ``block``, ``group``, set ``size``, ``shared`` shingles
(rarest first), their ``prefix_length``, and its document count as ``weight``.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    factorize,
    expand_counts,
    is_first_occurrence,
    chunk_slices,
)

_MAX_CELLS_PER_CHUNK = 1 << 17


def meets_threshold[T](overlap: T, size: T, other_size: T, threshold: Fraction) -> T:
    """Return whether sets with the given sizes and overlap meet the Jaccard similarity threshold."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return (
        overlap * (numerator + denominator) - size * numerator >= other_size * numerator
    )


def _build_bitsets(
    row_idx: np.ndarray, elements: np.ndarray, num_rows: int
) -> np.ndarray:
    """Build one bitset of 64-bit words per row, with a bit set for each of the row's elements."""
    bitsets = np.zeros((num_rows, elements.max(initial=0) // 64 + 1), "<u8")
    np.bitwise_or.at(
        bitsets, (row_idx, elements // 64), 1 << (elements % 64).astype(np.uint64)
    )
    return bitsets


def _candidate_group_mask(
    tile: pa.RecordBatch, tokens: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the member pairs whose groups pass the prefix and size filters."""
    offsets = tile["shared"].offsets.to_numpy()
    groups = factorize(tile["group"])
    first_rows = np.flatnonzero(is_first_occurrence(groups))
    block, size, prefix_length = (
        tile[name].to_numpy()[first_rows] for name in ("block", "size", "prefix_length")
    )
    group, position = expand_counts(prefix_length)
    prefix_tokens = factorize(tokens[offsets[first_rows][group] + position])
    groups_by_token = _build_bitsets(prefix_tokens, group, prefix_tokens.max() + 1)
    prefix_matches = np.bitwise_or.reduceat(
        groups_by_token[prefix_tokens], np.flatnonzero(position == 0)
    )
    is_candidate = np.unpackbits(
        prefix_matches.view(np.uint8), 1, len(first_rows), "little"
    ).view(bool)

    size_mask = meets_threshold(
        np.diff(offsets)[first_rows, None], size[:, None], size, threshold
    )
    is_candidate &= size_mask & size_mask.T
    # Groups from the same block are compared in that block's own tile.
    if block.min() < block.max():
        is_candidate &= block[:, None] != block
    return is_candidate[groups][:, groups]


def _count_overlaps(
    tokens: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of members using bitset intersection."""
    is_shared = np.bincount(tokens) > 1
    mask = is_shared[tokens]
    bitsets = _build_bitsets(
        expand_counts(lengths)[0][mask],
        (np.cumsum(is_shared) - 1)[tokens[mask]],
        len(lengths),
    )
    overlaps = np.zeros(len(a), np.int64)
    for chunk in chunk_slices(np.full(len(a), bitsets.shape[1]), _MAX_CELLS_PER_CHUNK):
        overlaps[chunk] = np.bitwise_count(bitsets[a[chunk]] & bitsets[b[chunk]]).sum(
            axis=1
        )
    return overlaps


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node in its connected component. Edges must be symmetric."""
    roots = np.arange(num_nodes, dtype=src.dtype)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def join_tile(tile: pa.RecordBatch, threshold: Fraction) -> pa.Table:
    """Find the tile's candidate group pairs, expand them to member pairs and verify each pair.

    Returns each matched ``member`` with its ``component`` in the tile and its number of matching
    documents as ``links``.
    """
    member, size, weight = (
        tile[name].to_numpy() for name in ("member", "size", "weight")
    )
    tokens = factorize(tile["shared"].values)
    candidates = np.triu(_candidate_group_mask(tile, tokens, threshold), 1)
    a, b = (indices.astype(np.int32) for indices in np.nonzero(candidates))
    overlaps = _count_overlaps(tokens, tile["shared"].value_lengths().to_numpy(), a, b)
    is_match = meets_threshold(overlaps, size[a], size[b], threshold)

    a, b = np.append(a[is_match], b[is_match]), np.append(b[is_match], a[is_match])
    link_counts = np.bincount(a, weight[b], len(member)).astype(np.int64)
    roots = member[_label_components(len(member), a, b)]
    return pa.table(dict(member=member, component=roots, links=link_counts)).filter(
        link_counts > 0
    )
