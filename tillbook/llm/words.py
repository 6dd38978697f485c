"""Task-local word tokenization and n-gram hashing for batches of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    update_hashes,
    uint64_windows,
    expand_counts,
    flatten_bytes,
    mix64,
)


def build_word_byte_table(pattern: bytes) -> bytes:
    """Build a lookup table from a regex character class, marking the bytes that belong to words."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


def _word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word to 64 bits by summing its 8-byte chunks, each mixed with its position."""
    word_idx, chunk_idx = expand_counts((ends - starts + 7) // 8)
    offsets = starts[word_idx] + 8 * chunk_idx
    remaining_bytes = ends[word_idx] - offsets
    chunks = uint64_windows(data)[offsets] << (
        8 * np.maximum(8 - remaining_bytes, 0)
    ).astype(np.uint64)
    running_totals = np.cumsum(mix64(chunks + mix64(remaining_bytes)))[
        remaining_bytes <= 8
    ]
    return np.diff(running_totals, prepend=np.uint64(0))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order.

    Attributes:
        data: Concatenated UTF-8 bytes of the texts, with ASCII letters lowercased.
        offsets: Start offset of each text in ``data``, followed by the end of the last one.
        counts: Number of words in each text.
        starts: Start offset of each word in ``data``.
        ends: Exclusive end offset of each word.
        hashes: 64-bit hash of each word.
    """

    data: bytes
    offsets: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def windows(self, width: int, *, or_fewer: bool = False) -> tuple[np.ndarray, ...]:
        """Return the text index, first word index and hash of each window of ``width`` words.

        With ``or_fewer``, a shorter text with at least one word gets one window of all its words.
        """
        window_counts = np.maximum(
            self.counts - width + 1, (self.counts > 0) * or_fewer
        )
        text_idx, position = expand_counts(window_counts)
        first_word_idx = (np.cumsum(self.counts) - self.counts)[text_idx] + position
        short_windows = np.flatnonzero(self.counts[text_idx] < width)

        running_hashes = np.zeros(len(self.hashes), np.uint64)
        short_hashes = np.zeros(len(short_windows), np.uint64)
        for offset in range(min(width, len(running_hashes))):
            update_hashes(
                running_hashes[: len(running_hashes) - offset], self.hashes[offset:]
            )
            is_complete = self.counts[text_idx[short_windows]] == offset + 1
            short_hashes[is_complete] = running_hashes[
                first_word_idx[short_windows[is_complete]]
            ]
        hashes = running_hashes[first_word_idx]
        hashes[short_windows] = short_hashes
        return text_idx, first_word_idx, hashes.view(np.int64)

    def phrases(self, first_word_idx: np.ndarray, widths: np.ndarray) -> pa.Array:
        """Return the ``widths`` words starting at each ``first_word_idx``, joined by single spaces."""
        phrase_idx, position = expand_counts(widths)
        boundaries = pa.py_buffer(
            np.append(0, np.column_stack([self.starts, self.ends]))
        )
        buffers = [None, boundaries, pa.py_buffer(self.data)]
        separators_and_words = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self.starts), buffers
        )
        selected_words = separators_and_words.take(
            2 * (first_word_idx[phrase_idx] + position) + 1
        )
        word_lists = pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(widths)), selected_words
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).cast(
            pa.binary()
        )


def split_words(texts: pa.Array, word_byte_table: bytes) -> TokenizedTexts:
    """Tokenize texts using a table from :func:`build_word_byte_table`. Null texts have no words."""
    raw, offsets = flatten_bytes(texts)
    data = raw.lower()
    is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    return TokenizedTexts(
        data, offsets, counts, starts, ends, _word_hashes(data, starts, ends)
    )
