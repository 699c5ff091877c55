"""Vectorised word and character operations on text batches, avoiding per-item Python objects."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fragmill.llm.arrays import (
    lengths_to_offsets,
    chain_hashes,
    rolling_reduce,
    mix64,
    ranges,
)

SPACE = ord(" ")
TAB, CARRIAGE_RETURN = ord("\t"), ord("\r")

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Word i is `data[starts[i]:ends[i]]`, and text j has the words `bounds[j]:bounds[j + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, max_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, optionally truncated to `max_length` elements."""
        lengths = self.ends - self.starts
        lengths = lengths if max_length is None else np.minimum(lengths, max_length)
        itemsize = self.data.itemsize
        return _hash_slices(
            self.data.view(np.uint8), self.starts * itemsize, lengths * itemsize
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `width`-word n-gram within a text, and per-text offsets."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0)
        return ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the per-text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(data: np.ndarray, bounds: np.ndarray) -> WordSpans:
    """Split texts, given as unsigned bytes or code points, on ASCII whitespace."""
    is_word_char = (data != SPACE) & ((data < TAB) | (data > CARRIAGE_RETURN))
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_char[1:] & is_word_char[:-1]
    is_continuation[bounds] = False
    starts = np.flatnonzero(is_word_char & ~is_continuation[:-1])
    ends = np.flatnonzero(is_word_char & ~is_continuation[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, bounds))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` words, including windows that cross text boundaries."""
    return rolling_reduce(hashes, width, chain_hashes)


class CharNormalizer:
    """Lowercases letters, keeps digits and combining marks, and maps other characters to spaces.

    Character positions are preserved. Characters outside the Basic Multilingual Plane are unchanged.
    """

    def __init__(self) -> None:
        characters = map(chr, range(1 << 16))
        normalised = (
            c.lower()[0] if unicodedata.category(c)[0] in "LMN" else " "
            for c in characters
        )
        self._table = np.fromiter(map(ord, normalised), np.uint32)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated, normalised code points of `texts` and the per-text offsets."""
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        normalised = self._table.take(code_points, mode="clip")
        np.copyto(normalised, code_points, where=code_points >= len(self._table))
        return normalised, lengths_to_offsets(np.fromiter(map(len, texts), np.int64))


def _hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte slices in 8-byte chunks: every slice's first chunk, then all remaining chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & BYTE_MASKS.take(remaining, mode="clip")
        return chain_hashes(remaining.view(np.uint64), mix64(chunks))

    hashes = hash_chunks(starts, lengths)
    long_slices = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_slices] - 1) >> 3
    slice_ids = np.repeat(long_slices, n_extra_chunks)
    offsets = 8 * ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        slice_ids,
        hash_chunks(starts[slice_ids] + offsets, lengths[slice_ids] - offsets),
    )
    return hashes
