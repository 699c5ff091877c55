"""Approximate passage matching within an edit distance budget, using the q-gram lemma.

A passage of n characters has n - q + 1 q-grams, and each edit affects at most q of them. So where
it occurs with k edits, at least n + 1 - q(k + 1) of its q-grams also occur, on k + 1 adjacent
diagonals. Counting shared q-grams in overlapping bands of diagonals therefore filters out nearly
all of a text with no false negatives (Rasmussen, Stoye and Myers, 2006). Bands that reach this
threshold are verified by banded alignment.

Items are indexed whole, and the threshold is applied to the passages starting at each offset. Only
a few lengths need checking: a passage of twice the minimum length has a half with no greater edit
rate, and among lengths with the same budget, the shortest matches if any does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from fragmill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    find_run_offsets,
    find_run_starts,
)
from fragmill.llm.words import SPACE, CharNormalizer

SLOT_BITS = 21
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Limits on memory use per step, however long or repetitive the texts are.
MAX_CHUNK_LENGTH = 1 << 20
MAX_HITS = 1 << 21
MAX_ALIGNMENTS = 4096

# Number of characters that alignments advance before finished ones are removed from the batch.
STRIDE = 16

# Padding between texts. Normalization never produces this character, so it matches nothing.
PAD_VALUE = 0

# A hit is packed into one integer: its band, and in these low bits its position in the items.
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1


class QGramIndex:
    """An inverted q-gram index over concatenated items.

    Items and texts are normalized to lowercase letters and digits with one space between words. An
    item's passages are all its substrings of at least `passage_chars`, or the whole item if it is
    shorter. Items shorter than `min_chars` are ignored, since they could match by chance.
    """

    def __init__(
        self, items: list[str], max_edit_rate: float, passage_chars: int, min_chars: int
    ):
        if not (0 <= max_edit_rate <= 0.25 and 2 <= min_chars <= passage_chars):
            raise ValueError(
                "Need 0 <= max_edit_rate <= 0.25 and 2 <= min_chars <= passage_chars"
            )
        self._fold = CharNormalizer()
        item_codes = [
            item if len(item) >= min_chars else item[:0]
            for item in self._normalise(items)
        ]
        sizes = np.array([len(item) for item in item_codes], np.int64)
        self._codes = np.concatenate([np.zeros(0, np.uint32), *item_codes])
        self._bounds = lengths_to_offsets(sizes)

        self._budgets = (np.arange(2 * passage_chars) * max_edit_rate + 1e-9).astype(
            np.int64
        )
        self._lengths = passage_chars + find_run_starts(self._budgets[passage_chars:])
        lengths = np.minimum(self._lengths, sizes[:, None])

        # Use the largest q for which every passage retains a reasonable fraction of its q-grams.
        max_q = int(0.75 / max(max_edit_rate, 0.05))
        self._q = int(
            (lengths // (self._budgets[lengths] + 1))[sizes > 0].min(initial=max_q)
        )
        self._least_shared = self._min_shared(lengths).min(axis=1).astype(np.int32)

        # A band is two adjacent bins of diagonals, and a bin is wider than any edit budget.
        self._max_budget = int(self._budgets[lengths].max(initial=0))
        self._bin_bits = self._max_budget.bit_length()
        self._reach = int(self._lengths[-1]) + (2 << self._bin_bits) + self._max_budget

        positions = ranges(self._bounds[:-1], np.maximum(sizes - self._q + 1, 0))
        slots = self._slots(self._codes)[positions]
        self._entries = positions[np.argsort(slots)]
        self._used_slots, self._slot_sizes = np.unique(slots, return_counts=True)
        self._tables = None

    def search(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Return the text index, item index, edit distance and passage for each matching pair.

        Among an item's passages with the fewest edits, the earliest and then shortest is returned.
        Results are sorted by text and then item.
        """
        padding = np.full(self._reach, PAD_VALUE, np.uint32)
        text_codes = self._normalise(texts)
        stream = np.concatenate(
            [*(part for text in text_codes for part in (padding, text)), padding]
        )
        text_boundaries = (
            np.cumsum([len(padding) + len(text) for text in text_codes])
            + len(padding) // 2
        )

        matches = [np.zeros((5, 0), np.int64)]
        for hits in self._hits(stream, 0, len(stream)):
            matches += (
                self._verify(stream, text_boundaries, *batch)
                for batch in self._candidates(hits)
            )
        text_ids, item_ids, edits, starts, lengths = _select_best_matches(
            np.concatenate(matches, axis=1)
        )
        passages = [
            self._codes[start:end].tobytes()
            for start, end in zip(starts, starts + lengths)
        ]
        return (
            text_ids,
            item_ids,
            edits,
            [passage.decode("utf-32-le") for passage in passages],
        )

    def _min_shared(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self._q * (self._budgets[lengths] + 1)

    def _normalise(self, texts: list[str]) -> list[np.ndarray]:
        codes, offsets = self._fold([f"{text} " for text in texts])
        keep_mask = codes != SPACE
        keep_mask[1:] |= codes[:-1] != SPACE
        dropped_idx = np.flatnonzero(~keep_mask)
        codes, offsets = codes[keep_mask], offsets - np.searchsorted(
            dropped_idx, offsets
        )
        return [codes[start:end][:-1] for start, end in zip(offsets, offsets[1:])]

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a slot. Collisions only inflate counts, so no match is missed."""
        hashes = np.zeros(max(len(codes) - self._q + 1, 0), np.uint32)
        for shift in range(self._q):
            hashes += codes[shift : shift + len(hashes)]
            hashes *= HASH_MULTIPLIER
        return hashes >> (32 - SLOT_BITS)

    def _lookup_tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return slot occupancy, slot entry offsets and the lowest threshold per item position.

        Each task builds these lazily.
        """
        if self._tables is None:
            sizes = np.zeros(1 << SLOT_BITS, np.int32)
            sizes[self._used_slots] = self._slot_sizes
            min_shared = self._least_shared[offsets_to_segment_ids(self._bounds)]
            self._tables = (
                sizes > 0,
                lengths_to_offsets(sizes).astype(np.int32),
                min_shared,
            )
        return self._tables

    def _hits(self, stream: np.ndarray, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield sorted q-gram hits for `stream[start:end]`, with each hit in both of its bands."""
        is_used, entry_offsets, _ = self._lookup_tables()
        if end - start <= MAX_CHUNK_LENGTH:
            slots = self._slots(stream[start:end])
            text_positions = np.flatnonzero(is_used.take(slots))
            entry_starts = entry_offsets[slots[text_positions]]
            n_hits = entry_offsets[slots[text_positions] + 1] - entry_starts
        if (
            end - start > MAX_CHUNK_LENGTH
            or 2 * n_hits.sum() > MAX_HITS
            and end - start > 4 * self._reach
        ):
            mid = (start + end) // 2
            yield from self._hits(stream, start, mid + self._reach)
            yield from self._hits(stream, mid, end)
            return

        item_positions = self._entries[ranges(entry_starts, n_hits)]
        bins = (
            np.repeat(text_positions + start, n_hits) - item_positions
        ) >> self._bin_bits
        hits = (bins << POSITION_BITS) + item_positions
        hits = np.concatenate([hits, hits - (1 << POSITION_BITS)])
        hits.sort()
        yield hits

    def _candidates(self, hits: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of passage starts that reach their q-gram threshold within a band.

        The rows hold the item index, the start, the band's lowest diagonal, the minimum length, the
        maximum length that reaches its threshold, and whether the shortest passage lacks q-grams.
        """
        max_span = self._lengths[-1] - self._q
        last_idx = np.arange(-1, len(hits) - 1) + self._lookup_tables()[2].take(
            hits & POSITION_MASK
        )
        dense_idx = np.flatnonzero(hits.take(last_idx, mode="clip") - hits <= max_span)
        for offset in range(0, len(dense_idx), MAX_ALIGNMENTS):
            # Expand each hit to the passage starts for which it is the first hit and enough follow.
            first_idx = dense_idx[offset : offset + MAX_ALIGNMENTS]
            positions = hits[first_idx] & POSITION_MASK
            item_ids = np.searchsorted(self._bounds, positions, "right") - 1
            slack = max_span - (
                hits.take(last_idx[first_idx], mode="clip") - hits[first_idx]
            )
            n_starts = np.minimum(slack, positions - self._bounds[item_ids]) + 1
            np.minimum(
                n_starts,
                hits[first_idx] - hits[first_idx - 1],
                out=n_starts,
                where=first_idx > 0,
            )
            packed_starts = ranges(hits[first_idx] + 1 - n_starts, n_starts)
            first_idx = np.repeat(first_idx, n_starts)
            item_ids = np.repeat(item_ids, n_starts)

            starts = packed_starts & POSITION_MASK
            item_ends = self._bounds[item_ids + 1]
            lengths = np.minimum(
                self._lengths[:, None], item_ends - self._bounds[item_ids]
            )
            n_shared = (
                np.searchsorted(hits, packed_starts + lengths - self._q, "right")
                - first_idx
            )
            is_candidate = (starts + lengths <= item_ends) & (
                n_shared >= self._min_shared(lengths)
            )
            max_lengths = (lengths * is_candidate).max(axis=0)
            is_inexact = n_shared <= lengths - self._q
            diagonals = packed_starts >> POSITION_BITS << self._bin_bits
            candidates = np.stack(
                [item_ids, starts, diagonals, lengths[0], max_lengths, is_inexact[0]]
            )
            yield candidates[:, max_lengths > 0]

    def _verify(
        self, stream: np.ndarray, text_boundaries: np.ndarray, *candidates: np.ndarray
    ) -> np.ndarray:
        """Return the best match per text and item: both indices, edit distance, start and length."""
        item_ids, starts, diagonals, min_lengths, max_lengths, is_inexact = candidates
        midpoints = starts + min_lengths // 2 + diagonals + (1 << self._bin_bits)
        text_ids = np.searchsorted(text_boundaries, midpoints)
        edits = np.full(len(item_ids), -1)
        lengths = np.zeros(len(item_ids), np.int64)

        def align(indices: np.ndarray) -> None:
            for offset in range(0, len(indices), MAX_ALIGNMENTS):
                batch = indices[offset : offset + MAX_ALIGNMENTS]
                edits[batch], lengths[batch] = self._align(
                    stream,
                    starts[batch],
                    diagonals[batch],
                    min_lengths[batch],
                    max_lengths[batch],
                )

        # The earliest exact match is optimal, so try each pair's likeliest candidate first.
        order = np.lexsort((starts, is_inexact, item_ids, text_ids))
        pair_offsets = find_run_offsets(text_ids[order], item_ids[order])
        top_candidates = order[pair_offsets[:-1]]
        align(top_candidates[is_inexact[top_candidates] == 0])
        align(order[np.repeat(edits[top_candidates] != 0, np.diff(pair_offsets))])
        return _select_best_matches(
            np.stack([text_ids, item_ids, edits, starts, lengths])[:, edits >= 0]
        )

    def _align(
        self,
        stream: np.ndarray,
        starts: np.ndarray,
        diagonals: np.ndarray,
        min_lengths: np.ndarray,
        max_lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the edit distance and length of each start's shortest match near its band.

        All alignments advance one character at a time, tracking one cost per diagonal of the band.
        A match or substitution stays on its diagonal, while an insertion or deletion shifts it by
        one. The edit distance is -1 where no passage is within its budget.
        """
        width = (2 << self._bin_bits) + 2 * self._max_budget
        positions = starts + diagonals - self._max_budget
        max_edits = self._budgets[max_lengths]
        edits = np.full(len(starts), -1)
        lengths = np.zeros(len(starts), np.int64)
        costs = np.zeros((width, len(starts)), np.min_scalar_type(self._reach + STRIDE))
        active = np.arange(len(starts))
        n_aligned = 0
        offsets = np.arange(width + STRIDE)[:, None]
        while len(active):
            text = stream.take(positions[active] + n_aligned + offsets, mode="clip")
            pattern = self._codes.take(
                starts[active] + n_aligned + offsets[:STRIDE], mode="clip"
            )
            min_costs = np.zeros(pattern.shape, costs.dtype)
            for row in range(STRIDE):
                next_costs = costs + (text[row : row + width] != pattern[row])
                np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
                # Power-of-two gaps combine to form any gap length within the budget.
                for gap in (1 << bit for bit in range(self._bin_bits)):
                    np.minimum(
                        next_costs[gap:], next_costs[:-gap] + gap, out=next_costs[gap:]
                    )
                costs, min_costs[row] = next_costs, next_costs.min(axis=0)

            prefix_lengths = n_aligned + 1 + offsets[:STRIDE]
            n_aligned = n_aligned + STRIDE
            is_valid_length = (prefix_lengths >= min_lengths[active]) & (
                prefix_lengths <= max_lengths[active]
            )
            is_match = is_valid_length & (
                min_costs <= self._budgets.take(prefix_lengths, mode="clip")
            )
            has_match = is_match.any(axis=0)
            first_rows = is_match[:, has_match].argmax(axis=0)
            edits[active[has_match]] = min_costs[first_rows, has_match]
            lengths[active[has_match]] = prefix_lengths[first_rows, 0]
            still_active = (
                ~has_match
                & (n_aligned < max_lengths[active])
                & (min_costs[-1] <= max_edits[active])
            )
            active = active[still_active]
            costs = costs.compress(still_active, axis=1)
        return edits, lengths


def _select_best_matches(matches: np.ndarray) -> np.ndarray:
    """Keep the lexicographically smallest column per (text, item) key in the first two rows."""
    matches = matches[:, np.lexsort(matches[::-1])]
    return matches[:, find_run_starts(matches[0], matches[1])]
