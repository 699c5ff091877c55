"""Batched Viterbi segmentation that reuses computation across common word prefixes.

The best path to the end of a prefix depends only on that prefix. Iterating over sorted words is
a depth-first traversal of their trie, so a single stack of forward states is enough: each word
reuses the states of the prefix it shares with the previous word and computes only the suffix.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fragmill.llm.vocabulary import Vocabulary

MAX_CACHED_TRANSITIONS = 600_000


class Lattice:
    """Base class for a lattice of word segmentations. Subclasses define the best path."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ids = vocabulary.ids
        self._byte_ids = vocabulary.byte_ids
        self._unknown = vocabulary.processor.unk_id()
        self._pieces = {piece_id: piece for piece, piece_id in self._ids.items()}
        self._scores = {
            piece: vocabulary.processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }

    def last_piece(self, word: str, path: list[int]) -> int:
        """Return the id of the last piece on the best path over `word[:len(path)]`.

        `path` holds the result for each shorter prefix.
        """
        raise NotImplementedError

    def segment(self, sorted_words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise the words and return the concatenated token ids and per-word offsets."""
        last_piece = self.last_piece
        pieces = self._pieces
        unk_id = self._unknown
        tokens, bounds = array("i"), array("q", [0])
        path, prev_word = [unk_id], ""
        for word in sorted_words:
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            for char in word[prefix_length:]:
                path.append(last_piece(word, path) if char in self._ids else unk_id)

            reversed_tokens, end, prev_word = [], len(word), word
            while end:
                if path[end] == unk_id:
                    end -= 1
                    reversed_tokens.extend(
                        self._byte_ids[byte] for byte in word[end].encode()[::-1]
                    )
                else:
                    reversed_tokens.append(path[end])
                    end -= len(pieces[path[end]])
            tokens.extend(reversed(reversed_tokens))
            bounds.append(len(tokens))
        return np.asarray(tokens), np.asarray(bounds)


class UnigramLattice(Lattice):
    """Selects the path with the highest total score, breaking ties by the longer last piece."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__(vocabulary)
        self._longest = max(map(len, self._ids))
        self._forward = [0.0]

    def last_piece(self, word: str, path: list[int]) -> int:
        end = len(path)
        forward = self._forward
        scores = self._scores
        best_score, _, piece = max(
            (forward[start] + scores[piece], -start, piece)
            for start in range(max(end - self._longest, 0), end)
            if (piece := word[start:end]) in scores
        )
        forward[end:] = [best_score]
        return self._ids[piece]


class BpeLattice(Lattice):
    """Selects the path produced by byte-pair encoding. Scores rank merges, not probabilities.

    A piece sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE
    encoding of that pair's text. A transition therefore scores 0 if BPE keeps its two pieces
    separate and -inf otherwise, and exactly one path per prefix has a finite forward score.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__(vocabulary)
        self._size = len(vocabulary.processor)
        self._transitions: dict[int, bool] = {}
        self._histories: dict[int, list[tuple[str, str, float]]] = {}

    def last_piece(self, word: str, path: list[int]) -> int:
        end = len(path)
        ids = self._ids
        transitions = self._transitions
        for start in range(end - 1, -1, -1):
            piece_id = ids.get(word[start:end])
            if piece_id is not None:
                key = path[start] * self._size + piece_id
                is_valid = transitions.get(key)
                if is_valid is None:
                    if len(transitions) >= MAX_CACHED_TRANSITIONS:
                        transitions.clear()
                    is_valid = transitions[key] = self._stay_apart(
                        path[start], piece_id
                    )
                if is_valid:
                    return piece_id
        raise ValueError(f"The vocabulary's merges do not account for {word[:end]!r}")

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Return whether BPE keeps two adjacent pieces separate.

        Replays both pieces' merges, highest score first and leftmost on ties, and checks that no
        merge would cross the boundary between them.
        """
        right_history = self._history(right_id)
        if right_history[-1][0] != self._pieces[right_id]:
            return False
        if left_id == self._unknown:
            return True
        left_history, i, j = self._history(left_id), 0, 0
        while True:
            (_, left_edge, left_score), (right_edge, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(left_edge + right_edge, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _history(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each merge step of a piece."""
        if piece_id not in self._histories:
            symbols, steps = list(self._pieces[piece_id]), []
            while True:
                merge_scores = [
                    self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
                ]
                best_score = max(merge_scores, default=-math.inf)
                steps.append((symbols[0], symbols[-1], best_score))
                if best_score == -math.inf:
                    break
                idx = merge_scores.index(best_score)
                symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
            self._histories[piece_id] = steps
        return self._histories[piece_id]


def build_lattice(vocabulary: Vocabulary) -> Lattice:
    """Build the lattice for the model type. Only unigram models support n-best encoding.

    User-defined symbols have no score because SentencePiece extracts them before segmentation.
    Raises `ValueError` if the lattice would segment any of them differently.
    """
    try:
        is_unigram = bool(vocabulary.processor.nbest_encode("a", nbest_size=2))
    except (RuntimeError, ValueError):
        is_unigram = False
    lattice = UnigramLattice(vocabulary) if is_unigram else BpeLattice(vocabulary)

    get_score = vocabulary.processor.get_score
    unscored = sorted(
        piece for piece, piece_id in vocabulary.ids.items() if get_score(piece_id) == 0
    )
    lengths = np.diff(lattice.segment(unscored)[1])
    if (lengths != vocabulary.merged_lengths(pa.array(unscored, pa.string()))).any():
        raise ValueError("Models with user-defined symbols are not supported")
    return lattice
