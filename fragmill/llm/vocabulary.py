"""SentencePiece vocabulary and pre-tokenisation into words that can be encoded independently."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from fragmill.llm.words import to_utf8_buffer

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's start-of-word marker. This module replaces it with a space, which is one byte.
WORD_BOUNDARY_MARKER = "▁"

# A `normalizer_spec` with no character map, no dummy prefix and no trimming. Appending it to a
# serialised model overrides the model's own spec, since later protobuf fields take precedence.
NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class Vocabulary:
    """A SentencePiece model with byte fallback, loaded on the driver and shipped in task closures.

    `model_path` defaults to `DEFAULT_MODEL` in the directory given by the `TOKENIZER_DIR`
    environment variable.
    """

    def __init__(self, model_path: str | None = None) -> None:
        model_proto = Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        self.processor = processor = SentencePieceProcessor(model_proto=model_proto)
        self._verbatim = SentencePieceProcessor(
            model_proto=model_proto + NO_NORMALISATION
        )

        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self.byte_ids)):
            raise ValueError("Only models with byte fallback are supported")
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
        )
        self.ids = {
            processor.id_to_piece(piece_id).replace(WORD_BOUNDARY_MARKER, " "): piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in reserved_checks)
        }

        # Splitting is safe at a UTF-8 character boundary unless a piece contains that byte pair.
        self._can_cut = np.arange(1 << 16) & 0xC0 != 0x80
        piece_bytes, bounds = to_utf8_buffer(pa.array(list(self.ids)))
        self._can_cut[np.delete(_byte_pairs(piece_bytes), bounds[1:-1] - 1)] = False

    def marked_words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalise and split the texts, returning dictionary-encoded words and per-text offsets.

        Texts are split at every position that no piece can span. In practice, that is before each
        word boundary marker and around punctuation, digits and line breaks.
        """
        normalise = self.processor.normalize
        normalised = (
            normalise(text.as_py()).replace(WORD_BOUNDARY_MARKER, " ") for text in texts
        )
        data, bounds = to_utf8_buffer(pa.array(normalised, pa.large_string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut[_byte_pairs(data)]
        is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(len(word_offsets) - 1, *buffers)
        return words.dictionary_encode(), np.searchsorted(word_offsets, bounds)

    def merged_lengths(self, words: pa.Array, batch_size: int = 20_000) -> np.ndarray:
        """Return the token count of each normalised word, using SentencePiece's own encoder."""
        lengths = np.zeros(len(words), np.int32)
        for start in range(0, len(words), batch_size):
            batch = words[start : start + batch_size].to_pylist()
            encoded = self._verbatim.encode(batch, num_threads=1)
            lengths[start : start + batch_size] = list(map(len, encoded))
        return lengths


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    pairs = data[:-1].astype(np.uint16)
    pairs <<= 8
    pairs |= data[1:]
    return pairs
