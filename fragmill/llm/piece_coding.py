"""Encode texts to SentencePiece token ids and decode them back.

Each task deduplicates the marked words in a block of texts, segments them using a trie (see
`viterbi`), and maps the token ids back to the texts. Sharing a trie across tasks would save some
of that work, but would require a shuffle several times the size of the corpus.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from fragmill.llm.arrays import lengths_to_offsets, sums
from fragmill.llm.blocks import lists, apply_text_udf, ship_package
from fragmill.llm.corpus import read_corpus_table, with_struct_fields
from fragmill.llm.viterbi import build_lattice
from fragmill.llm.vocabulary import Vocabulary

# Larger blocks share more words and prefixes.
BLOCK_BYTES = 8 << 20

# Matches the surrogates that Python's `surrogateescape` produces for invalid UTF-8 bytes.
INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class Decoder:
    """Decodes lists of token ids to text, matching SentencePiece's output."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        processor = vocabulary.processor
        surfaces = [b""] * len(processor)
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for byte, token_id in enumerate(vocabulary.byte_ids):
            surfaces[token_id] = bytes([byte])
        for piece, token_id in vocabulary.ids.items():
            surfaces[token_id] = piece.encode()
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_visible = np.array([bool(surface) for surface in surfaces])
        space_prefixed_ids = {
            token_id for piece, token_id in vocabulary.ids.items() if piece[0] == " "
        }
        self._with_dummy_prefix = (
            space_prefixed_ids if processor.normalize("a") != "a" else set()
        )

    def __call__(self, token_lists: pa.Array) -> pa.Array:
        return pa.array(
            (self._text(tokens.values) for tokens in token_lists), pa.string()
        )

    def _text(self, tokens: pa.Array | None) -> str:
        ids = np.zeros(0, np.int32) if tokens is None else tokens.drop_null().to_numpy()
        ids = ids[self._is_visible[ids]]
        if not len(ids):
            return ""
        surfaces = self._surfaces.take(ids)
        data = surfaces.buffers()[2][: surfaces.total_values_length].to_pybytes()
        data = data[1:] if ids[0] in self._with_dummy_prefix else data
        try:
            return data.decode()
        except UnicodeDecodeError:
            return INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))


def encode_texts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each full text, adding `token_ids`, `n_tokens` and `round_trip`.

    The ids match SentencePiece's, without BOS or EOS tokens. `round_trip` indicates whether
    decoding restores the text. It is false when the model's normalization changes the text, as it
    does for a literal "▁". Every row is encoded independently and returned once, regardless
    of its id or other columns. Null and empty texts have no tokens. Existing columns with the
    output names are replaced.
    """
    vocabulary = Vocabulary(model_path)
    lattice = build_lattice(vocabulary)
    decoder = Decoder(vocabulary)

    def encode(texts: pa.Array) -> list:
        words, text_offsets = vocabulary.marked_words(texts)
        order = pc.sort_indices(words.dictionary)
        tokens, word_offsets = lattice.segment(words.dictionary.take(order).to_pylist())
        word_indices = np.argsort(order.to_numpy()).astype(np.int32)[
            words.indices.to_numpy()
        ]
        n_tokens = sums(np.diff(word_offsets)[word_indices], text_offsets)
        token_ids = lists(
            lengths_to_offsets(n_tokens),
            lists(word_offsets, tokens).take(word_indices).flatten(),
        )
        return [token_ids, n_tokens, pc.equal(decoder(token_ids), texts)]

    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return with_struct_fields(
        docs, apply_text_udf(encode, schema, block_bytes=BLOCK_BYTES)
    )


def decode_tokens(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's `token_ids` into `decoded_text`, replacing that column if it exists.

    Null lists, null ids and control tokens produce no text, and an invalid UTF-8 byte decodes to
    U+FFFD. An out-of-vocabulary id fails the job, since it indicates the wrong model.
    """
    decoder = Decoder(Vocabulary(model_path))

    @arrow_udf("string")
    def decode(token_lists: pa.Array) -> pa.Array:
        return decoder(token_lists)

    ship_package()
    return encoded.withColumn("decoded_text", decode("token_ids"))


def query_piece_coding(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to its text."""
    encoded = encode_texts(read_corpus_table(spark, input_dir))
    return encoded.select("doc_id", "n_tokens", "round_trip", "token_ids")
