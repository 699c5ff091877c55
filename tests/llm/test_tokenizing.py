"""Check token counting, encoding and decoding against the SentencePiece library."""

from __future__ import annotations

import os
import random
from pathlib import Path
from struct import pack

import pytest
from sentencepiece import SentencePieceProcessor

from fragmill.llm.piece_coding import decode_tokens, encode_texts, query_piece_coding
from fragmill.llm.token_counts import count_tokens, query_token_counts
from fragmill.llm.viterbi import BpeLattice, UnigramLattice, build_lattice
from fragmill.llm.vocabulary import DEFAULT_MODEL, Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_numbered_documents,
    read_sample_texts,
)

# Appending this `trainer_spec` to a serialized model makes its scores be read as unigram scores.
UNIGRAM_MODEL_SPEC = b"\x12\x02\x18\x01"

# Appending this `pieces` entry to a serialized model adds the user-defined symbol <turn>.
USER_DEFINED_SYMBOL = b"\x0a\x0a\x0a\x06<turn>\x18\x04"


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def texts(library) -> list[str | None]:
    """Return edge-case texts, random concatenations of vocabulary pieces, and repeated-character runs."""
    rng = random.Random(7)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(len(library))
    ]
    random_texts = ["".join(rng.choices(pieces, k=40)) for _ in range(1500)]
    random_texts += ["".join(rng.choices("aeinst .-=*\r\n", k=200)) for _ in range(300)]
    char_runs = [
        f"a{char * count}b{char * count}"
        for char in " .-=*\r"
        for count in range(1, 70)
    ]
    return [*EDGE_CASE_TEXTS, *random_texts, *char_runs]


def test_token_counts_match_sentencepiece(spark, library, texts):
    actual = collect_by_id(
        count_tokens(make_numbered_documents(spark, texts)), "n_bytes", "n_tokens"
    )
    expected = [
        (len((text or "").encode()), len(library.encode(text or ""))) for text in texts
    ]
    assert actual == dict(enumerate(expected))


def test_whole_tokens_skip_bpe_merging(spark):
    row = count_tokens(make_numbered_documents(spark, ["the house, zqxjkv"])).first()
    assert row.n_whole_tokens >= 3 and row.n_tokens > 4


def test_token_ids_match_sentencepiece_and_round_trip(spark, library, texts):
    decoded_df = decode_tokens(encode_texts(make_numbered_documents(spark, texts)))
    actual = collect_by_id(decoded_df, "token_ids", "decoded_text", "round_trip")
    for doc_id, text in enumerate(text or "" for text in texts):
        assert actual[doc_id] == (
            library.encode(text),
            text.replace("▁", " "),
            "▁" not in text,
        )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(5)
    sequences = [
        rng.choices(range(3, rng.choice([400, 32_000])), k=12) for _ in range(500)
    ]
    sequences += [[], [1, 272, 2], [0, 272], [272, 0, 0]]
    rows = [*enumerate(sequences), (-1, None), (-2, [None, 272])]
    decoded_df = decode_tokens(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    )
    expected = {**dict(enumerate(map(library.decode, sequences))), -1: "", -2: "the"}
    assert collect_by_id(decoded_df, "decoded_text") == expected


def test_unigram_model_selects_most_likely_segmentation(
    spark, library, tiny_dir, tmp_path
):
    path = tmp_path / "unigram.model"
    # SentencePiece sums scores in float32, where the score of the standalone word-boundary marker would swamp all others.
    model_proto = library.serialized_model_proto().replace(
        pack("<f", -1e9), pack("<f", -4e4)
    )
    path.write_bytes(model_proto + UNIGRAM_MODEL_SPEC)
    assert isinstance(build_lattice(Vocabulary(str(path))), UnigramLattice)
    words = {
        word for text in read_sample_texts(tiny_dir).values() for word in text.split()
    }
    words = sorted(word for word in words if word.isascii() and word.isalpha())
    actual = collect_by_id(
        encode_texts(make_numbered_documents(spark, words), str(path)), "token_ids"
    )
    assert actual == dict(
        enumerate(SentencePieceProcessor(model_file=str(path)).encode(words))
    )


def test_rejects_model_with_user_defined_symbols(library, tmp_path):
    path = tmp_path / "chat.model"
    path.write_bytes(library.serialized_model_proto() + USER_DEFINED_SYMBOL)
    with pytest.raises(ValueError, match="user-defined"):
        build_lattice(Vocabulary(str(path)))


def test_visits_each_trie_node_once():
    visited = []

    class SpyLattice(BpeLattice):
        def last_piece(self, word, path):
            visited.append(word[: len(path)])
            return super().last_piece(word, path)

    words = [" tea", " team", " teams", " tear", " ten"]
    SpyLattice(Vocabulary()).segment(words)
    assert visited == sorted(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_queries_match_sentencepiece_on_sample_corpus(spark, library, tiny_dir):
    expected_ids = {
        doc_id: library.encode(text)
        for doc_id, text in read_sample_texts(tiny_dir).items()
    }
    assert (
        collect_by_id(query_piece_coding(spark, tiny_dir), "token_ids") == expected_ids
    )
    actual_counts = collect_by_id(
        query_token_counts(spark, tiny_dir), "n_tokens", "over_limit"
    )
    assert actual_counts == {
        doc_id: (len(ids), len(ids) > 4096) for doc_id, ids in expected_ids.items()
    }
