"""Token counting with a fast path that skips encoding for most words.

Before the job starts, each vocabulary entry is encoded on its own. Entries that encode to a single
token count as 1 wherever they appear as a word. Only the remaining words go through the model's
merges, once per distinct word in each block of texts. No shuffle is required.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fragmill.llm.arrays import sums
from fragmill.llm.blocks import apply_text_udf
from fragmill.llm.corpus import read_corpus_table, with_struct_fields
from fragmill.llm.vocabulary import Vocabulary

CONTEXT_LIMIT = 4096

# Larger blocks have a lower fraction of distinct words, so there is less to encode.
BLOCK_BYTES = 8 << 20


def find_single_token_strings(vocabulary: Vocabulary) -> pa.Array:
    """Return vocabulary entries that encode to a single token. Some may be unreachable by merges."""
    pieces = pa.array(list(vocabulary.ids), pa.large_string())
    return pieces.filter(vocabulary.merged_lengths(pieces) == 1)


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `n_whole_tokens` (tokens that needed no merging) for each full text.

    Token counts match SentencePiece without BOS or EOS tokens. Each row is processed independently
    and returned once, regardless of its id or other columns. Null and empty texts have zero counts.
    Existing columns with the same names as the outputs are overwritten.
    """
    vocabulary = Vocabulary(model_path)
    single_token_strings = find_single_token_strings(vocabulary)

    def count_block_tokens(texts: pa.Array) -> list:
        words, offsets = vocabulary.marked_words(texts)
        is_single_token = pc.is_in(words.dictionary, single_token_strings).to_numpy(
            zero_copy_only=False
        )
        token_counts = np.ones(len(is_single_token), np.int32)
        token_counts[~is_single_token] = vocabulary.merged_lengths(
            words.dictionary.filter(~is_single_token)
        )
        word_ids = words.indices.to_numpy()
        return [
            pc.binary_length(texts),
            sums(token_counts[word_ids], offsets),
            sums(is_single_token[word_ids], offsets),
        ]

    schema = "n_bytes long, n_tokens long, n_whole_tokens long"
    return with_struct_fields(
        docs, apply_text_udf(count_block_tokens, schema, block_bytes=BLOCK_BYTES)
    )


def query_token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    over_limit = (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit")
    counts_df = count_tokens(read_corpus_table(spark, input_dir))
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens"
    )
