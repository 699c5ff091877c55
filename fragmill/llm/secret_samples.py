"""Synthetic training data for the secret scanner, for users without their own labelled samples."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    crc32,
    explode,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    substring,
    transform,
    upper,
    when,
)

from fragmill.llm.corpus import (
    evaluate_once,
    nested_literal,
    hash_sample,
    choose_by_hash,
    row_key,
    sanitized_text,
)

# Alphabets commonly used to encode keys and tokens.
ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Words commonly found in code identifiers, config keys and URLs.
CODE_WORDS = """
    abstract access account action adapter address amazon analyze application archive array async
    attribute authentication backup batch block body boolean buffer build button byte cache callback
    change check child class click client cloud column command common component config connection
    context controller copy count create current customer database debug default delete deploy
    development display document download dynamic element empty enable engine error event example
    exception execute export factory field file filter first flow format framework function get
    global graph group handler header health height helper host http image index initialize input
    instance interface international item java job json key keyboard language layout length library
    limit link list load local lookup manager map max memory message method model module name
    network next node null number object offset option output package page parameter parse path
    payment policy position process product project property provider proxy public python quality
    query queue quick read remove request resource response result review row save schema search
    security server service set settings show size source split sql start status storage stream
    string subject switch sync system table task test text thread through timeout toggle type update
    url user util valid value version view visible warning web weight when width window with worker
    write xml year zone
""".split()

WORDS_PER_IDENTIFIER = 4


def generate_labelled_strings(
    docs: DataFrame, n_made: int = 8000, n_documents: int = 100
) -> DataFrame:
    """Generate `value` strings with an `is_random` label, deterministically for a given corpus.

    Returns `n_made` random strings and `n_made` identifiers built from `CODE_WORDS`. Additional
    identifiers are built from about `n_documents` sampled documents, so that the model treats the
    corpus's languages as non-random.
    """
    spark = docs.sparkSession
    identifiers_df = generate_code_identifiers(spark, n_made).union(
        generate_corpus_identifiers(hash_sample(docs, row_key(), n_documents))
    )
    random_df = generate_random_strings(spark, n_made).withColumn(
        "is_random", lit(True)
    )
    return random_df.union(identifiers_df.withColumn("is_random", lit(False)))


def generate_random_strings(
    spark: SparkSession, count: int, length: int = 32
) -> DataFrame:
    """Generate strings whose characters are sampled uniformly from one of the `ALPHABETS`."""
    alphabet = choose_by_hash(
        nested_literal([list(chars) for chars in ALPHABETS], "array<array<string>>"),
        "id",
    )
    characters = transform(
        sequence(lit(1), lit(length)), lambda i: choose_by_hash(alphabet, "id", i)
    )
    return spark.range(count).select(array_join(characters, "").alias("value"))


def generate_code_identifiers(spark: SparkSession, count: int) -> DataFrame:
    """Generate identifiers from `CODE_WORDS`; one in four ends in digits to mimic versions and dates."""
    vocabulary = nested_literal(CODE_WORDS, "array<string>")
    words = [
        choose_by_hash(vocabulary, "id", lit(position))
        for position in range(WORDS_PER_IDENTIFIER)
    ]
    digits = substring(
        crc32(col("id").cast("string")).cast("string"), 2, col("id") % 7 + 1
    )
    parts = array_compact(array(*words, when(col("id") % 4 == 0, digits)))
    return spark.range(count).select(
        evaluate_once(parts, _format_identifier).alias("value")
    )


def generate_corpus_identifiers(docs: DataFrame) -> DataFrame:
    """Generate identifiers from consecutive words in the documents."""

    def build_identifiers(words: Column) -> Column:
        starts = sequence(lit(0), size(words), lit(WORDS_PER_IDENTIFIER))
        return transform(
            starts,
            lambda i: evaluate_once(
                F.slice(words, i + 1, WORDS_PER_IDENTIFIER), _format_identifier
            ),
        )

    word_pattern = r"(?<![A-Za-z0-9+/])[A-Za-z][a-z]{1,23}(?![A-Za-z0-9+/])"
    extracted_words = regexp_extract_all(sanitized_text(), lit(word_pattern), 0)
    return docs.select(
        explode(evaluate_once(extracted_words, build_identifiers)).alias("value")
    )


def _format_identifier(words: Column) -> Column:
    """Join words using a common naming convention, such as PascalCase or snake_case."""
    pascal_case = array_join(transform(words, lambda word: initcap(word)), "")
    lowercase_variants = [
        lower(array_join(words, separator)) for separator in ("", "_", "-", "/")
    ]
    return choose_by_hash(
        array(pascal_case, upper(array_join(words, "_")), *lowercase_variants), words
    )
