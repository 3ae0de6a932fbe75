"""Byte-level BPE encoding and decoding of full documents.

The vocabulary is broadcast (a few megabytes, determined by its file), and no shuffle is needed.
Rows are processed independently, so duplicates are preserved and empty input gives empty output.
Input columns with the same name as an output column are replaced.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.arrays import RaggedArray
from tarnflow.llm.batches import (
    SLICE_BYTES,
    Columns,
    sanitize_utf8,
    with_computed_columns,
)
from tarnflow.llm.vocabulary import Vocabulary
from tarnflow.schemas import quoted


def map_with_vocabulary(
    df: DataFrame,
    vocabulary: Vocabulary,
    inputs: Sequence[Column],
    compute: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Add the columns returned by ``compute(vocabulary, *inputs)`` for each slice of rows."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def run(*columns: pa.Array) -> Columns:
        return compute(Vocabulary(**broadcast_vocab.value), *columns)

    # Larger slices have a higher share of repeated words, which skip the BPE merge step.
    return with_computed_columns(df, inputs, run, schema, 2 * SLICE_BYTES)


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Tokenize the text column into ``token_ids``, without truncation.

    Null and empty strings produce an empty array. Special tokens are not added automatically, but
    any that appear literally in the text are encoded with their ids.
    """

    def encode_batch(vocab: Vocabulary, texts: pa.Array) -> Columns:
        return [vocab.encode(RaggedArray.from_bytes(texts)).to_lists()]

    return map_with_vocabulary(
        docs, vocabulary, [sanitize_utf8(text)], encode_batch, "token_ids array<int>"
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including special tokens, into a ``decoded`` string column.

    A null array produces an empty string. Null and unknown ids are skipped. Invalid UTF-8, such as
    a sequence that ends mid-character, is replaced with U+FFFD.
    """

    def decode_batch(vocab: Vocabulary, ids: pa.Array) -> Columns:
        return [vocab.decode(RaggedArray.from_lists(ids))]

    return map_with_vocabulary(
        df, vocabulary, [F.col(quoted(token_ids))], decode_batch, "decoded string"
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass through the Python worker."""

    def round_trip_batch(vocab: Vocabulary, texts: pa.Array) -> Columns:
        ids = vocab.encode(RaggedArray.from_bytes(texts))
        return [ids.to_lists(), vocab.decode(ids)]

    schema = "token_ids array<int>, decoded string"
    return map_with_vocabulary(
        docs, vocabulary, [sanitize_utf8(text)], round_trip_batch, schema
    )
