"""Test BPE encoding and decoding against the tokenizers and tiktoken libraries."""

import base64
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnflow.llm import bpe
from tarnflow.llm.arrays import RaggedArray
from tarnflow.llm.vocabulary import SHORT_WORD_BYTES, load_rank_file, load_vocabulary
from tests.llm.support import make_dataframe
from tests.support import rows

EDGE_CASE_FRAGMENTS = [
    *"'stremvldS1!é中😀٣ \n\t\x00\x1c\xa0\u2028",
    *("re", "ll", "the", "  ", "<|", "|>", "<|endoftext|>"),
    *("a" * (SHORT_WORD_BYTES - 1), "=" * SHORT_WORD_BYTES),
]
TEXT_STRATEGY = st.one_of(
    st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
)
# Pre-tokenization regex used with the rank files.
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def ranked(request):
    """Load a rank file as both a vocabulary and a reference tiktoken encoding."""
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    special_tokens = {"<|endoftext|>": 50_256}
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    return load_rank_file(str(path), special_tokens), reference


def assert_encoding_matches_ranks(encoders, texts):
    vocabulary, reference = encoders
    ids = vocabulary.encode(RaggedArray.from_bytes(pa.array(texts)))
    expected = [reference.encode(text, allowed_special="all") for text in texts]
    assert ids.to_lists().to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == texts


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_rank_file_encoding_matches_tiktoken(ranked, texts):
    assert_encoding_matches_ranks(ranked, texts)


def test_all_rank_file_tokens_are_reachable_by_merges(ranked):
    tokens = [token.decode(errors="ignore") for token in ranked[1].token_byte_values()]
    assert_encoding_matches_ranks(
        ranked, tokens + [token.strip() * 3 for token in tokens]
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_encode_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    ids = vocabulary.encode(RaggedArray.from_bytes(pa.array(texts)))
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert ids.to_lists().to_pylist() == [encoding.ids for encoding in expected]
    assert vocabulary.decode(ids).to_pylist() == texts


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(94, 255), st.integers(0, 50_300))))
def test_decode_matches_reference_tokenizer(vocabulary, tokenizer, ids):
    decoded = vocabulary.decode(
        RaggedArray.from_lists(pa.array([ids], pa.list_(pa.int32())))
    )
    assert decoded.to_pylist() == [tokenizer.decode(ids, skip_special_tokens=False)]


def test_round_trip_handles_edge_cases(spark, vocabulary, tokenizer):
    texts = [None, "", "same", "same", "ab" * 40_000, "it's a long text.\n\n" * 120_000]
    schema = "doc_id long, text string, TOKEN_IDS int"
    docs = make_dataframe(spark, [(None, text, 0) for text in texts], schema)
    round_trip_df = bpe.round_trip(docs, vocabulary)
    assert round_trip_df.columns == ["doc_id", "text", "token_ids", "decoded"]
    result = round_trip_df.toArrow()
    assert result.equals(bpe.decode(bpe.encode(docs, vocabulary), vocabulary).toArrow())
    expected = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert result["token_ids"].to_pylist() == [encoding.ids for encoding in expected]
    assert result["decoded"].to_pylist() == [text or "" for text in texts]
    assert bpe.round_trip(docs.limit(0), vocabulary).collect() == []


def test_handles_invalid_token_ids_and_malformed_utf8(spark, vocabulary):
    ids_df = make_dataframe(
        spark, [(None,), ([None, -1, 64, 10**9],)], "token_ids array<int>"
    )
    assert rows(bpe.decode(ids_df, vocabulary).select("decoded")) == [("",), ("a",)]
    # Synthetic input that is deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert (
        bpe.round_trip(malformed_df, vocabulary).select("decoded").first()[0]
        == "a\ufffd"
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
