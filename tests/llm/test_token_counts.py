"""Test per-section and per-field token counts against offsets from the tokenizers library."""

import random
from itertools import accumulate

import pytest

from tarnflow.llm.token_counts import (
    ALLOCATION_RULES,
    count_field_tokens,
    count_section_tokens,
)
from tests.llm.support import make_dataframe

TEXT_FRAGMENTS = [
    "the",
    "th",
    "e",
    " ",
    ". ",
    "\n",
    "\n\n",
    "中",
    "😀",
    "é",
    "x",
    "ing",
    "<|endoftext|>",
]


def generate_texts(count: int) -> list[str | None]:
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 9))) for _ in range(count)
    ]
    return [None, "", *texts, texts[-1]]


def reference_token_counts(
    tokenizer, text: str, spans: list[tuple[int, int]], rule: str
) -> tuple:
    """Compute the total, boundary-crossing and per-span token counts by brute force."""
    offsets = tokenizer.encode(text, add_special_tokens=False).offsets
    counts, n_crossing = [0] * len(spans), 0
    for start, end in offsets:
        overlaps = [
            min(end, span_end) - max(start, span_start)
            for span_start, span_end in spans
        ]
        span_indices = [i for i, overlap in enumerate(overlaps) if overlap > 0]
        n_crossing += len(span_indices) > 1
        if span_indices:
            max_overlap_index = overlaps.index(max(overlaps))
            index_by_rule = {
                "first": span_indices[0],
                "last": span_indices[-1],
                "overlap": max_overlap_index,
            }
            counts[index_by_rule[rule]] += 1
    return len(offsets), n_crossing, counts


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_section_counts_match_brute_force(spark, vocabulary, tokenizer, rule):
    docs = make_dataframe(spark, enumerate(generate_texts(300)))
    for row in count_section_tokens(docs, vocabulary, r"[ h\n]", rule).collect():
        text, spans = row.text or "", [
            (section.start, section.end) for section in row.sections
        ]
        assert "".join(text[start:end] for start, end in spans) == text
        actual = (
            row.n_tokens,
            row.n_crossing,
            [section.n_tokens for section in row.sections],
        )
        assert actual == reference_token_counts(tokenizer, text, spans, rule)


@pytest.mark.parametrize(
    "rule, separator", [*zip(ALLOCATION_RULES, ["", " ", "\n\n"], strict=True)]
)
def test_field_counts_match_brute_force(spark, vocabulary, tokenizer, rule, separator):
    texts = generate_texts(300)
    field_names = ["title", "lead", "body"]
    records = zip(texts, texts[1:], texts[2:], strict=False)
    df = make_dataframe(spark, records, "title string, lead string, body string")
    for row in count_field_tokens(
        df, vocabulary, field_names, separator, rule
    ).collect():
        values = [row[name] or "" for name in field_names]
        starts = accumulate(
            (len(value) + len(separator) for value in values), initial=0
        )
        spans = [
            (start, start + len(value))
            for start, value in zip(starts, values, strict=False)
        ]
        counts = [row.field_tokens[name] for name in field_names]
        expected = reference_token_counts(
            tokenizer, separator.join(values), spans, rule
        )
        assert (row.n_tokens, row.n_crossing, counts) == expected
        assert row.n_separator == row.n_tokens - sum(counts)


def test_allocation_rule_assigns_boundary_token_with_leading_space(spark, vocabulary):
    docs = make_dataframe(spark, [(1, "Go. Stop")])
    for rule, expected in (("overlap", [2, 1]), ("first", [3, 0])):
        row = count_section_tokens(docs, vocabulary, rule=rule).collect()[0]
        assert [
            section.n_tokens for section in row.sections
        ] == expected and row.n_crossing == 1


def test_handles_long_text_column_name_collisions_and_empty_input(spark, vocabulary):
    docs = make_dataframe(
        spark, [("One two. " * 300_000, "old")], "text string, n_tokens string"
    )
    counts_df = count_section_tokens(docs, vocabulary)
    assert counts_df.columns == ["text", "n_tokens", "n_crossing", "sections"]
    assert counts_df.selectExpr("n_tokens", "size(sections)").collect() == [
        (900_001, 300_000)
    ]
    assert count_section_tokens(docs.limit(0), vocabulary).collect() == []
    with pytest.raises(ValueError, match="rule"):
        count_section_tokens(docs, vocabulary, rule="nearest")
