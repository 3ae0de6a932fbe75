"""Token counts per section or field, computed from a single encoding of the whole document.

Tokenizing segments separately produces different tokens from those a model will see. Instead, each
token's character span is interval-joined to the segment spans. Both lists are sorted and belong
to the same row, so the join is a binary search within the task and needs no shuffle.

A token that overlaps several segments is counted once, according to one of ``ALLOCATION_RULES``:

- ``overlap``: in the segment with the largest character overlap, with ties going to the earliest;
- ``first``: in the first segment it overlaps;
- ``last``: in the last segment it overlaps.

Texts are not truncated. Duplicate rows are preserved, empty input produces empty output, and
existing columns with the same name as an output column are overwritten.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tarnflow.llm.arrays import RaggedArray, lengths_to_offsets, ranges
from tarnflow.llm.batches import Columns, sanitize_utf8
from tarnflow.llm.bpe import map_with_vocabulary
from tarnflow.llm.pieces import utf8_start_mask
from tarnflow.llm.vocabulary import Vocabulary

ALLOCATION_RULES = ("overlap", "first", "last")
LINE_END = r"\n"
PARAGRAPH_END = r"\n{2,}"
SENTENCE_END = r"[.!?]\s+|\n\s*"

_TOTALS_SCHEMA = "n_tokens long, n_crossing long"


@dataclass(frozen=True)
class Spans:
    """Sorted, half-open character ranges, as offsets into the concatenated texts of a batch."""

    starts: np.ndarray
    ends: np.ndarray


def token_spans(vocabulary: Vocabulary, texts: RaggedArray, ids: RaggedArray) -> Spans:
    """Return each token's character span, including partially covered multi-byte characters."""
    token_lengths = RaggedArray.from_bytes(vocabulary.token_bytes).lengths
    byte_offsets = lengths_to_offsets(token_lengths[ids.values])
    is_char_start = np.append(utf8_start_mask(texts.values), True)
    char_counts = np.cumsum(is_char_start, dtype=np.int32)[byte_offsets]
    return Spans(char_counts[:-1] - 1, (char_counts - is_char_start[byte_offsets])[1:])


def allocate_tokens(
    tokens: Spans, segments: Spans, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count per segment and the number of segments each token overlaps."""
    non_empty = np.flatnonzero(segments.ends > segments.starts)
    starts = segments.starts[non_empty]
    ends = segments.ends[non_empty]
    first_segment = np.searchsorted(ends, tokens.starts, "right")
    num_overlaps = np.searchsorted(starts, tokens.ends) - first_segment
    crossing = np.flatnonzero(num_overlaps > 1)
    assignments = first_segment.copy()
    if rule == "last":
        assignments[crossing] += num_overlaps[crossing] - 1
    elif rule == "overlap":
        token_idx = np.repeat(crossing, num_overlaps[crossing])
        segment_idx = ranges(first_segment[crossing], num_overlaps[crossing])
        overlap = np.minimum(ends[segment_idx], tokens.ends[token_idx])
        overlap -= np.maximum(starts[segment_idx], tokens.starts[token_idx])
        best = np.lexsort((-overlap, token_idx))[
            lengths_to_offsets(num_overlaps[crossing])[:-1]
        ]
        assignments[crossing] = segment_idx[best]
    return (
        np.bincount(
            non_empty[assignments[num_overlaps > 0]], minlength=len(segments.starts)
        ),
        num_overlaps,
    )


def _count(
    vocabulary: Vocabulary, texts: pa.Array, segments: Spans, rule: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count tokens per text, boundary-crossing tokens per text, and tokens per segment."""
    text_bytes = RaggedArray.from_bytes(texts)
    ids = vocabulary.encode(text_bytes)
    per_segment, num_overlaps = allocate_tokens(
        token_spans(vocabulary, text_bytes, ids), segments, rule
    )
    return ids.lengths, ids.where(num_overlaps > 1).lengths, per_segment


def _validate_rule(rule: str) -> None:
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ALLOCATION_RULES)}")


def _find_section_ends(text: str, pattern: re.Pattern) -> list[int]:
    return sorted({*map(re.Match.end, pattern.finditer(text)), len(text)} - {0})


def count_section_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    section_end: str = SENTENCE_END,
    rule: str = "overlap",
    text_col: str = "text",
) -> DataFrame:
    """Split each text after every match of ``section_end`` and count the tokens per section.

    Adds ``n_tokens``, ``n_crossing`` (tokens that cross a boundary) and ``sections``, each with
    zero-based ``start`` and ``end`` character offsets and its own ``n_tokens``. The sections cover
    the text, so their counts sum to the total. A null or empty text has no tokens or sections.
    """
    _validate_rule(rule)
    pattern = re.compile(section_end)

    def count_batch(vocab: Vocabulary, texts: pa.Array) -> Columns:
        texts = texts.fill_null("")
        ends_per_text = [
            _find_section_ends(text, pattern) for text in texts.to_pylist()
        ]
        ends = RaggedArray.from_lists(pa.array(ends_per_text, pa.list_(pa.int32())))
        starts = np.where(ends.positions() > 0, np.roll(ends.values, 1), 0)
        text_offsets = ends.spread(
            lengths_to_offsets(pc.utf8_length(texts).to_numpy())[:-1]
        )
        *totals, counts = _count(
            vocab, texts, Spans(starts + text_offsets, ends.values + text_offsets), rule
        )
        sections = pa.StructArray.from_arrays(
            [starts, ends.values, counts], ["start", "end", "n_tokens"]
        )
        return [*totals, pa.ListArray.from_arrays(ends.offsets, sections)]

    schema = f"{_TOTALS_SCHEMA}, sections array<struct<start: int, end: int, n_tokens: long>>"
    return map_with_vocabulary(
        docs, vocabulary, [sanitize_utf8(text_col)], count_batch, schema
    )


def count_field_tokens(
    df: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "overlap",
) -> DataFrame:
    """Concatenate each row's ``fields`` into one document and count the tokens per field.

    Adds ``n_tokens``, ``n_crossing``, ``n_separator`` (tokens that overlap no field) and the map
    ``field_tokens``; the last two sum to ``n_tokens``. Null fields are treated as empty strings.
    """
    _validate_rule(rule)
    names = list(fields)

    def count_batch(vocab: Vocabulary, *columns: pa.Array) -> Columns:
        values = [column.cast(pa.string()).fill_null("") for column in columns]
        lengths = np.stack(
            [pc.utf8_length(value).to_numpy() for value in values], axis=1
        )
        separator_lengths = np.append(np.full(len(names) - 1, len(separator)), 0)
        starts = lengths_to_offsets((lengths + separator_lengths).ravel())[:-1]
        texts = pc.binary_join_element_wise(*values, separator)
        field_spans = Spans(starts, starts + lengths.ravel())
        total, crossing, counts = _count(vocab, texts, field_spans, rule)
        offsets = np.arange(len(texts) + 1) * len(names)
        field_tokens = pa.MapArray.from_arrays(offsets, names * len(texts), counts)
        return [
            total,
            crossing,
            total - counts.reshape(lengths.shape).sum(axis=1),
            field_tokens,
        ]

    schema = f"{_TOTALS_SCHEMA}, n_separator long, field_tokens map<string, long>"
    return map_with_vocabulary(
        df, vocabulary, [sanitize_utf8(name) for name in names], count_batch, schema
    )
