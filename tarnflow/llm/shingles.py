"""Vectorized hashing of word shingles for whole texts or individual lines.

Words are delimited by ASCII whitespace (space and U+0009 to U+000D). Only A-Z is lowercased.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarnflow.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    lengths_to_offsets,
    ranges,
    mix64,
)

# Token hash width. This leaves one byte of a 64-bit value for the rarity level, while keeping the
# collision probability between two 100,000-word texts below one in a million.
TOKEN_BITS = 56

_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _hash_words(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all bytes of each word in 8-byte chunks."""
    windows = np.ndarray(len(content), "<u8", content + bytes(7), strides=(1,))

    def hash_chunk(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunk = windows[offsets] & _BYTE_MASKS.take(remaining, mode="clip")
        return mix64(chunk + remaining.view(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_chunk(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    deltas = RaggedArray(8 * ranges(1, extra_chunks), lengths_to_offsets(extra_chunks))
    offsets = deltas.spread(starts[long_words])
    remaining = deltas.spread(lengths[long_words])
    tail_hashes = deltas.totals(
        hash_chunk(offsets + deltas.values, remaining - deltas.values)
    )
    hashes[long_words] = mix64(hashes[long_words] + tail_hashes)
    return hashes


def _tokenize_and_hash(units: RaggedArray) -> RaggedArray:
    """Split each row of bytes into words and hash them. Every row must end in whitespace."""
    is_word_byte = (units.values != 32) & (units.values - np.uint8(9) > 4)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[::2].copy()
    hashes = _hash_words(
        units.values.tobytes().lower(), starts, boundaries[1::2] - starts
    )
    return RaggedArray(hashes, np.searchsorted(starts, units.offsets))


def _hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of ``width`` words. A shorter, non-empty row forms a single shingle."""
    remaining = words.spread(words.offsets[1:]) - np.arange(len(words.values))
    hashes = words.values.copy()
    for step in range(1, width):
        extended = hashes[:-step] * GOLDEN_RATIO_64 + words.values[step:]
        np.copyto(hashes[:-step], extended, where=remaining[:-step] > step)
    is_shingle_start = remaining >= width
    is_shingle_start[words.offsets[:-1][words.lengths > 0]] = True
    return RaggedArray(mix64(hashes), words.offsets).where(is_shingle_start)


@dataclass(frozen=True)
class Shingler:
    """Splits texts into units (whole texts or lines), tokenized as shingles of ``width`` words."""

    width: int
    by_line: bool = False

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError("A shingle has at least one word")

    def tokens(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return each unit's tokens, including duplicates, and the number of units per text.

        A null text is treated as empty and produces one unit with no tokens.
        """
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        docs = units = RaggedArray.from_bytes(terminated)
        if self.by_line:
            units = RaggedArray(
                docs.values, np.append(0, np.flatnonzero(docs.values == 10) + 1)
            )
        hashes = (
            _tokenize_and_hash(units)
            if self.width == 1
            else _hash_shingles(_tokenize_and_hash(units), self.width)
        )
        tokens = RaggedArray(
            hashes.values >> np.uint64(64 - TOKEN_BITS), hashes.offsets
        )
        return tokens, np.diff(np.searchsorted(units.offsets, docs.offsets))
