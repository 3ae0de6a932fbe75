"""Exact Jaccard join within tiles, using prefix, length, positional and suffix filters.

Follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Each set is
a row of tokens sorted in a global order, rarest first. A "position" is an index into the batch's
flattened token array.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tarnflow.llm.arrays import (
    RaggedArray,
    changes,
    lengths_to_offsets,
    slice_by_weight,
    ranges,
)

# Candidates are checked in batches whose bitsets total this many 64-bit words.
_WORDS_PER_BATCH = 2**19
_SUFFIX_PARTS = 4


class JaccardThreshold:
    """A Jaccard threshold above 0.5, with size and overlap bounds in exact integer arithmetic."""

    def __init__(self, similarity: float) -> None:
        self.over, self.under = (
            Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
        )
        if not self.under < 2 * self.over <= 2 * self.under:
            raise ValueError("The similarity must be above 0.5 and at most 1")

    def least_size(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum size, and minimum overlap, of a match for each set size."""
        return -(-sizes * self.over // self.under)

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of a set's tokens that can be missing from a match."""
        return sizes - self.least_size(sizes)

    def least_overlap(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for sets of the given sizes to match."""
        return -(-(sizes + other_sizes) * self.over // (self.over + self.under))

    def largest_match(self, sizes: np.ndarray, max_overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a match that shares at most ``max_overlap`` tokens."""
        return max_overlap * (self.over + self.under) // self.over - sizes


class _BitMatrix:
    """One bitset per set, with a bit for each token that occurs in multiple sets of its tile."""

    def __init__(self, sets: RaggedArray, tile: np.ndarray) -> None:
        self.owner = sets.owners()
        ranks = np.unique(sets.values, return_inverse=True)[1]
        # Token ids are unique across tiles and preserve the token order within each tile.
        tokens, self.number, set_counts = np.unique(
            tile[self.owner] << 32 | ranks, return_inverse=True, return_counts=True
        )
        num_shared = np.bincount(tokens[set_counts > 1] >> 32, minlength=tile[-1] + 1)
        columns = np.full(len(tokens), -1)
        columns[set_counts > 1] = ranges(0, num_shared)
        self.column = columns[self.number]
        self.width = num_shared[tile] // 64 + 1
        self.bits = RaggedArray(
            np.zeros(self.width.sum(), np.uint64), lengths_to_offsets(self.width)
        )
        is_shared = self.column >= 0
        word = self.bits.offsets[self.owner[is_shared]] + self.column[is_shared] // 64
        np.add.at(self.bits.values, word, _bit_mask(self.column[is_shared]))

    def common(
        self, left_rows: np.ndarray, right_rows: np.ndarray, num_words: np.ndarray
    ) -> np.ndarray:
        """Count the tokens each pair of sets shares in the first ``num_words`` bitset words."""
        left = self.bits.take(left_rows, num_words)
        right = self.bits.take(right_rows, num_words)
        return left.totals(
            np.bitwise_count(left.values & right.values).astype(np.int32)
        )

    def overlap(self, left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair of sets."""
        return self.common(left_rows, right_rows, self.width[left_rows])

    def is_first_common(
        self, left_pos: np.ndarray, right_pos: np.ndarray
    ) -> np.ndarray:
        """Return whether the token at both positions is the rarest one the two sets share."""
        left = self.owner[left_pos]
        right = self.owner[right_pos]
        column = self.column[left_pos]
        values = self.bits.values
        starts = self.bits.offsets
        word = column // 64
        lower_bits = (
            values[starts[left] + word]
            & values[starts[right] + word]
            & (_bit_mask(column) - 1)
        )
        return (lower_bits == 0) & (self.common(left, right, word) == 0)


def _bit_mask(columns: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (columns % 64).astype(np.uint64)


def _join_on_tokens(
    tokens: _BitMatrix, prefix: np.ndarray, side: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of ``prefix`` positions that hold the same token on the sides being compared.

    Sets that also share the preceding token have already been paired and are skipped.
    Near-duplicates share almost all tokens, so they are paired a few times, not once per token.
    """
    rows = tokens.owner[prefix]
    token_ids = tokens.number[prefix]
    prev_ids = np.where(changes(rows), len(tokens.number) + rows, np.roll(token_ids, 1))
    keys = token_ids << 32 | prev_ids
    sides = side[rows]
    build = np.flatnonzero(sides >= 0)
    probe = np.flatnonzero(sides <= 0)
    build = build[np.argsort(keys[build])]
    token, key = token_ids[probe] << 32, keys[probe]
    start, skip_start, skip_end, end = np.searchsorted(
        keys[build], [token, key, key + 1, token + 2**32]
    )
    # Within a single block, scanning forward is enough to generate each pair once.
    for starts, counts in (
        (skip_end, end - skip_end),
        (start, (skip_start - start) * (sides[probe] < 0)),
    ):
        for chunk in slice_by_weight(
            counts * (tokens.width[rows[probe]] + 3), _WORDS_PER_BATCH
        ):
            matches = build[ranges(starts[chunk], counts[chunk])]
            yield prefix[np.repeat(probe[chunk], counts[chunk])], prefix[matches]


def find_matching_pairs(
    sets: RaggedArray,
    tile: np.ndarray,
    side: np.ndarray,
    earlier_groups: RaggedArray,
    threshold: JaccardThreshold,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices and Jaccard similarity of each matching pair within the tiles.

    Each pair is verified once: in the first group containing both sets, at their first common token.
    """
    tokens = _BitMatrix(sets, tile)
    groups = _BitMatrix(earlier_groups, tile)
    rows = tokens.owner
    sizes = sets.lengths
    ends = sets.offsets[1:]
    search_keys = rows << 32 | tokens.number

    def min_overlap(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return threshold.least_overlap(sizes[rows[left]], sizes[rows[right]])

    def length_filter(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_sizes = sizes[rows[left]], sizes[rows[right]]
        return (
            np.minimum(*pair_sizes) * threshold.under
            >= np.maximum(*pair_sizes) * threshold.over
        )

    def positional_filter(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.minimum(
            ends[rows[left]] - left, ends[rows[right]] - right
        ) >= min_overlap(left, right)

    def in_first_group(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return groups.overlap(rows[left], rows[right]) == 0

    def suffix_filter(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Split both suffixes at the same pivots and bound each part's overlap by its shorter side."""
        steps = np.arange(1, _SUFFIX_PARTS)[:, None]
        right_pivots = right + (ends[rows[right]] - right) * steps // _SUFFIX_PARTS
        left_pivots = np.searchsorted(
            search_keys, rows[left] << 32 | tokens.number[right_pivots]
        )
        left_lengths = np.diff([left, *left_pivots, ends[rows[left]]], axis=0)
        right_lengths = np.diff([right, *right_pivots, ends[rows[right]]], axis=0)
        return np.minimum(left_lengths, right_lengths).sum(axis=0) >= min_overlap(
            left, right
        )

    checks = (
        in_first_group,
        length_filter,
        positional_filter,
        tokens.is_first_common,
        suffix_filter,
    )
    prefix = ranges(sets.offsets[:-1], threshold.spare(sizes) + 1)
    for left, right in _join_on_tokens(
        tokens, prefix[tokens.column[prefix] >= 0], side
    ):
        for check in checks:
            passed = check(left, right)
            left, right = left[passed], right[passed]
        left_rows, right_rows = rows[left], rows[right]
        overlap = tokens.overlap(left_rows, right_rows)
        is_match = overlap >= min_overlap(left, right)
        union = sizes[left_rows] + sizes[right_rows] - overlap
        yield left_rows[is_match], right_rows[is_match], (overlap / union)[is_match]
