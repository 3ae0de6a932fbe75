"""Sparse counts of hashed character n-grams for a batch of texts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tarnflow.llm.arrays import changes, lengths_to_offsets, run_offsets

# Characters processed per window, sized to keep the working set in the CPU cache.
_WINDOW = 2**16
# The 32-bit counterpart of arrays.GOLDEN.
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SparseCounts:
    """A sparse (texts, buckets) count matrix in COO format, sorted by row."""

    rows: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray

    def add_product(self, weights: np.ndarray, totals: np.ndarray) -> None:
        """Multiply this matrix by ``weights`` (one row per bucket) and add it to ``totals``."""
        row_starts = np.flatnonzero(changes(self.rows))
        terms = weights.take(self.buckets, axis=0) * self.counts[:, None]
        totals[self.rows[row_starts]] += np.add.reduceat(terms, row_starts)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length ``shortest`` to ``longest`` into ``2**bits`` buckets."""

    shortest: int
    longest: int
    bits: int

    def __post_init__(self) -> None:
        if not (1 <= self.shortest <= self.longest and 1 <= self.bits <= 24):
            raise ValueError("N-grams need 1 <= shortest <= longest, and 1 to 24 bits")

    @property
    def buckets(self) -> int:
        """The number of features."""
        return 1 << self.bits

    def totals(self, texts: Sequence[str]) -> np.ndarray:
        """Return the number of n-grams in each text."""
        lengths = np.fromiter(map(len, texts), np.int64)
        return sum(
            np.maximum(lengths - n + 1, 0)
            for n in range(self.shortest, self.longest + 1)
        )

    def count(self, texts: Sequence[str]) -> Iterator[SparseCounts]:
        """Yield an n-gram count matrix per window. A long text spans several matrices."""
        joined = "".join(texts)
        offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
        for start in range(0, len(joined), _WINDOW):
            window = joined[start : start + _WINDOW + self.longest - 1]
            code_points = np.frombuffer(window.encode("utf-32-le"), "<u4")
            lengths = np.diff(offsets.clip(start, start + len(code_points)))
            rows = np.flatnonzero(lengths)
            keys = self._cells(code_points, lengths[rows])
            keys.sort()
            runs = run_offsets(changes(keys))
            unique_keys = keys[runs[:-1]].astype(np.int64)
            yield SparseCounts(
                rows[unique_keys >> self.bits],
                unique_keys & (self.buckets - 1),
                np.diff(runs),
            )

    def _cells(self, code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a bit-packed (text index, bucket) key for each n-gram starting in the window."""
        fits_uint32 = len(lengths) << self.bits <= 2**32
        text_idx = np.arange(
            len(lengths), dtype=np.uint32 if fits_uint32 else np.uint64
        )
        text_bits = np.repeat(text_idx << self.bits, lengths)
        hashes = np.ones(min(len(code_points), _WINDOW), np.uint32)
        keys = [text_bits[:0]]
        for offset in range(min(self.longest, len(code_points))):
            last_chars = code_points[offset : offset + _WINDOW]
            hashes = hashes[: len(last_chars)]
            hashes = (((hashes << 7) | (hashes >> 25)) ^ last_chars) * _MULTIPLIER
            if offset + 1 >= self.shortest:
                start_text_bits = text_bits[: len(last_chars)]
                in_same_text = start_text_bits == text_bits[offset : offset + _WINDOW]
                keys.append(
                    (start_text_bits | (hashes >> (32 - self.bits)))[in_same_text]
                )
        return np.concatenate(keys)
