"""Global token ordering, rarest first, based on the number of sets containing each token."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarnflow.llm.arrays import RaggedArray
from tarnflow.llm.batches import Columns, map_batches, split_batches
from tarnflow.llm.shingles import TOKEN_BITS

# The counter table has a fixed size, so the broadcast ordering takes 4 MB for any corpus.
# Hash collisions overestimate token frequencies, which affects performance but not correctness.
COUNTERS = 2**22
# A token is hot if its count exceeds both this and twice the median count. The sets containing a
# hot token are never collected in a single task.
CROWDED_SETS = 2**18
CROWDED_LEVEL = 255

_PAGE = 2**12


def count_tokens(counters: np.ndarray, sets: RaggedArray) -> None:
    """Increment a task's table of ``COUNTERS`` counters in place for each token in ``sets``."""
    np.add.at(counters, _counter_index(sets.values), counters.dtype.type(1))


def _counter_index(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & (COUNTERS - 1)


def serialize_counter_pages(counters: np.ndarray) -> dict[int, bytes]:
    """Serialize each non-empty counter page using the smallest dtype that fits its counts."""
    pages = counters.reshape(-1, _PAGE)
    maxima = enumerate(pages.max(axis=1))
    return {
        i: pages[i].astype(np.min_scalar_type(max_count)).tobytes()
        for i, max_count in maxima
        if max_count
    }


def _sum_counter_pages(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    counters = np.zeros((COUNTERS // _PAGE, _PAGE), np.uint64)
    for batch in split_batches(batches):
        for page_index, counts in zip(*batch.to_pydict().values(), strict=True):
            counters[page_index] += np.frombuffer(counts, f"u{len(counts) // _PAGE}")
    return counters.ravel()


def compute_rarity_levels(pages: DataFrame) -> np.ndarray:
    """Sum the ``(page, counts)`` rows of all tasks and assign each counter a level (0 = rarest)."""

    def merge_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        merged = serialize_counter_pages(_sum_counter_pages(batches))
        yield [list(merged), list(merged.values())]

    totals = map_batches(
        pages.repartition("page"), merge_pages, "page int, counts binary"
    ).toArrow()
    counts = _sum_counter_pages(totals.to_batches()).astype(np.float32)
    levels = np.minimum(8 * np.log2(counts - counts.min() + 1), CROWDED_LEVEL - 1)
    levels[counts > max(CROWDED_SETS, 2 * np.median(counts))] = CROWDED_LEVEL
    return levels.astype(np.uint8)


def sort_by_rarity(tokens: RaggedArray, levels: np.ndarray) -> RaggedArray:
    """Return each row's distinct tokens, rarest first, with the rarity level in the top byte."""
    rarity = levels.take(_counter_index(tokens.values)).astype(np.uint64) << np.uint64(
        TOKEN_BITS
    )
    return RaggedArray(tokens.values | rarity, tokens.offsets).sorted_sets()
