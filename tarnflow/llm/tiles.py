"""Pairwise comparison within groups of any size, using tasks of bounded size.

A group that is too large for one task is split into blocks. A tile is a single block or a pair of
blocks to compare, and tiles are distributed across the cluster. Rows are assigned to blocks by
hashing their ``member`` id, so task retries are deterministic. Rows within a group are
deduplicated by that id.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.arrays import changes
from tarnflow.llm.batches import Columns, as_numpy, map_batches, split_batches
from tarnflow.operators.joins import join_skewed
from tarnflow.workspace import materialize

# Minimum target block size, as a fraction of a full block.
_MIN_BLOCK_FILL = 1 / 8
_SORT_COLUMNS = ("group", "tile", "side", "member")


@dataclass(frozen=True)
class Tiles:
    """A batch of complete tiles: the ``rows``, with each row's zero-based ``tile`` and ``side``.

    Rows on side -1 are compared with those on side 1, and rows on side 0 with each other.
    """

    rows: pa.RecordBatch
    tile: np.ndarray
    side: np.ndarray


def with_block_count(members: DataFrame, block_fraction: Column) -> DataFrame:
    """Add the number of ``blocks`` per ``group``, given the fraction of a block each member uses.

    The block size is reduced if a full block would exceed the average load per shuffle partition.
    """
    total_load = F.sum(F.least(block_fraction, F.lit(1.0)))
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fill_ratio = min(
        max(
            (members.agg(total_load).first()[0] or 0) / num_partitions, _MIN_BLOCK_FILL
        ),
        1,
    )
    block_count = F.least(F.ceil(total_load / fill_ratio), F.count("*")).alias("blocks")
    large_groups = materialize(
        members.groupBy("group").agg(block_count).where("blocks > 1")
    )
    return join_skewed(members, large_groups, ["group"], "left").fillna(1, "blocks")


def _block(count_col: str) -> Column:
    return F.pmod(F.xxhash64("member"), count_col)


def _replicate_per_block(members: DataFrame, count_col: str) -> DataFrame:
    return members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))
    )


def _assign_tiles(
    members: DataFrame, left: Column, right: Column, side: Column
) -> DataFrame:
    tile_columns = {"tile": F.shiftleft(left, 32) + right, "side": side.cast("byte")}
    return members.withColumns(tile_columns).drop("other", "blocks", "asking_blocks")


def tile_within_blocks(members: DataFrame) -> DataFrame:
    """Tile the output of :func:`with_block_count` to compare members only within their block."""
    return _assign_tiles(members, _block("blocks"), _block("blocks"), F.lit(0))


def reshuffle_blocks(members: DataFrame) -> DataFrame:
    """Rehash group and member ids to reassign blocks, appending the old block to ``earlier``."""
    block_history = F.array_append("earlier", F.xxhash64("group", _block("blocks")))
    rehashed_ids = {name: F.xxhash64(name) for name in ("group", "member")}
    return members.withColumns({"earlier": block_history, **rehashed_ids})


def tile_within_groups(members: DataFrame) -> DataFrame:
    """Tile the output of :func:`with_block_count` to compare each pair in a group exactly once."""
    own, other = _block("blocks"), F.col("other")
    replicated = _replicate_per_block(members, "blocks")
    return _assign_tiles(
        replicated, F.least(own, other), F.greatest(own, other), F.signum(own - other)
    )


def between(queries: DataFrame, members: DataFrame) -> DataFrame:
    """Tile two :func:`with_block_count` outputs to pair each query with each group member once."""
    query_counts = queries.selectExpr("group", "blocks AS asking_blocks").distinct()
    block_counts = materialize(
        query_counts.join(members.select("group", "blocks").distinct(), "group")
    )
    queries = join_skewed(queries.drop("blocks"), block_counts, ["group"])
    members = join_skewed(members.drop("blocks"), block_counts, ["group"])
    other = F.col("other")
    left = _assign_tiles(
        _replicate_per_block(queries, "blocks"),
        _block("asking_blocks"),
        other,
        F.lit(-1),
    )
    right = _assign_tiles(
        _replicate_per_block(members, "asking_blocks"),
        other,
        _block("blocks"),
        F.lit(1),
    )
    return left.unionByName(right)


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in split_batches(batches):
        rows = pa.concat_batches([*pending, batch])
        rows = rows.filter(changes(*as_numpy(rows, *_SORT_COLUMNS)))
        last_tile_start = np.flatnonzero(changes(*as_numpy(rows, "group", "tile")))[-1]
        if last_tile_start:
            yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending


def map_tiles(
    tiled_df: DataFrame, compare: Callable[[Tiles], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``compare`` to every tile produced by one of this module's tiling functions."""

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in _rebatch_by_tile(batches):
            group, tile, side = as_numpy(rows, "group", "tile", "side")
            yield from compare(Tiles(rows, np.cumsum(changes(group, tile)) - 1, side))

    partitioned_df = tiled_df.repartition("group", "tile").sortWithinPartitions(
        *_SORT_COLUMNS
    )
    return map_batches(partitioned_df, compare_partition, schema)
