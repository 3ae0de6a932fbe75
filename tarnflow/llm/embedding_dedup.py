"""Near-duplicate detection for embeddings, using collision counting on sorted random projections.

Two vectors collide in a projection if one lies in a window centered on the other. Similar vectors
collide in most projections and dissimilar ones in few, so cosine similarity is computed only for
pairs with enough collisions (Huang et al., "Query-Aware Locality-Sensitive Hashing", 2015).

A window holds a fixed fraction of all vectors, so counting across a whole label would be quadratic.
Random-hyperplane LSH therefore first hashes each label's vectors into buckets of bounded expected
size across several hash tables, and collisions are counted within each bucket. The number of hash
tables and the collision threshold are both derived from the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.arrays import (
    RaggedArray,
    changes,
    lengths_to_offsets,
    ranges,
    run_offsets,
    mix64,
)
from tarnflow.llm.batches import Columns, as_numpy, with_computed_columns
from tarnflow.llm.linking import (
    FINGERPRINT_COLUMNS,
    SUMMARY_SCHEMA,
    summarise_links,
    with_components,
)
from tarnflow.llm.tiles import Tiles, map_tiles, with_block_count, tile_within_groups
from tarnflow.llm.vectors import (
    as_matrix,
    paired_cosine_similarities,
    is_valid_vector,
    normalize_rows,
)
from tarnflow.operators.joins import join_skewed
from tarnflow.schemas import quoted
from tarnflow.workspace import materialize, eager_shuffle_cleanup

# Collision window half-width, as a multiple of the distance between unit vectors at the threshold.
_CELL_HALF_WIDTH = 1.5
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class LshSettings:
    """Similarity threshold, target recall and tuning parameters for the LSH search.

    A pair exactly at ``min_cosine`` is found with probability at least ``recall``, rising with
    similarity. The false-negative budget is split evenly between bucketing and collision counting.
    """

    min_cosine: float = 0.93
    recall: float = 0.9999
    projections: int = 48
    cell_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "Cosine and recall lie between 0 and 1, with 1 to 255 projections"
            )

    @property
    def least_collisions(self) -> int:
        """The highest collision threshold that meets the target recall at ``min_cosine``."""
        collision_prob = math.erf(_CELL_HALF_WIDTH / math.sqrt(2))
        n = self.projections
        binomial_pmf = [
            math.comb(n, k) * collision_prob**k * (1 - collision_prob) ** (n - k)
            for k in range(n)
        ]
        return int(
            np.searchsorted(np.cumsum(binomial_pmf), (1 - self.recall) / 2, "right")
        )

    def deals(self, num_bits: int) -> int:
        """Return how many hash tables with ``num_bits``-bit keys the target recall requires."""
        miss_prob = 1 - (1 - math.acos(self.min_cosine) / math.pi) ** num_bits
        return math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if num_bits else 1

    def cells(self, matrix: np.ndarray, num_bits: int) -> np.ndarray:
        """Return the bucket id of each vector (row) in each hash table (column)."""
        num_tables = self.deals(num_bits)
        planes = np.random.default_rng([self.seed, 0]).normal(
            size=(num_bits, matrix.shape[1], num_tables)
        )
        bucket_ids = np.tile(np.arange(num_tables, dtype=np.uint64), (len(matrix), 1))
        for plane in planes:
            bucket_ids = bucket_ids << np.uint64(1) | (matrix @ plane > 0)
        return bucket_ids

    def colliding(
        self, matrix: np.ndarray, side: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate row pairs in a tile with at least :attr:`least_collisions` collisions."""
        shape = self.projections, matrix.shape[1]
        directions = np.random.default_rng([self.seed, 1]).normal(size=shape)
        projected = directions @ normalize_rows(matrix).T
        queries = np.flatnonzero(side <= 0)
        targets = np.flatnonzero(side >= 0)
        window_offsets = (
            _CELL_HALF_WIDTH
            * math.sqrt(2 - 2 * self.min_cosine)
            * np.array([[-1], [1]])
        )
        rank_dtype = np.min_scalar_type(len(targets))
        min_collisions = self.least_collisions
        ranks = projected[:, targets].argsort(axis=1).argsort(axis=1).astype(rank_dtype)
        windows = [
            np.sort(proj[targets]).searchsorted(proj[queries] + window_offsets)
            for proj in projected
        ]
        window_starts, window_ends = np.array(windows, rank_dtype).swapaxes(0, 1)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            target_start = 0 if side[0] else start
            counts = np.zeros(
                (len(queries[batch]), len(targets) - target_start), np.uint8
            )
            for rank, low, high in zip(
                ranks, window_starts[:, batch], window_ends[:, batch], strict=True
            ):
                # Unsigned ranks below the window wrap to large values, so one comparison is enough.
                counts += (
                    rank[target_start:] - low[:, None] < (high - low)[:, None]
                ).view(np.uint8)
            query_idx, target_idx = np.nonzero(counts >= min_collisions)
            left = queries[start + query_idx]
            right = targets[target_start + target_idx]
            is_unique_pair = (left < right) | (side[0] != 0)
            yield left[is_unique_pair], right[is_unique_pair]


def _with_cells(nodes_df: DataFrame, settings: LshSettings) -> DataFrame:
    """Add LSH bucket keys as ``cells``. Larger spaces use more hash bits to bound bucket size."""
    num_bits_col = F.ceil(F.log2(F.count("*") / settings.cell_rows)).alias("signs")
    large_spaces_df = materialize(
        nodes_df.groupBy("space").agg(num_bits_col).where("signs > 0")
    )
    joined_df = join_skewed(nodes_df, large_spaces_df, ["space"], "left")

    def assign_buckets(
        vectors: pa.Array, spaces: pa.Array, bit_counts: pa.Array
    ) -> Columns:
        values = RaggedArray.from_lists(vectors)
        shapes = np.stack([values.lengths, bit_counts.to_numpy()], axis=1)
        unique_shapes, shape_ids = np.unique(shapes, axis=0, return_inverse=True)
        num_tables = np.array(
            [settings.deals(num_bits) for _, num_bits in unique_shapes.tolist()]
        )[shape_ids]
        buckets = RaggedArray(
            np.empty(num_tables.sum(), np.uint64), lengths_to_offsets(num_tables)
        )
        for shape_id, (_, num_bits) in enumerate(unique_shapes.tolist()):
            rows = np.flatnonzero(shape_ids == shape_id)
            bucket_ids = settings.cells(
                as_matrix(values.take(rows).values, len(rows)), num_bits
            )
            buckets.values[ranges(buckets.offsets[rows], num_tables[rows])] = (
                bucket_ids.ravel()
            )
        bucket_keys = mix64(buckets.values).view(np.int64) ^ buckets.spread(
            spaces.to_numpy()
        )
        return [RaggedArray(bucket_keys, buckets.offsets).to_lists()]

    inputs = [F.col("vector"), F.col("space"), F.zeroifnull("signs")]
    return with_computed_columns(joined_df, inputs, assign_buckets, "cells array<long>")


def _find_similar_pairs(
    tiles: Tiles, settings: LshSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield verified row pairs, each only for the first hash table in which they share a bucket."""
    vectors, prior_buckets = (
        RaggedArray.from_lists(tiles.rows[name]) for name in ("vector", "earlier")
    )
    for start, stop in pairwise(run_offsets(changes(tiles.tile))):
        rows = np.arange(start, stop)
        if len(rows) == 1:
            continue
        matrix = as_matrix(vectors.take(rows).values, len(rows))
        prior_tables = prior_buckets.take(rows).values.reshape(len(rows), -1).T
        for left, right in settings.colliding(matrix, tiles.side[rows]):
            for bucket_keys in prior_tables:
                is_new_pair = bucket_keys[left] != bucket_keys[right]
                left = left[is_new_pair]
                right = right[is_new_pair]
            is_similar = (
                paired_cosine_similarities(matrix, matrix, left, right)
                >= settings.min_cosine
            )
            yield rows[left[is_similar]], rows[right[is_similar]]


def link_embeddings(
    embeddings: DataFrame,
    settings: LshSettings = LshSettings(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Vectors are linked if they have the same label and dimension and a cosine similarity of at least
    ``settings.min_cosine``; ``label=None`` compares across labels. Pairs below the threshold are
    never linked. Each connected component is identified by its lowest id, and that row is kept.

    A row has no links if its id or label is null, or if its vector is null, zero or has a null or
    non-finite element. Identical vectors, including duplicate rows, are always linked without being
    compared. Other columns are not read, and empty input gives empty output.
    """
    vector_col = F.col(quoted(vector))
    label_col = F.col(quoted(label)) if label else F.lit(0)
    id_col = F.col(quoted(vec_id)).cast("long")
    is_valid = id_col.isNotNull() & label_col.isNotNull() & is_valid_vector(vector_col)
    fingerprinted_df = embeddings.select(
        id_col.alias("id"),
        *(
            F.when(is_valid, F.xxhash64(F.lit(name), label_col, vector_col)).alias(name)
            for name in FINGERPRINT_COLUMNS
        ),
        F.xxhash64(label_col, F.size(vector_col)).alias("space"),
        vector_col.alias("vector"),
    )
    agg_exprs = map(
        F.expr, ("min(id) AS node", "count(*) AS copies", "first(vector) AS vector")
    )

    def compare_tiles(tiles: Tiles) -> Iterator[Columns]:
        yield summarise_links(
            *as_numpy(tiles.rows, "member", "copies"),
            _find_similar_pairs(tiles, settings),
        )

    with eager_shuffle_cleanup(embeddings.sparkSession):
        nodes_df = materialize(
            fingerprinted_df.dropna(subset="key")
            .groupBy(*FINGERPRINT_COLUMNS, "space")
            .agg(*agg_exprs)
        )
        bucketed_df = materialize(
            _with_cells(nodes_df, settings).select("node", "copies", "vector", "cells")
        )
        members_df = bucketed_df.select(
            "*", F.posexplode("cells").alias("deal", "group")
        ).selectExpr(
            "group",
            "node AS member",
            "copies",
            "vector",
            "slice(cells, 1, deal) AS earlier",
        )
        blocked_df = with_block_count(members_df, F.lit(0.5 / settings.cell_rows))
        summaries_df = map_tiles(
            tile_within_groups(blocked_df), compare_tiles, SUMMARY_SCHEMA
        )
        linked_df = with_components(
            fingerprinted_df.select("id", *FINGERPRINT_COLUMNS), nodes_df, summaries_df
        )
    return linked_df.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id kept"
    )
