"""An inverted file (IVF) index of embeddings, randomly rotated and stored in column stripes."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.arrays import RaggedArray, lengths_to_offsets
from tarnflow.llm.batches import Columns, as_numpy, with_computed_columns
from tarnflow.llm.vectors import as_matrix, is_valid_vector, norms, normalize_rows
from tarnflow.schemas import quoted
from tarnflow.workspace import materialize

_KMEANS_STEPS = 12
_SAMPLE_ROWS_PER_LIST = 16
_CALIBRATION_QUERIES = 256


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. At most ``sample_rows`` vectors are collected for training."""

    sample_rows: int = 20_000
    block_rows: int = 1024
    stripe_columns: int = 16
    seed: int = 0


@dataclass(frozen=True)
class IndexLayout:
    """Index metadata, bounded in size by the training sample.

    Inverted list ``i`` holds the vectors nearest to ``centroids[i]``. Lists are split into blocks
    of bounded size, so even a heavily skewed list is stored and scanned like any other.
    """

    centroids: np.ndarray
    list_sizes: np.ndarray
    rotation: np.ndarray
    block_rows: int
    stripe_columns: int

    @property
    def blocks_of_lists(self) -> RaggedArray:
        """The block ids of each inverted list."""
        offsets = lengths_to_offsets(-(-self.list_sizes // self.block_rows))
        return RaggedArray(np.arange(offsets[-1]), offsets)

    def stripes(self, matrix: np.ndarray) -> list[np.ndarray]:
        """Normalize and rotate the vectors, then split them into column stripes."""
        rotated = (normalize_rows(matrix) @ self.rotation).astype(np.float32)
        split_points = range(self.stripe_columns, rotated.shape[1], self.stripe_columns)
        return [
            np.ascontiguousarray(stripe)
            for stripe in np.split(rotated, split_points, axis=1)
        ]

    def lists_by_nearness(self, matrix: np.ndarray) -> np.ndarray:
        """Return all list ids for each vector, ordered from nearest to farthest centroid."""
        return np.argsort(-(matrix @ self.centroids.T), axis=1, kind="stable")


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index. ``blocks`` holds ``ids``, ``vectors`` and ``stripes``, one row per block."""

    layout: IndexLayout
    blocks: DataFrame
    held_out: np.ndarray

    def probes_for(self, recall: float, k: int) -> int:
        """Estimate from held-out vectors how many lists to probe to reach ``recall`` at ``k``.

        The estimate is conservative, as neighbours are closer in the full table than in a sample.
        """
        queries = self.held_out[:_CALIBRATION_QUERIES]
        k = min(k, len(self.held_out) - 1)
        if k < 1:
            return len(self.layout.centroids)
        similarities = queries @ self.held_out.T
        np.fill_diagonal(similarities, -np.inf)
        top_k = np.argpartition(similarities, -k, axis=1)[:, -k:]
        list_ids = _nearest_centroid(self.held_out, self.layout.centroids)[top_k]
        probe_ranks = np.take_along_axis(
            self.layout.lists_by_nearness(queries).argsort(axis=1), list_ids, 1
        )
        return int(np.quantile(probe_ranks, recall, method="higher")) + 1


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and a valid, non-zero vector."""
    renamed_df = df.select(F.col(quoted(id_col)).cast("long"), quoted(vector_col)).toDF(
        "id", "vector"
    )
    return renamed_df.where(F.col("id").isNotNull() & is_valid_vector(F.col("vector")))


def arrow_to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a matrix using :func:`as_matrix`."""
    return as_matrix(RaggedArray.from_lists(vectors).values, len(vectors))


def _nearest_centroid(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(matrix, len(matrix) // 1024 + 1)
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def _spherical_kmeans(points: np.ndarray, num_lists: int) -> np.ndarray:
    """Fit rough centroids. They need not converge, as the probe count is calibrated to them."""
    centroids = np.unique(points[:num_lists], axis=0)
    for _ in range(_KMEANS_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroid(points, centroids), points)
        is_nonzero = norms(sums) > 0
        centroids[is_nonzero] = normalize_rows(sums[is_nonzero])
    return centroids


def _pack_blocks(assigned_df: DataFrame, layout: IndexLayout) -> DataFrame:
    """Aggregate the vectors into one row per block and add their stripes."""
    offsets = F.lit(layout.blocks_of_lists.offsets)
    start_block = offsets[F.col("list")]
    end_block = offsets[F.col("list") + 1]
    block = (start_block + F.pmod(F.xxhash64("id"), end_block - start_block)).alias(
        "block"
    )
    grouped_df = assigned_df.groupBy(block).agg(
        F.collect_set(F.struct("id", "vector")).alias("rows")
    )
    blocks = grouped_df.selectExpr("block", "rows.id AS ids", "rows.vector AS vectors")
    broadcast_layout = assigned_df.sparkSession.sparkContext.broadcast(vars(layout))

    def compute_stripes(vectors: pa.Array) -> Columns:
        block_stripes = (
            IndexLayout(**broadcast_layout.value).stripes(arrow_to_matrix(block.values))
            for block in vectors
        )
        return [[[stripe.tobytes() for stripe in stripes] for stripes in block_stripes]]

    return with_computed_columns(
        blocks, [F.col("vectors")], compute_stripes, "stripes array<binary>", 2**12
    )


def build_index(
    embeddings: DataFrame,
    settings: IndexSettings = IndexSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Index all valid rows and materialize the blocks to shared storage.

    Skips rows with a null id, vectors that are null, zero or have a null or non-finite component,
    and vectors whose dimension differs from the most common one. Duplicate rows are indexed once.
    Other columns are not read, and empty input produces an index that returns no results.
    """
    valid_df = select_valid_vectors(embeddings, id_col, vector_col)
    dim_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    dim, num_vectors = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 1)
    valid_df = valid_df.where(F.size("vector") == dim)

    id_hash = F.xxhash64(F.lit(settings.seed), "id")
    sampled_df = valid_df.where(
        F.pmod(id_hash, num_vectors) < settings.sample_rows
    ).orderBy(id_hash, "vector")
    raw_sample = (
        sampled_df.limit(settings.sample_rows).toArrow()["vector"].combine_chunks()
    )
    sample = normalize_rows(
        arrow_to_matrix(raw_sample) if len(raw_sample) else np.ones((1, dim))
    )
    num_lists = math.ceil(
        min(math.sqrt(num_vectors) / 2, len(sample) / _SAMPLE_ROWS_PER_LIST)
    )
    centroids = _spherical_kmeans(sample[::2], num_lists)
    broadcast_centroids = embeddings.sparkSession.sparkContext.broadcast(centroids)

    def assign_lists(vectors: pa.Array) -> Columns:
        return [_nearest_centroid(arrow_to_matrix(vectors), broadcast_centroids.value)]

    assigned_df = materialize(
        with_computed_columns(valid_df, [F.col("vector")], assign_lists, "list int")
    )
    list_ids, sizes = as_numpy(
        assigned_df.groupBy("list").count().toArrow(), "list", "count"
    )
    list_sizes = np.zeros(len(centroids), np.int64)
    list_sizes[list_ids] = sizes
    rotation = np.linalg.qr(
        np.random.default_rng(settings.seed).normal(size=(dim, dim))
    ).Q
    layout = IndexLayout(
        centroids, list_sizes, rotation, settings.block_rows, settings.stripe_columns
    )
    return VectorIndex(
        layout, materialize(_pack_blocks(assigned_df, layout)), sample[1::2]
    )
