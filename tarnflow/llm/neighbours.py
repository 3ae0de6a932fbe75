"""Approximate nearest neighbour search by cosine similarity, with adaptive dimension sampling.

After a random rotation, the fraction of a squared distance in the first ``d`` of ``D`` dimensions
follows a Beta(d/2, (D-d)/2) distribution. After each stripe of dimensions, the scan prunes
candidates that are statistically unlikely to be as close as the query's k-th best match
(Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search", 2023).

Queries are never broadcast. They are shuffled in batches to the blocks they probe: first those of
their nearest inverted list, then those of the other lists, using the k-th best score from the
first pass as a lower bound.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.llm.arrays import RaggedArray, changes, slice_by_weight, run_offsets
from tarnflow.llm.batches import (
    Columns,
    map_batches,
    split_batches,
    with_computed_columns,
)
from tarnflow.llm.vector_index import (
    IndexLayout,
    VectorIndex,
    arrow_to_matrix,
    select_valid_vectors,
)
from tarnflow.llm.vectors import paired_cosine_similarities, paired_dot_products
from tarnflow.workspace import materialize

_QUERY_BATCH_SIZE = 256
_ROUTING_BATCH_VALUES = 2**17
_PROBE_BATCH_SIZE = 2**17
# Upper bound on the float32 rounding error in the squared distance between two unit vectors.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class SearchSettings:
    """Neighbour count and accuracy settings for a search.

    Unless ``probes`` is set, enough lists are probed to cover ``list_recall`` of the neighbours.
    Each pruning test wrongly discards a true neighbour with probability at most ``significance``.
    """

    k: int = 5
    list_recall: float = 0.98
    probes: int | None = None
    significance: float = 0.002


def compute_pruning_thresholds(
    stripe_widths: list[int], significance: float
) -> list[float]:
    """Return the maximum fraction of a squared distance that is accepted after each stripe."""
    grid = (np.arange(2**14) + 0.5) / 2**14
    thresholds = []
    for scanned_dims in np.cumsum(stripe_widths)[:-1]:
        log_pdf = (scanned_dims / 2 - 1) * np.log(grid) + (
            (sum(stripe_widths) - scanned_dims) / 2 - 1
        ) * np.log1p(-grid)
        cdf = np.cumsum(np.exp(log_pdf - log_pdf.max()))
        thresholds.append(
            (np.searchsorted(cdf, cdf[-1] * (1 - significance), "right") + 1) / 2**14
        )
    return [*thresholds, 1.0]


def _top_k_per_query(
    query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    order = np.lexsort((ids, -scores, query_idx))
    return order[
        RaggedArray(order, run_offsets(changes(query_idx[order]))).positions() < k
    ]


def _scan_block(
    probe: pa.StructScalar, layout: IndexLayout, thresholds: list[float], k: int
) -> Columns:
    """Return each query's top ``k`` matches in one block, dropping scores below its ``floor``."""
    query_batch = probe["pack"].values
    ids = probe["ids"].values.to_numpy()
    query_ids = query_batch.field("id").to_numpy()
    min_scores = query_batch.field("floor").to_numpy()
    queries = arrow_to_matrix(query_batch.field("vector"))
    block_vectors = arrow_to_matrix(probe["vectors"].values)
    query_stripes = layout.stripes(queries)
    block_stripes = [
        np.frombuffer(s.as_buffer(), "f4").reshape(len(ids), -1)
        for s in probe["stripes"]
    ]

    def squared_norms(stripe: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", stripe, stripe)

    partial_distances = (
        squared_norms(query_stripes[0])[:, None]
        + squared_norms(block_stripes[0])
        - 2 * query_stripes[0] @ block_stripes[0].T
    )
    partial_distances[query_ids[:, None] == ids] = np.nan

    # The top k after the first stripe are never pruned and give an initial lower bound on scores.
    initial_top_k = np.argpartition(partial_distances, min(k, len(ids) - 1), axis=1)[
        :, :k
    ]
    initial_pairs = (
        np.repeat(np.arange(len(queries)), initial_top_k.shape[1]),
        initial_top_k.ravel(),
    )
    initial_scores = np.where(
        np.isnan(partial_distances[initial_pairs]),
        -np.inf,
        paired_cosine_similarities(queries, block_vectors, *initial_pairs),
    )
    partial_distances[initial_pairs] = np.nan
    if len(ids) >= k:
        min_scores = np.maximum(min_scores, initial_scores.reshape(-1, k).min(axis=1))

    squared_radius = (2 - 2 * min_scores).astype(np.float32)
    query_idx, candidate_idx = np.nonzero(
        partial_distances
        <= (squared_radius * thresholds[0] + _ROUNDING_TOLERANCE)[:, None]
    )
    distances = partial_distances[query_idx, candidate_idx]
    for left, right, threshold in zip(
        query_stripes[1:], block_stripes[1:], thresholds[1:], strict=True
    ):
        distances += (
            squared_norms(left)[query_idx] + squared_norms(right)[candidate_idx]
        )
        distances -= 2 * paired_dot_products(left, right, query_idx, candidate_idx)
        unpruned = np.flatnonzero(
            distances <= (squared_radius * threshold + _ROUNDING_TOLERANCE)[query_idx]
        )
        query_idx = query_idx[unpruned]
        candidate_idx = candidate_idx[unpruned]
        distances = distances[unpruned]
    scores = np.append(
        paired_cosine_similarities(queries, block_vectors, query_idx, candidate_idx),
        initial_scores,
    )
    query_idx, candidate_idx = np.hstack([(query_idx, candidate_idx), initial_pairs])
    valid = np.flatnonzero((scores >= min_scores[query_idx]) & np.isfinite(scores))
    top_k = valid[
        _top_k_per_query(query_idx[valid], ids[candidate_idx[valid]], scores[valid], k)
    ]
    return [query_ids[query_idx[top_k]], ids[candidate_idx[top_k]], scores[top_k]]


def _batch_queries_by_block(
    queries: pa.RecordBatch, blocks_by_list: RaggedArray
) -> Iterator[Columns]:
    """Yield (block, query batch) rows, routing each query to every block of its ``lists``."""
    probe_lists = RaggedArray.from_lists(queries["lists"])
    query_structs = queries.drop_columns("lists").to_struct_array()
    query_rows = probe_lists.owners()
    list_order = np.argsort(probe_lists.values, kind="stable")
    for chunk in slice_by_weight(
        blocks_by_list.lengths[probe_lists.values[list_order]], _PROBE_BATCH_SIZE
    ):
        probe_blocks = blocks_by_list.take(probe_lists.values[list_order[chunk]])
        block_order = np.argsort(probe_blocks.values, kind="stable")
        block_ids = probe_blocks.values[block_order]
        query_idx = probe_blocks.spread(query_rows[list_order[chunk]])[block_order]
        positions = RaggedArray(block_ids, run_offsets(changes(block_ids))).positions()
        for start, stop in pairwise(run_offsets(positions % _QUERY_BATCH_SIZE == 0)):
            query_batch = pa.ListArray.from_arrays(
                [0, stop - start], query_structs.take(query_idx[start:stop])
            )
            yield [block_ids[start : start + 1], query_batch]


def _probe(
    index: VectorIndex, queries_df: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Scan each query's ``lists`` for candidates that score at least its ``floor``."""
    broadcast_layout = queries_df.sparkSession.sparkContext.broadcast(
        vars(index.layout)
    )
    stripe_widths = [
        stripe.shape[1] for stripe in index.layout.stripes(index.layout.centroids[:1])
    ]
    thresholds = compute_pruning_thresholds(stripe_widths, settings.significance)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks_by_list = IndexLayout(**broadcast_layout.value).blocks_of_lists
        for batch in split_batches(batches):
            yield from _batch_queries_by_block(batch, blocks_by_list)

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        layout = IndexLayout(**broadcast_layout.value)
        for batch in batches:
            for probe in batch.to_struct_array():
                yield _scan_block(probe, layout, thresholds, settings.k)

    query_schema = queries_df.drop("lists").schema.simpleString()
    query_batches_df = map_batches(
        queries_df, route_queries, f"block long, pack array<{query_schema}>"
    )
    probes_df = query_batches_df.join(index.blocks.hint("merge"), "block")
    return map_batches(
        probes_df, scan_blocks, "query_id long, vec_id long, score double"
    )


def _rank_neighbours(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def search(
    index: VectorIndex,
    queries_df: DataFrame,
    settings: SearchSettings = SearchSettings(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision cosine similarity of the original vectors, with ties broken
    by lowest id. A query never matches its own id, and gets all other rows if there are ``k`` or
    fewer. Queries that are invalid for indexing return no rows. Queries with the same id are
    deduplicated by keeping the minimum vector.
    """
    broadcast_layout = queries_df.sparkSession.sparkContext.broadcast(
        vars(index.layout)
    )
    k = settings.k
    n_probes = settings.probes or index.probes_for(settings.list_recall, settings.k)

    def select_probe_lists(vectors: pa.Array) -> Columns:
        layout = IndexLayout(**broadcast_layout.value)
        nearest_lists = layout.lists_by_nearness(arrow_to_matrix(vectors))
        sizes = layout.list_sizes[nearest_lists]
        should_probe = (np.arange(nearest_lists.shape[1]) < n_probes) | (
            sizes.cumsum(axis=1) - sizes <= k
        )
        all_lists = RaggedArray(
            nearest_lists.ravel(),
            np.arange(len(nearest_lists) + 1) * nearest_lists.shape[1],
        )
        return [all_lists.where(should_probe.ravel()).to_lists()]

    valid_df = select_valid_vectors(queries_df, vec_id, vector)
    matching_dim_df = valid_df.where(F.size("vector") == len(index.layout.rotation))
    deduplicated_df = matching_dim_df.groupBy("id").agg(F.min("vector").alias("vector"))
    routed_df = materialize(
        with_computed_columns(
            deduplicated_df,
            [deduplicated_df.vector],
            select_probe_lists,
            "lists array<int>",
            _ROUTING_BATCH_VALUES,
        )
    )
    first_pass_df = routed_df.selectExpr(
        "id", "vector", "double('-inf') floor", "slice(lists, 1, 1) lists"
    )
    initial_matches_df = materialize(
        _rank_neighbours(_probe(index, first_pass_df, settings), k)
    )
    min_scores_df = initial_matches_df.where(F.col("rank") == k).selectExpr(
        "query_id AS id", "score"
    )
    second_pass_df = routed_df.join(min_scores_df, "id", "left").selectExpr(
        "id",
        "vector",
        "ifnull(score, double('-inf')) floor",
        "slice(lists, 2, size(lists)) lists",
    )
    return _rank_neighbours(
        initial_matches_df.drop("rank").union(_probe(index, second_pass_df, settings)),
        k,
    )


def measure_recall(
    index: VectorIndex,
    queries_df: DataFrame,
    settings: SearchSettings = SearchSettings(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> float:
    """Compute recall@k of the search against an exhaustive scan without pruning."""
    exhaustive_settings = replace(
        settings, probes=len(index.layout.centroids), significance=0.0
    )
    exact_df, approximate_df = (
        search(index, queries_df, s, vec_id, vector)
        for s in (exhaustive_settings, settings)
    )
    hits_df = approximate_df.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined_df = exact_df.join(hits_df, ["query_id", "vec_id"], "left")
    return joined_df.agg(F.ifnull(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]
