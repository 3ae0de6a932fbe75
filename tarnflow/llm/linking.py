"""Link counts and connected components from matched pairs, without shuffling the pairs.

Identical items collapse into one node, identified by their minimum id, and share a 128-bit
fingerprint in the columns ``key`` and ``check``. Each task emits per-node link counts and a
spanning forest of its pairs, so it outputs at most one row per node.
"""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.batches import Columns
from tarnflow.operators.graphs import connected_components
from tarnflow.operators.joins import join_skewed
from tarnflow.workspace import materialize

FINGERPRINT_COLUMNS = ["key", "check"]
SUMMARY_SCHEMA = "node long, root long, links long"


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each pair in place, with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def summarise_links(
    node_ids: np.ndarray,
    copy_counts: np.ndarray,
    pairs: Iterable[tuple[np.ndarray, ...]],
) -> Columns:
    """Build ``SUMMARY_SCHEMA`` rows from pairs of row indices. Each pair must occur only once."""
    roots = np.arange(len(node_ids))
    link_counts = np.zeros(len(node_ids), np.int64)
    for left, right, *_ in pairs:
        np.add.at(link_counts, left, copy_counts[right])
        np.add.at(link_counts, right, copy_counts[left])
        _union_pairs(roots, left, right)
    min_ids = node_ids.copy()
    np.minimum.at(min_ids, roots, node_ids)
    has_links = link_counts > 0
    return [node_ids[has_links], min_ids[roots[has_links]], link_counts[has_links]]


def with_components(
    items_df: DataFrame, nodes_df: DataFrame, summaries_df: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``items_df``, which has an ``id`` and a fingerprint.

    ``nodes_df`` maps each fingerprint to its ``node`` and number of ``copies``. An item with a
    null or unmatched fingerprint forms a singleton component.
    """
    summaries_df = materialize(summaries_df)
    components_df = connected_components(summaries_df.select("node", "root"))
    link_counts_df = summaries_df.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats_df = nodes_df.join(link_counts_df, "node", "left").join(
        components_df, "node", "left"
    )
    labels_df = node_stats_df.select(
        *FINGERPRINT_COLUMNS,
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    labelled_df = join_skewed(
        items_df,
        materialize(labels_df.where("n_links > 0")),
        FINGERPRINT_COLUMNS,
        "left",
    )
    singleton_defaults = {
        "n_links": F.zeroifnull("n_links"),
        "component_id": F.coalesce("component_id", "id"),
    }
    return labelled_df.withColumns(singleton_defaults).drop(*FINGERPRINT_COLUMNS)
