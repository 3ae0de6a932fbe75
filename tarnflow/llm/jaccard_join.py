"""Exact Jaccard similarity join of documents on their word n-grams (shingles).

A document's shingle set contains its distinct n-grams of length ``words``, or its whole word
sequence if it is shorter. Text is never truncated. Null text or text without words has an empty set
and no links; rows with a null id have no links either. The similarity threshold is inclusive.
Repeated rows are treated as exact duplicates. Only the id and text columns are read, so other
column names cannot conflict. Empty input gives empty output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.batches import Columns
from tarnflow.llm.linking import FINGERPRINT_COLUMNS, with_components
from tarnflow.llm.set_join import Matches, SetSimilarityJoin
from tarnflow.llm.shingles import Shingler
from tarnflow.operators.joins import join_skewed, bloom_filter_join
from tarnflow.schemas import quoted
from tarnflow.workspace import materialize, eager_shuffle_cleanup


def _build_set_join(
    docs: DataFrame, words: int, similarity: float, doc_id: str, text: str
) -> SetSimilarityJoin:
    texts_df = docs.select(F.col(quoted(doc_id)).cast("long"), quoted(text)).toDF(
        "id", "text"
    )
    return SetSimilarityJoin(texts_df, Shingler(words), similarity)


def _to_id_pairs(sets: pa.RecordBatch, found: Matches) -> Iterator[Columns]:
    ids = sets["id"].to_numpy()
    for left, right, jaccard in found:
        yield [
            np.minimum(ids[left], ids[right]),
            np.maximum(ids[left], ids[right]),
            jaccard,
        ]


def link_documents(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    ``n_links`` counts the other rows it is linked to, and ``component_id`` is the lowest id in its
    connected component, including its own. Rows that share an id and have links share a component.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        set_join = _build_set_join(docs, words, similarity, doc_id, text)
        nodes_df = set_join.sets.withColumnRenamed("id", "node")
        linked_df = with_components(set_join.units, nodes_df, set_join.link_summaries())
    return linked_df.selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "n_links"
    )


def find_similar_pairs(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Find similar pairs of equivalence classes (documents with identical shingle sets).

    Returns the pairs ``(class_id, other_class_id, jaccard)``, lower id first, and the membership
    mapping ``(doc_id, class_id)``. Each class is identified by its lowest document id.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        set_join = _build_set_join(docs, words, similarity, doc_id, text)
        pairs_df = set_join.map_matches(
            _to_id_pairs, "class_id long, other_class_id long, jaccard double"
        )
    classes_df = set_join.sets.select(*FINGERPRINT_COLUMNS, F.col("id").alias("lowest"))
    members_df = join_skewed(set_join.units, classes_df, FINGERPRINT_COLUMNS, "left")
    return pairs_df, members_df.selectExpr(
        "id AS doc_id", "coalesce(lowest, id) AS class_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the lowest-id document in each connected component, preserving all columns.

    Rows that share an id are kept or dropped together. Links are not counted, so the cost stays
    roughly linear even for a large cluster of distinct near-duplicates.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        set_join = _build_set_join(docs, words, similarity, doc_id, text)
        canonical_df = set_join.sets.join(
            set_join.components().selectExpr("node AS id"), "id", "left_anti"
        )
        eligible_ids_df = set_join.units.where("key IS NOT NULL").select("id")
        duplicate_ids_df = materialize(
            eligible_ids_df.join(canonical_df, "id", "left_anti")
        )
    id_col = F.col(quoted(doc_id)).cast("long")
    doc_struct = F.struct(*map(quoted, docs.columns))
    packed_df = docs.select(id_col, doc_struct).toDF("id", "doc")
    return bloom_filter_join(packed_df, duplicate_ids_df, ["id"], "left_anti").select(
        "doc.*"
    )
