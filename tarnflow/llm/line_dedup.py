"""Corpus-wide removal of exact and near-duplicate lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.batches import columns_except
from tarnflow.llm.set_join import DOCUMENT, UNIT, SetSimilarityJoin
from tarnflow.llm.shingles import Shingler
from tarnflow.operators.columns import with_column_evaluated_once
from tarnflow.schemas import quoted
from tarnflow.workspace import materialize, eager_shuffle_cleanup


def _get_retained_lines(texts_df: DataFrame, similarity: float) -> DataFrame:
    """Return the sorted retained line numbers as ``kept``, for each document that has any."""
    similarity_join = SetSimilarityJoin(
        texts_df, Shingler(width=1, by_line=True), similarity
    )
    duplicates_df = similarity_join.later_matches()
    # List each set's first occurrence and the blank lines, to avoid joining on frequent lines.
    candidates_df = similarity_join.sets.select(*UNIT).union(
        similarity_join.units.where("size = 0").select(*UNIT)
    )
    flagged_df = candidates_df.withColumn("later", F.lit(False)).union(
        duplicates_df.withColumn("later", F.lit(True))
    )
    retained_lines = F.array_except(
        F.collect_list(F.when(~F.col("later"), F.col("part"))),
        F.collect_set(F.when(F.col("later"), F.col("part"))),
    )
    grouped_by_doc = flagged_df.where("id IS NOT NULL").groupBy(*DOCUMENT)
    return materialize(grouped_by_doc.agg(F.sort_array(retained_lines).alias("kept")))


def remove_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove lines whose word-level Jaccard similarity to an earlier line is >= ``similarity``.

    Lines are split on line feeds and ordered by the integer ``doc_id``, then by line number. A
    removed line still counts as an earlier match. The join is exact for lines of any length.
    Every row is returned with its remaining lines rejoined, plus ``n_lines`` and ``n_removed``;
    existing columns with these two names are overwritten.

    Lines without words are retained. Null texts stay null, a text with all lines removed becomes
    empty, and empty input gives empty output. Rows with a null id are excluded from matching and
    pass through unchanged. Duplicate rows are treated as one document and get the same result;
    different texts with the same id are ordered by hash.
    """
    id_col = F.col(quoted(doc_id)).cast("long").alias("id")
    text_col = F.col(quoted(text))
    with eager_shuffle_cleanup(docs.sparkSession):
        retained_df = _get_retained_lines(
            docs.select(id_col, text_col.alias("text")), similarity
        )

    columns = columns_except(docs, ["n_lines", "n_removed"])
    text_hash = F.hash(text_col).alias("version")
    packed_df = docs.select(id_col, text_hash, F.struct(*columns).alias("doc"))
    original_text = F.col("doc")[text]
    joined_df = packed_df.join(retained_df, DOCUMENT, "left")
    lines_df = with_column_evaluated_once(
        joined_df, "lines", F.split(original_text, "\n")
    )
    retained_lines = F.ifnull("kept", F.array())
    n_lines = F.zeroifnull(F.array_size("lines"))
    n_removed = F.when(
        F.col("id").isNotNull() & original_text.isNotNull(),
        n_lines - F.size(retained_lines),
    )
    rejoined_text = F.array_join(
        F.transform(retained_lines, lambda idx: F.col("lines")[idx]), "\n"
    )
    deduplicated_text = F.when(n_removed > 0, rejoined_text).otherwise(original_text)
    return lines_df.select(
        F.col("doc").withField(quoted(text), deduplicated_text).alias("doc"),
        n_lines.cast("long").alias("n_lines"),
        F.zeroifnull(n_removed).cast("long").alias("n_removed"),
    ).select("doc.*", "n_lines", "n_removed")
