"""Find the duplicate and orphan keys that violate primary and foreign key rules."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.columns import union_all
from tarnflow.operators.joins import filter_counts, join_skewed
from tarnflow.operators.sizing import materialize_for_size_stats
from tarnflow.quality.evaluation import TableLookup
from tarnflow.schemas import quoted


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``child`` to ``target``, both given as ``table.column``.

    If the key is ``optional``, null and 0 mean that the row intentionally has no reference.
    """

    child: str
    target: str
    optional: bool = False


BLOG_CANDIDATE_KEYS = (
    "posts.id",
    "statistics_pages.page_id",
    "statistics_updates.page_id",
    "term_taxonomy.term_id",
)

BLOG_FOREIGN_KEYS = (
    ForeignKey("statistics_pages.id", "posts.id"),
    ForeignKey("term_relationship.object_id", "posts.id"),
    ForeignKey("posts.post_parent", "posts.id", optional=True),
    ForeignKey("term_relationship.term_taxonomy_id", "term_taxonomy.term_taxonomy_id"),
    ForeignKey("term_taxonomy.term_id", "terms.term_id"),
    ForeignKey("term_taxonomy.parent", "terms.term_id", optional=True),
)


def find_duplicate_keys(keys: Iterable[str], get_table: TableLookup) -> DataFrame:
    """Return the duplicate values of each ``table.column``, with total and distinct row counts.

    The first pass reads only the key column; full rows are compared only for duplicate keys.
    """
    reports = []
    for key_name in keys:
        table, column = key_name.rsplit(".", 1)
        df = get_table(table)
        key_counts = df.groupBy(column).agg(F.count("*").alias("_copies"))
        duplicate_keys = materialize_for_size_stats(
            key_counts.where("_copies > 1").select(column)
        )
        duplicates_df = join_skewed(df, duplicate_keys, [column], "left_semi")
        reports.append(
            duplicates_df.groupBy(*map(quoted, df.columns))
            .agg(F.count("*").alias("_copies"))
            .groupBy(
                F.lit(key_name).alias("key_name"), F.col(column).alias("key_value")
            )
            .agg(
                F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
            )
        )
    return union_all(reports)


def find_orphan_keys(
    foreign_keys: Iterable[ForeignKey], get_table: TableLookup
) -> DataFrame:
    """Return foreign key values missing from the referenced column, with their row counts."""

    def select_key_values(qualified_name: str) -> DataFrame:
        table, column = qualified_name.rsplit(".", 1)
        return get_table(table).select(F.col(column).alias("missing_value"))

    reports = []
    for foreign_key in foreign_keys:
        child_keys = select_key_values(foreign_key.child)
        if foreign_key.optional:
            child_keys = child_keys.where("missing_value != 0")
        key_counts = child_keys.groupBy("missing_value").agg(
            F.count("*").alias("row_count")
        )
        orphan_keys = filter_counts(
            key_counts, select_key_values(foreign_key.target), "left_anti"
        )
        reports.append(
            orphan_keys.select(
                F.lit(foreign_key.child).alias("child_column"),
                "missing_value",
                "row_count",
            )
        )
    return union_all(reports)
