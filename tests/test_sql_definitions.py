"""Tests that each query with reference SQL returns the same columns and rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tarnflow.queries import get_all_queries, get_reference_sql
from tests.support import assert_matches_sql, sample_dir, write_tables

QUERIES = {
    name: query for name, query in get_all_queries().items() if get_reference_sql(query)
}

# Queries that write tables or iterate, for which empty input is a separate edge case.
EMPTY_INPUT_QUERIES = (
    "bronze_convert",
    "bronze_failure_routes",
    "api_record_redrive",
    "silver_posts",
    "silver_refresh",
    "gold_post_statistics",
    "dq_posts_suite",
    "medallion_end_to_end",
    "gold_partitioned_write",
    "parquet_scan_recursive",
    "column_profile",
    "dq_row_quarantine",
    "post_hierarchy",
    "page_identity_groups",
    "category_tree_views",
    *(name for name in QUERIES if name.startswith("stream_")),
)

# Queries that fall back to salted joins when a side is too large to broadcast.
SALTED_JOIN_QUERIES = (
    "gold_post_statistics",
    "gold_incremental_refresh",
    "medallion_end_to_end",
    "stream_upload_corrections",
    "dq_row_quarantine",
    "dataset_freshness",
    "term_monthly_views",
    "tag_pairs",
    "related_posts",
    "post_hierarchy",
)

CASES = [(tables, name) for tables in ("odd", "sample") for name in QUERIES]
CASES += [("empty", name) for name in EMPTY_INPUT_QUERIES]


def compare(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(QUERIES[name]), data_dir
    )


class TestAgreement:
    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(request, spark, odd_dir, tmp_path_factory):
        """Run the selected cases concurrently, since each mostly waits on small Spark jobs."""
        empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
        data_dirs = {
            "odd": odd_dir,
            "sample": sample_dir("sf0.001"),
            "empty": empty_dir,
        }
        selected_cases = [
            item.callspec.params
            for item in request.session.items
            if item.cls is request.cls
        ]
        with ThreadPoolExecutor(4) as pool:
            yield {
                (case["tables"], case["name"]): pool.submit(
                    inheritable_thread_target(spark)(compare),
                    spark,
                    case["name"],
                    data_dirs[case["tables"]],
                )
                for case in selected_cases
            }
            pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize(("tables", "name"), CASES)
    def test_query_matches_its_sql(self, comparisons, tables, name):
        comparisons[tables, name].result()


@pytest.mark.parametrize("name", SALTED_JOIN_QUERIES)
def test_query_matches_its_sql_without_broadcast_joins(
    spark, odd_dir, no_broadcast, name
):
    compare(spark, name, odd_dir)
