"""Standard rulesets for the blog tables. A rule's id is its 1-based position in the ruleset."""

from tarnflow.quality.rules import (
    AS_OF,
    Bounds,
    ColumnCount,
    ColumnValues,
    IsComplete,
    IsPrimaryKey,
    ReferentialIntegrity,
    RowCount,
    RowCountMatch,
    Rule,
    exactly,
)

# Validation thresholds for the blog data.
NOT_FUTURE = Bounds(at_most=AS_OF)
YEAR_BOUNDS = Bounds(at_least=2021)
MONTH_BOUNDS = Bounds(above=0, below=13)
DAY_BOUNDS = Bounds(above=0, below=32)
NON_NEGATIVE = Bounds(at_least=0)
VIEW_COUNT_BOUNDS = Bounds(above=0, below=1000)
REFERENTIAL_INTEGRITY_BOUNDS = Bounds(at_least=0.9)


def _build_shape_rules(num_columns: int, bronze_table: str) -> list[Rule]:
    return [
        ColumnCount(expected=exactly(num_columns)),
        RowCount(expected=Bounds(above=0)),
        RowCountMatch(bronze_table),
    ]


def _build_not_null_and_range_rules(column: str, bounds: Bounds) -> list[Rule]:
    return [IsComplete(column), ColumnValues(column, bounds)]


def _build_date_part_rules(column: str) -> list[Rule]:
    return [
        *_build_not_null_and_range_rules(f"{column}_todate", NOT_FUTURE),
        *_build_not_null_and_range_rules(f"{column}_year", YEAR_BOUNDS),
        *_build_not_null_and_range_rules(f"{column}_month", MONTH_BOUNDS),
        *_build_not_null_and_range_rules(f"{column}_day", DAY_BOUNDS),
    ]


SILVER_POSTS_RULES = (
    *_build_shape_rules(15, "bronze_posts"),
    IsPrimaryKey("id"),
    *map(IsComplete, ("post_date", "post_title", "post_status", "post_modified")),
    *_build_not_null_and_range_rules("post_parent", NON_NEGATIVE),
    IsComplete("post_type"),
    *_build_date_part_rules("post_date"),
    *_build_date_part_rules("post_modified"),
)

SILVER_STATISTICS_RULES = (
    *_build_shape_rules(10, "bronze_statistics_pages"),
    IsPrimaryKey("page_id"),
    *map(IsComplete, ("uri", "type", "date")),
    ColumnValues("date_todate", NOT_FUTURE),
    *_build_not_null_and_range_rules("count", VIEW_COUNT_BOUNDS),
    IsComplete("id"),
    ReferentialIntegrity(
        "id", "silver_posts", "id", expected=REFERENTIAL_INTEGRITY_BOUNDS
    ),
    *_build_date_part_rules("date"),
)

SILVER_RULESETS = {
    "silver_posts": SILVER_POSTS_RULES,
    "silver_statistics_pages": SILVER_STATISTICS_RULES,
}

TAXONOMY_RULESETS = {
    "terms": (IsPrimaryKey("term_id"), IsComplete("name"), IsPrimaryKey("slug")),
    "term_taxonomy": (
        IsPrimaryKey("term_taxonomy_id"),
        ColumnValues("parent", NON_NEGATIVE),
        ReferentialIntegrity(
            "term_id", "terms", "term_id", expected=REFERENTIAL_INTEGRITY_BOUNDS
        ),
    ),
    "term_relationship": (
        IsPrimaryKey("object_id,term_taxonomy_id"),
        ReferentialIntegrity(
            "object_id", "posts", "id", expected=REFERENTIAL_INTEGRITY_BOUNDS
        ),
        ReferentialIntegrity(
            "term_taxonomy_id",
            "term_taxonomy",
            "term_taxonomy_id",
            expected=REFERENTIAL_INTEGRITY_BOUNDS,
        ),
    ),
}
