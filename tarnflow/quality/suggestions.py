"""Suggest initial data quality rules by profiling tables."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.columns import union_all
from tarnflow.operators.sizing import sketch_merge_key
from tarnflow.quality.evaluation import evaluate_tables
from tarnflow.quality.profile import compute_value_counts
from tarnflow.quality.rules import (
    AS_OF,
    Bounds,
    ColumnCount,
    ColumnValues,
    IsComplete,
    IsPrimaryKey,
    ReferentialIntegrity,
    RowCount,
    Rule,
    exactly,
    rule_to_json,
)
from tarnflow.session import create_local_dataframe, run_concurrently

MIN_KEY_UNIQUENESS = 0.9
MIN_COMPLETENESS = 0.9
MIN_REFERENTIAL_INTEGRITY = 0.75
OUTLIER_FRACTION = 0.005
# Matches ID column names. IDs increase with every new row, so they get no upper bound.
ID_COLUMN_PATTERN = re.compile(r"(?i)(.*_)?(id|key|parent)")

# Distinct counts within this relative tolerance may differ only because of HLL sketch error.
_SKETCH_ERROR = 0.03
_INTEGER_TYPES = ("int", "bigint")
_RANGE_CHECK_TYPES = (*_INTEGER_TYPES, "timestamp_ntz")


@dataclass(frozen=True)
class _TableProfile:
    rows: int
    key: list[str]
    filled_share: dict[str, float]
    usual_range: dict[str, list]
    # Count of non-null, non-zero values per integer column. Null and 0 both mean "no reference".
    pointing: dict[str, int]


def suggest_rules(tables: Mapping[str, DataFrame]) -> dict[str, list[Rule]]:
    """Suggest shape, primary key, completeness, value range and foreign key rules for each table.

    Some dirty data is tolerated: a nearly unique key is still suggested as the primary key, ranges
    exclude outliers, and a pass rate currently below 1 gets a threshold just under that rate.
    """
    spark = next(iter(tables.values())).sparkSession
    results = run_concurrently(
        spark, [partial(_profile_table, df) for df in tables.values()]
    )
    profiles = dict(zip(tables, results, strict=True))
    fk_rules = _infer_foreign_keys(tables, profiles)
    return {
        name: list(_suggest_table_rules(df, profiles[name], fk_rules[name]))
        for name, df in tables.items()
    }


def build_suggestion_report(
    tables: Mapping[str, DataFrame], as_of: datetime
) -> DataFrame:
    """Evaluate the suggested rules and add each rule's JSON ``definition`` for a ruleset file."""
    rulesets = suggest_rules(tables)
    results = evaluate_tables(rulesets, tables.__getitem__, as_of)
    serialized_rules = (
        rule_to_json(rule) for rules in rulesets.values() for rule in rules
    )
    definitions = create_local_dataframe(
        results.sparkSession,
        enumerate(serialized_rules, start=1),
        "rule_id int, definition string",
    )
    return results.join(definitions, "rule_id")


def _estimate_distinct_counts(
    df: DataFrame, key: Sequence[str], candidates: Iterable[str]
) -> dict[str, int]:
    """Estimate the distinct count of ``key`` combined with each column in ``candidates``."""
    sketches = {
        name: F.hll_sketch_agg(F.xxhash64(*key, name), 14).alias(name)
        for name in candidates
    }
    if not sketches:
        return {}
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in sketches
    )
    return (
        df.groupBy(sketch_merge_key())
        .agg(*sketches.values())
        .agg(*estimates)
        .first()
        .asDict()
    )


def _profile_table(df: DataFrame) -> _TableProfile:
    """Profile a table in one scan, plus one scan per inferred key column."""
    integer_cols = [name for name, dtype in df.dtypes if dtype in _INTEGER_TYPES]
    range_cols = [name for name, dtype in df.dtypes if dtype in _RANGE_CHECK_TYPES]
    percentiles = [OUTLIER_FRACTION, 1 - OUTLIER_FRACTION]
    partial_stats = df.groupBy(sketch_merge_key()).agg(
        F.count("*").alias("rows"),
        F.struct(*(F.count(name).alias(name) for name in df.columns)).alias("filled"),
        F.struct(*(F.count_if(F.col(c) != 0).alias(c) for c in integer_cols)).alias(
            "pointing"
        ),
        F.struct(
            *(F.percentile_approx(c, percentiles).alias(c) for c in range_cols)
        ).alias("ranges"),
    )
    bounds = {name: F.col("ranges")[name] for name in range_cols}
    row_count, non_null_counts, non_zero_counts, ranges = partial_stats.agg(
        F.zeroifnull(F.sum("rows")),
        F.struct(*(F.sum(F.col("filled")[name]).alias(name) for name in df.columns)),
        F.struct(
            *(F.sum(F.col("pointing")[name]).alias(name) for name in integer_cols)
        ),
        F.struct(
            *(F.array(F.min(b[0]), F.max(b[1])).alias(c) for c, b in bounds.items())
        ),
    ).first()
    if not row_count:
        return _TableProfile(0, [], {}, {}, {})
    candidates = [
        name
        for name, dtype in df.dtypes
        if non_null_counts[name] == row_count and "map<" not in dtype
    ]
    key = _infer_primary_key(
        df, row_count, sorted(candidates, key=lambda name: name not in integer_cols)
    )
    completeness = {
        name: count / row_count for name, count in non_null_counts.asDict().items()
    }
    return _TableProfile(
        row_count, key, completeness, ranges.asDict(), non_zero_counts.asDict()
    )


def _infer_primary_key(
    df: DataFrame, row_count: int, columns: Sequence[str]
) -> list[str]:
    """Infer a primary key by greedily adding the column that maximizes the distinct count.

    Ties go to the first of ``columns``. Return an empty list if the distinct count stops increasing
    before uniqueness reaches ``MIN_KEY_UNIQUENESS``.
    """
    key: list[str] = []
    key_cardinality = 0
    while distinct_counts := _estimate_distinct_counts(
        df, key, (name for name in columns if name not in key)
    ):
        if (max_count := max(distinct_counts.values())) <= key_cardinality:
            break
        key.append(
            next(
                name
                for name, n in distinct_counts.items()
                if n >= (1 - _SKETCH_ERROR) * max_count
            )
        )
        if (
            key_cardinality := distinct_counts[key[-1]]
        ) >= MIN_KEY_UNIQUENESS * row_count:
            return sorted(key, key=df.columns.index)
    return []


def _infer_foreign_keys(
    tables: Mapping[str, DataFrame], profiles: Mapping[str, _TableProfile]
) -> dict[str, dict[str, Rule]]:
    """Match each integer column to a single-column primary key that contains most of its values.

    IDs from different tables often overlap by chance, so prefer a key with the same name, then the
    key with the largest fraction of its values referenced. Null and 0 both mean "no reference".
    """
    fk_rules: dict[str, dict[str, Rule]] = {name: {} for name in tables}
    primary_keys = {
        name: profile.key[0]
        for name, profile in profiles.items()
        if len(profile.key) == 1
    }
    fk_candidates = {
        table: df.select(
            *(c for c, dtype in df.dtypes if dtype in _INTEGER_TYPES)
        ).drop(primary_keys.get(table, ""))
        for table, df in tables.items()
    }
    fk_candidates = {table: df for table, df in fk_candidates.items() if df.columns}
    if not primary_keys or not fk_candidates:
        return fk_rules
    key_values = union_all(
        tables[table].select(F.lit(table).alias("target"), F.col(key).alias("number"))
        for table, key in primary_keys.items()
    )
    non_zero_count = F.expr("sum(IF(number = 0, 0, rows)) AS not_zero")
    overlaps = (
        compute_value_counts(fk_candidates)
        .join(key_values.distinct(), "number")
        .groupBy("table_name", "column_name", "target")
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("values"), non_zero_count)
        .collect()
    )
    overlaps.sort(
        key=lambda o: (
            o.column_name == primary_keys[o.target],
            o.values / profiles[o.target].rows,
            o.target,
        )
    )
    for overlap in overlaps:
        source_profile = profiles[overlap.table_name]
        column = overlap.column_name
        target = overlap.target
        if (
            overlap.not_zero
            >= MIN_REFERENTIAL_INTEGRITY * source_profile.pointing[column]
            > 0
        ):
            valid_count = (
                overlap.not_zero + source_profile.rows - source_profile.pointing[column]
            )
            null_sentinel = 0 if valid_count > overlap.rows else None
            fk_rules[overlap.table_name][column] = ReferentialIntegrity(
                column,
                target,
                primary_keys[target],
                null_sentinel,
                expected=_suggest_threshold(valid_count / source_profile.rows),
            )
    return fk_rules


def _suggest_threshold(pass_rate: float) -> Bounds:
    """Require 100% if all rows pass, otherwise the floored pass percentage minus one point."""
    return (
        exactly(1)
        if pass_rate == 1
        else Bounds(at_least=(math.floor(100 * pass_rate) - 1) / 100)
    )


def _suggest_table_rules(
    df: DataFrame, profile: _TableProfile, fk_rules: Mapping[str, Rule]
) -> Iterator[Rule]:
    yield ColumnCount(expected=exactly(len(df.columns)))
    if profile.rows:
        yield RowCount(expected=Bounds(above=0))
    if profile.key:
        yield IsPrimaryKey(",".join(profile.key))
    for name, completeness in profile.filled_share.items():
        if completeness >= MIN_COMPLETENESS:
            yield IsComplete(name, expected=_suggest_threshold(completeness))
        if name in fk_rules:
            yield fk_rules[name]
        elif (
            completeness >= MIN_COMPLETENESS
            and name in profile.usual_range
            and name not in profile.key
        ):
            low, high = profile.usual_range[name]
            if isinstance(low, datetime):
                low = datetime(low.year, 1, 1).isoformat()
                high = AS_OF
            bounds = Bounds(
                at_least=low,
                at_most=None if ID_COLUMN_PATTERN.fullmatch(name) else high,
            )
            yield ColumnValues(
                name,
                bounds,
                expected=_suggest_threshold(completeness - 2 * OUTLIER_FRACTION),
            )
