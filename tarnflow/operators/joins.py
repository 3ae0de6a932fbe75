"""Joins that keep partitions balanced when join keys are skewed."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.operators.columns import with_column_evaluated_once
from tarnflow.operators.sizing import fits_broadcast, sketch_merge_key
from tarnflow.schemas import quoted

MAX_HOT_KEYS = 1000
# Salt buckets are hash-partitioned, so they must be small to keep partitions balanced.
PIECES_PER_PARTITION = 8
# Bloom filter size in words (16 MB with indices). At most 2% false positives up to 6 million keys.
FILTER_WORDS = 2**20


def find_frequent_values(
    df: DataFrame, value: str, k: int, max_tracked: int
) -> DataFrame:
    """Return the ``total`` row count and a SQL expression's approximate ``top`` values and counts.

    The result has one row, or none if the input is empty.
    """
    sketch = F.expr(f"approx_top_k_accumulate({value}, {max_tracked}) AS sketch")
    partial = df.groupBy(sketch_merge_key()).agg(F.count("*").alias("rows"), sketch)
    top = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    merged = partial.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total"), F.expr(f"{top} AS top")
    )
    return merged.select("total", "top")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, list[int]]:
    """Map salt bucket counts to the hashes of keys that fill at least half a shuffle partition.

    Scans the key columns once into a fixed-size sketch and returns at most ``MAX_HOT_KEYS`` hashes.
    Estimation error affects only the balance of a join, never its result.
    """
    hash_expr = f"xxhash64({', '.join(map(quoted, keys))})"
    total_rows, top_keys = find_frequent_values(
        df, hash_expr, MAX_HOT_KEYS, 4 * MAX_HOT_KEYS
    ).first() or (0, [])
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = defaultdict(list)
    for key_hash, key_rows in top_keys:
        skew_ratio = num_partitions * key_rows / total_rows
        if skew_ratio >= 0.5:
            hot_keys[
                2 ** math.ceil(math.log2(PIECES_PER_PARTITION * skew_ratio))
            ].append(key_hash)
    return hot_keys


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: Mapping[int, list[int]],
    how: str,
    salt_by: str | None = None,
) -> DataFrame:
    """Join on ``keys``, salting the ``facts`` rows of the keys from :func:`find_hot_keys`.

    Only the ``lookup`` rows of hot keys are replicated. A fact's salt is derived from its
    ``salt_by`` column, or else from its ids and input partition, which spreads even duplicate
    rows. No randomness is involved, so a retried task produces the same salts.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the copies of unmatched lookup rows"
        )
    if not hot_keys:
        return facts.join(lookup, list(keys), how)
    key_hash = F.xxhash64(*keys)
    num_salts = F.coalesce(
        *(F.when(key_hash.isin(hashes), n) for n, hashes in hot_keys.items()), F.lit(1)
    )
    id_cols = [quoted(name) for name, dtype in facts.dtypes if dtype == "bigint"]
    salt_hash = F.hash(salt_by) if salt_by else F.hash(F.spark_partition_id(), *id_cols)
    salted = facts.withColumn("_salt", F.pmod(salt_hash, num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_skewed(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``facts`` to a ``lookup`` with few rows per key.

    A lookup that passes the size check is left for Spark to broadcast. Otherwise the key columns
    of ``facts`` are scanned eagerly to find hot keys, which are then salted.
    """
    if fits_broadcast(lookup):
        return salted_join(facts, lookup, keys, {}, how)
    # Cast the keys to common types, since equal values of different types can hash differently.
    key_schema = facts.select(*keys).union(lookup.select(*keys)).schema
    casts = {field.name: F.col(field.name).cast(field.dataType) for field in key_schema}
    facts = facts.withColumns(casts)
    lookup = lookup.withColumns(casts)
    return salted_join(facts, lookup, keys, find_hot_keys(facts, keys), how)


def inner_equi_join(
    facts: DataFrame,
    lookup: DataFrame,
    fact_keys: Sequence[str],
    lookup_keys: Sequence[str],
) -> DataFrame:
    """Apply :func:`join_skewed` to paired join keys, keeping the key names from ``facts``."""
    renamed = lookup.withColumnsRenamed(dict(zip(lookup_keys, fact_keys, strict=True)))
    return join_skewed(facts, renamed, fact_keys)


def with_exists_flag(df: DataFrame, lookup: DataFrame, name: str) -> DataFrame:
    """Flag whether each row has a match in ``lookup``, joining on the columns of ``lookup``.

    Nulls never match, and duplicates in ``lookup`` do not affect the result.
    """
    flagged = lookup.distinct().withColumn(name, F.lit(True))
    joined = join_skewed(df, flagged, lookup.columns, "left")
    return joined.select(*map(quoted, df.columns), F.col(name).isNotNull().alias(name))


def filter_counts(counts: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Filter aggregated rows by a one-column ``lookup``. ``how`` is ``left_semi`` or ``left_anti``.

    Spark pushes a plain semi or anti join below the aggregation if it estimates ``lookup`` to be
    small. If it then proves too large to broadcast, every row is shuffled, and a single task sorts
    all rows of a hot key.
    """
    (key,) = lookup.columns
    # A join cannot be pushed below the operator that produces its join key.
    return with_column_evaluated_once(counts, key, F.col(key)).join(
        lookup.distinct(), key, how
    )


def _filter_by_keys(df: DataFrame, wanted: DataFrame, how: str) -> DataFrame:
    renamed = wanted.toDF(*(f"_wanted_{name}" for name in wanted.columns))
    conditions = (
        F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in wanted.columns
    )
    return df.join(renamed, reduce(and_, conditions), how)


def rows_with_keys(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return rows that match ``wanted``, using a null-safe semi join on its columns."""
    return _filter_by_keys(df, wanted, "left_semi")


def null_safe_anti_join(df: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return rows with no match in ``excluded_keys``, using null-safe equality on its columns."""
    return _filter_by_keys(df, excluded_keys, "left_anti")


def rows_with_skewed_keys(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter rows like :func:`rows_with_keys`, with handling for skewed keys."""
    if fits_broadcast(wanted):
        return rows_with_keys(df, wanted)
    # Struct equality treats null fields as equal, which makes the join null-safe.
    key = F.struct(*wanted.columns).alias("_key")
    return join_skewed(
        df.select("*", key), wanted.select(key), ["_key"], "left_semi"
    ).drop("_key")


def apply_bloom_filter(
    df: DataFrame, wanted: DataFrame, key: str, invert: bool = False
) -> DataFrame:
    """Drop nearly all rows whose integer ``key`` is not in ``wanted``, without shuffling ``df``.

    Uses a bounded-size Bloom filter that sets four bits of one word per key, so there are no false
    negatives. This saves an exact join from shuffling wide rows only to discard them.
    With ``invert``, return the rows that would be dropped instead.
    """
    key_hash = f"xxhash64(bigint({quoted(key)}))"
    word_index = F.expr(f"pmod({key_hash}, {FILTER_WORDS})")
    mask = F.expr(
        " | ".join(
            f"(1L << int(({key_hash} >> {shift}) & 63))" for shift in (32, 40, 48, 56)
        )
    )
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(
        F.broadcast(bloom_filter), might_contain, "left_anti" if invert else "left_semi"
    )


def bloom_filter_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join wide rows to a selective ``lookup``, using a Bloom filter to minimize the shuffle.

    The first key must be an integer. ``how`` is ``inner``, ``left`` or ``left_anti``.
    """
    if fits_broadcast(lookup):
        return df.join(lookup, list(keys), how)
    joined = apply_bloom_filter(df, lookup, keys[0]).join(lookup, list(keys), how)
    if how == "inner":
        return joined
    unmatched = apply_bloom_filter(df, lookup, keys[0], invert=True)
    return joined.unionByName(unmatched, allowMissingColumns=True)
