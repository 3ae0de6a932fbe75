"""Detect changes between consecutive full extracts of a site.

A *snapshot* is a fetch with status 200 whose body is a non-empty JSON array of objects. It holds a
site's entire dataset. Failed fetches carry no information about changes and are skipped.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.documents import field_names
from tarnflow.functions.paths import dataset_name_from_url
from tarnflow.functions.values import as_integer_or_digits, as_text
from tarnflow.operators.columns import with_column_evaluated_once
from tarnflow.operators.joins import join_skewed
from tarnflow.operators.records import with_parsed_records
from tarnflow.operators.sequences import with_lag_and_lead, with_row_number
from tarnflow.schemas import API_POST_KEY
from tarnflow.workspace import materialize

SNAPSHOT_ORDER = ("fetched_at", "fetch_id")
TRACKED_FIELDS = ("post_title", "post_status")


def snapshots(
    fetches: DataFrame, dataset: str | None = None, fields: Iterable[str] | None = None
) -> DataFrame:
    """Return the snapshots of one or all datasets, with their parsed ``records``.

    ``fields`` selects which record fields to keep; see :func:`parse_records`.
    """
    successful = fetches.where("status = 200").withColumn(
        "dataset", dataset_name_from_url(F.col("url"))
    )
    filtered = (
        successful if dataset is None else successful.where(F.col("dataset") == dataset)
    )
    parsed = with_parsed_records(filtered, "body", fields)
    return parsed.where(F.array_size("records") > 0).select(
        "site", "dataset", *SNAPSHOT_ORDER, "records"
    )


def schema_drift(fetches: DataFrame) -> DataFrame:
    """Return the fields ``added`` or ``removed`` in each snapshot since the previous one."""
    schemas = (
        snapshots(fetches)
        .withColumn("fields", field_names(F.col("records")))
        .drop("records")
    )
    with_previous = with_lag_and_lead(
        schemas, ["site", "dataset"], SNAPSHOT_ORDER, ["fetch_id", "fields"]
    )
    current = F.col("fields")
    previous = F.col("previous.fields")
    drifted_fields = F.concat(
        F.array_except(current, previous), F.array_except(previous, current)
    )
    change_type = F.when(F.array_contains(current, F.col("field")), "added").otherwise(
        "removed"
    )
    return with_previous.withColumn("field", F.explode(drifted_fields)).select(
        "fetch_id",
        "field",
        "site",
        "dataset",
        F.col("previous.fetch_id").alias("previous_fetch_id"),
        change_type.alias("change"),
    )


def diff_post_snapshots(fetches: DataFrame) -> DataFrame:
    """Return the posts ``added``, ``removed`` or ``changed`` per snapshot, with the changed fields.

    Values are compared as text, so ``5`` equals ``"5"``, and a missing field equals null.
    """
    string_values = F.transform_values("record", lambda _, value: as_text(value))
    pairs = _pair_consecutive_states(fetches, None, string_values).where("NOT is_first")

    before, after = F.col("before"), F.col("after")
    change_flags = F.map_zip_with(
        before,
        after,
        lambda name, old, new: (name != API_POST_KEY) & ~old.eqNullSafe(new),
    )
    changed_fields = F.sort_array(
        F.map_keys(F.map_filter(change_flags, lambda _, is_changed: is_changed))
    )
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(F.size("changed_fields") > 0, "changed")
    )
    return (
        with_column_evaluated_once(
            pairs, "changed_fields", F.coalesce(changed_fields, F.array())
        )
        .select(
            "fetch_id", "post_id", "site", change_type.alias("change"), "changed_fields"
        )
        .dropna(subset=["change"])
    )


def build_post_history(fetches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each post's title and status, with validity intervals.

    A post that is removed and later reappears starts a new version. Only change events are sorted,
    and there are far fewer of them than snapshot records.
    """
    state = F.struct(
        *(as_text(F.col("record")[name]).alias(name) for name in TRACKED_FIELDS)
    )
    pairs = _pair_consecutive_states(fetches, (API_POST_KEY, *TRACKED_FIELDS), state)
    post_key = ["site", "post_id"]
    changes = pairs.where("before IS DISTINCT FROM after").select(
        *post_key, *SNAPSHOT_ORDER, "after"
    )
    versions = with_lag_and_lead(
        changes, post_key, SNAPSHOT_ORDER, ["fetched_at"]
    ).where("after IS NOT NULL")
    return with_row_number(versions, post_key, SNAPSHOT_ORDER, "version").select(
        *post_key,
        F.col("version").cast("int"),
        "after.*",
        F.col("fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
    )


def _pair_consecutive_states(
    fetches: DataFrame, fields: Iterable[str] | None, state: Column
) -> DataFrame:
    """Pair each post's ``state`` in each snapshot with its state in the previous snapshot.

    ``state`` is an expression over the ``record`` column. Each body is parsed once and materialized
    as one row per record. Each record is then emitted for both its own snapshot and the next, so a
    single aggregation by snapshot and post yields the ``before`` and ``after`` states.
    """
    snapshot_columns = ("site", *SNAPSHOT_ORDER)
    records = F.posexplode("records").alias("index", "record")
    post_id = as_integer_or_digits(F.col("record")[API_POST_KEY]).alias("post_id")
    parsed = snapshots(fetches, "posts", fields).select(*snapshot_columns, records)
    post_states = materialize(
        parsed.select(*snapshot_columns, "index", post_id, state.alias("state"))
    )
    distinct_snapshots = post_states.where("index = 0").select(*snapshot_columns)
    snapshot_sequence = with_lag_and_lead(
        distinct_snapshots, ["site"], SNAPSHOT_ORDER, SNAPSHOT_ORDER
    ).selectExpr(
        "fetch_id",
        "struct(fetched_at, fetch_id, previous IS NULL AS is_first, true AS is_own) AS own",
        "struct(next.fetched_at, next.fetch_id, false AS is_first, false AS is_own) AS next",
    )
    posts = join_skewed(post_states, snapshot_sequence, ["fetch_id"])
    exploded = posts.select(
        "site", "index", "post_id", "state", F.inline(F.array("own", "next"))
    )
    index, is_own = F.col("index"), F.col("is_own")
    return (
        exploded.dropna(subset=["post_id", "fetch_id"])
        .groupBy("site", *SNAPSHOT_ORDER, "post_id")
        .agg(
            F.max_by("state", F.when(~is_own, index)).alias("before"),
            F.max_by("state", F.when(is_own, index)).alias("after"),
            F.bool_or("is_first").alias("is_first"),
        )
    )
