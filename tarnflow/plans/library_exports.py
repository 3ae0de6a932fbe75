"""Load music library exports (tab-separated track lists) into a single table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnflow.functions.object_keys import KeyPolicy, file_date
from tarnflow.functions.text import is_full_match
from tarnflow.functions.times import parse_timestamp
from tarnflow.operators.columns import union_all, with_column_evaluated_once
from tarnflow.operators.keyed import get_latest_per_key
from tarnflow.plans import uploads
from tarnflow.plans.lake import Lake
from tarnflow.plans.outcomes import with_outcome
from tarnflow.session import scoped_settings
from tarnflow.sources.delimited import decode_text, parse_header, split_rows
from tarnflow.sources.objects import read_objects
from tarnflow.sources.writers import rebalance_for_write, store
from tarnflow.workspace import materialize

TRACKS_TABLE = "library_tracks"

# Export headers that map to a dedicated column, as header: (column, type).
TRACK_COLUMNS = {
    "Name": ("name", "string"),
    "Artist": ("artist", "string"),
    "Album": ("album", "string"),
    "Genre": ("genre", "string"),
    "Time": ("seconds", "bigint"),
    "Year": ("year", "bigint"),
    "Comments": ("comments", "string"),
    "Plays": ("plays", "bigint"),
    "Last Played": ("last_played", "timestamp_ntz"),
    "My Rating": ("rating", "bigint"),
    "Location": ("location", "string"),
}

_OBJECT = ["bucket", "object_key"]
_DAY_FIRST_TIME = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"
# Each task writes few month partitions, so it can keep a writer open for each and skip the sort.
_WRITE_UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def read_buckets(spark: SparkSession, locations: Mapping[str, str]) -> DataFrame:
    """Read the files at each bucket's location as ``bucket``, ``object_key`` and ``content``."""
    return union_all(
        read_objects(spark, location).select(
            F.lit(bucket).alias("bucket"), F.col("path").alias("object_key"), "content"
        )
        for bucket, location in locations.items()
    )


def get_latest_files(contents: DataFrame) -> DataFrame:
    """Return each file's latest version by ``content_id``, in the :func:`read_buckets` schema."""
    versions = contents.withColumnRenamed("key", "object_key")
    return get_latest_per_key(versions, _OBJECT, ["content_id"]).drop("content_id")


def ingest(
    lake: Lake,
    events: DataFrame,
    files: DataFrame,
    policy: KeyPolicy = uploads.LIBRARY_EXPORT_POLICY,
) -> DataFrame:
    """Overwrite, register and return the tracks table, partitioned by export month.

    It has one row per data line of each file that exists according to ``events`` and has a valid
    key. Values with unknown headers, or that fail to parse, are kept in ``other_fields``.
    The ``library_outcomes`` report flags files as ``missing``, ``unreadable``, ``empty`` or
    ``no_header`` (the first line contains none of the known headers).
    """
    valid_objects = (
        uploads.get_current_objects(events, policy)
        .where("valid")
        .select(*_OBJECT, "modified_at")
    )
    candidates = files.where(policy.is_valid(F.col("object_key"))).select(
        *_OBJECT, "content"
    )
    joined = valid_objects.join(
        candidates.withColumn("exists", F.lit(True)), _OBJECT, "left"
    )
    decoded = with_column_evaluated_once(joined, "text", decode_text(F.col("content")))
    reason = (
        F.when(F.isnull("exists"), "missing")
        .when(F.isnull("text"), "unreadable")
        .when(F.col("text") == "", "empty")
        .when(
            ~F.arrays_overlap(parse_header(F.col("text")), F.lit([*TRACK_COLUMNS])),
            "no_header",
        )
    )
    validated = materialize(with_outcome(decoded, reason).drop("content"))

    exports = validated.where("ok").select(
        *_OBJECT,
        "modified_at",
        file_date(F.col("object_key")).alias("export_date"),
        "text"
    )
    month = F.trunc("export_date", "month")
    # Shuffle whole files before splitting, as every track would repeat its file's key and times.
    rebalanced = rebalance_for_write(
        exports.withColumn("export_month", month), ["export_month"]
    )
    lines = split_rows(rebalanced.drop("export_month"), "text")
    tracks = _parse_tracks(lines).withColumn("export_month", month)
    path = lake.path("bronze", TRACKS_TABLE)
    with scoped_settings(lake.spark, _WRITE_UNSORTED):
        stored = store(tracks, path, partition_by=["export_month"])
    lake.attach("bronze", TRACKS_TABLE, path, if_empty=stored.schema)
    lake.report("library_outcomes", validated.select(*_OBJECT, "ok", "reason"))
    return stored


def compute_monthly_plays(tracks: DataFrame) -> DataFrame:
    """Sum ``plays`` by month and artist, and count the ``tracks`` and ``libraries`` with plays.

    Exports hold cumulative counts, so plays are the delta since a track's previous export. A
    decrease is treated as a counter reset, and the full count is used. A library is identified by
    its export folder, and a track by its library and location. Readings from the same day are
    deduplicated, keeping the last by bucket, file name and position.
    """
    library = F.regexp_replace("object_key", r"(?:\A|/)[^/]*+\z", "").alias("library")
    # Object keys in a library share a prefix, so the suffix sorts the same way as the full key.
    file_name = F.substr("object_key", F.length(library) + 1).alias("file")
    track_key = ["library", "location"]
    order_by = ["bucket", "file", "position"]
    readings = tracks.dropna(subset=["location", "plays", "export_date"]).select(
        library,
        "location",
        "export_date",
        "bucket",
        file_name,
        "position",
        "artist",
        "plays",
    )
    daily = get_latest_per_key(
        readings, [*track_key, "export_date"], order_by, drop=order_by
    )
    # Each track now has at most one row per calendar day, however often it was exported.
    plays = F.col("plays")
    previous_plays = F.lag(plays).over(
        Window.partitionBy(track_key).orderBy("export_date")
    )
    deltas = daily.withColumn(
        "gain", F.when(plays < previous_plays, plays).otherwise(plays - previous_plays)
    )
    per_library = (
        deltas.where("gain > 0")
        .groupBy(F.trunc("export_date", "month").alias("month"), "artist", "library")
        .agg(F.sum("gain").alias("plays"), F.count_distinct("location").alias("tracks"))
    )
    totals = (F.sum(name).alias(name) for name in ("plays", "tracks"))
    return per_library.groupBy("month", "artist").agg(
        *totals, F.count("*").alias("libraries")
    )


def _parse_value(text: Column, data_type: str) -> Column:
    if data_type == "bigint":
        return F.when(is_full_match(text, "[0-9]+"), text.try_cast(data_type))
    if data_type == "timestamp_ntz":
        return parse_timestamp(
            F.regexp_replace(text, _DAY_FIRST_TIME, "$3-$2-$1 $4:00")
        )
    return F.nullif(text, F.lit(""))


def _parse_tracks(lines: DataFrame) -> DataFrame:
    fields = F.col("fields")
    typed = with_column_evaluated_once(lines, "fields", fields).withColumns(
        {
            name: _parse_value(fields[header], data_type)
            for header, (name, data_type) in TRACK_COLUMNS.items()
        }
    )
    parsed_headers = (
        F.when(F.isnotnull(name), header) for header, (name, _) in TRACK_COLUMNS.items()
    )

    def is_unparsed_field(header: Column, value: Column) -> Column:
        return (value != "") & (F.array_position("placed", header) == 0)

    with_parsed_headers = with_column_evaluated_once(
        typed, "placed", F.array(*parsed_headers)
    )
    return with_parsed_headers.withColumn(
        "other_fields", F.map_filter(fields, is_unparsed_field)
    ).drop("fields", "placed")
