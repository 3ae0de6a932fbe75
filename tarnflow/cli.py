"""Run the jobs of the lake from the command line."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tarnflow.plans import (
    bronze,
    gold,
    gold_upkeep,
    library_exports,
    raw,
    silver,
    workflow,
)
from tarnflow.plans.lake import SOURCE, Lake
from tarnflow.plans.vehicles import VehicleStore
from tarnflow.quality.rules import rules_from_json
from tarnflow.quality.rulesets import SILVER_RULESETS
from tarnflow.queries import get_all_queries
from tarnflow.schemas import API_FIELDS, TABLE_SCHEMAS
from tarnflow.session import build_session
from tarnflow.sources.readers import read_parquet
from tarnflow.sources.writers import replace_table
from tarnflow.streaming import statistics, uploads, vehicles
from tarnflow.streaming.job import FILES_PER_BATCH, read_stream

# Per streaming job: its class, its input table, and whether it also needs the posts table.
STREAM_JOBS = {
    "key-validation": (uploads.KeyValidation, "object_events", False),
    "hourly-validation": (uploads.HourlyValidation, "object_events", False),
    "upload-sessions": (uploads.UploadSessions, "object_events", False),
    "upload-corrections": (uploads.UploadCorrections, "object_events", False),
    "vehicles": (vehicles.VehicleIngestion, "vehicle_responses", False),
    "bronze-statistics": (statistics.BronzeStatistics, "api_fetches", False),
    "gold-append": (statistics.GoldAppend, "statistics_pages", True),
    "daily-totals": (statistics.DailyTotals, "statistics_updates", False),
    "quality-monitor": (statistics.QualityMonitor, "statistics_updates", True),
}

_MAX_DISPLAY_ROWS = 50

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _get_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.database)


def _workflow(spark: SparkSession, args: Namespace) -> None:
    """Take endpoint lists through raw, bronze, silver and the quality rules to gold."""
    if args.runs:
        runs = read_parquet(spark, args.runs)
    else:
        runs = raw.create_single_run(spark, args.site, args.endpoints, _utc_now())
    fetches = read_parquet(spark, args.fetches) if args.fetches else None
    stop_on = workflow.StopOn(
        **{fault.replace("-", "_"): True for fault in args.stop_on}
    )
    workflow.run_workflow(
        spark, args.lake, args.as_of, runs, fetches, args.database, args.run, stop_on
    )


def _bronze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert a folder of raw JSON files to bronze tables."""
    lake = _get_lake(spark, args)
    documents = bronze.read_documents(spark, args.raw, args.prefix)
    declared = API_FIELDS if args.declared_types else None
    outcomes = bronze.refresh(lake, documents, declared, args.expect)
    lake.register("bronze")
    return outcomes


def _silver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the silver layer from the bronze layer."""
    lake = _get_lake(spark, args)
    outcomes = silver.refresh(lake, args.strict)
    lake.register("silver")
    return outcomes


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate a ruleset on a bronze or silver table, and store the results."""
    if not args.rules and args.table not in SILVER_RULESETS:
        raise SystemExit(
            f"{args.table} has no standard ruleset; name a file with --rules"
        )
    rules = (
        rules_from_json(args.rules.read_text())
        if args.rules
        else SILVER_RULESETS[args.table]
    )
    lake = _get_lake(spark, args)
    return workflow.quality_stage(lake, args.as_of, {args.table: rules}, args.must_pass)


def _gold(spark: SparkSession, args: Namespace) -> None:
    """Build the gold table from two silver folders."""
    gold.publish(spark, args.posts, args.statistics, args.output)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge statistics updates into a keyed table."""
    table = gold_upkeep.get_statistics_table(spark, args.table)
    if args.start_from:
        starting_rows = read_parquet(spark, args.start_from).distinct()
        table.replace(gold_upkeep.mark_as_initial_load(starting_rows))
    table.upsert(read_parquet(spark, args.updates))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a Parquet table without duplicate rows and in fewer files."""
    gold_upkeep.compact(spark, args.table, args.partition_by)


def _vehicles(spark: SparkSession, args: Namespace) -> None:
    """Store a load of vehicle lookup responses."""
    VehicleStore(spark, args.folder).ingest(read_parquet(spark, args.responses))


def _redrive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load again the vehicle responses whose records could not be written."""
    return VehicleStore(spark, args.folder).redrive()


def _library(spark: SparkSession, args: Namespace) -> None:
    """Load the valid music-library exports of the landing buckets into one table."""
    files = library_exports.read_buckets(spark, dict(args.bucket))
    library_exports.ingest(
        _get_lake(spark, args), read_parquet(spark, args.events), files
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    job_class, table, needs_posts = STREAM_JOBS[args.job]
    if needs_posts and not args.posts:
        raise SystemExit(f"{args.job} needs --posts")
    extra = [read_parquet(spark, args.posts)] if needs_posts else []
    source = read_stream(
        spark, args.source, TABLE_SCHEMAS[table], args.format, args.files_per_batch
    )
    job_class(spark, args.folder, *extra).start(
        source, args.interval
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a ready-made query, and show or store its result."""
    result = get_all_queries()[args.name](spark, args.data)
    if not args.output:
        return result
    replace_table(result, args.output)
    return None


def _list_queries() -> None:
    for name, query in sorted(get_all_queries().items()):
        print(f"{name:26} {query.__doc__}")


def build_parser() -> ArgumentParser:
    """The commands and their options."""
    parser = ArgumentParser(prog="tarnflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, **locations: str) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(command=command)
        for option, meaning in locations.items():
            options.add_argument(
                f"--{option}", required=True, metavar="PATH", help=meaning
            )
        if "lake" in locations:
            options.add_argument(
                "--database", default=SOURCE, help="catalog database of the lake"
            )
        return options

    def add_as_of(options: ArgumentParser) -> None:
        options.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            default=_utc_now(),
            help="now, for the rules",
        )

    lake = "root folder of the lake"

    options = add(_workflow, lake=lake)
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--runs", metavar="PATH", help="table of extraction runs, for many sites"
    )
    source.add_argument(
        "--endpoints", metavar="URLS", help="comma-separated endpoints of one site"
    )
    options.add_argument(
        "--site", default="blog", help="the site that --endpoints belong to"
    )
    options.add_argument(
        "--fetches", metavar="PATH", help="recorded calls to use instead of HTTP"
    )
    options.add_argument(
        "--run", help="name of this run; give an earlier name to resume it"
    )
    faults = ["failed-endpoint", "unparsable-time", "failed-rule"]
    options.add_argument("--stop-on", nargs="+", default=[], choices=faults)
    add_as_of(options)

    options = add(_bronze, lake=lake, raw="folder of JSON files")
    options.add_argument(
        "--prefix", default="", help="take only the paths that start with this"
    )
    options.add_argument(
        "--declared-types", action="store_true", help="infer only unknown fields"
    )
    options.add_argument(
        "--expect", nargs="+", default=[], help="datasets that must be there"
    )

    options = add(_silver, lake=lake)
    options.add_argument(
        "--strict", action="store_true", help="refuse unparsable time text"
    )

    options = add(_check, lake=lake)
    options.add_argument("table", help="catalog name, such as silver_posts")
    options.add_argument("--rules", type=Path, metavar="FILE", help="JSON ruleset")
    options.add_argument("--must-pass", action="store_true", help="fail if a rule does")
    add_as_of(options)

    add(
        _gold,
        posts="silver posts",
        statistics="silver page statistics",
        output="gold folder",
    )

    options = add(
        _upsert, table="folder of the keyed table", updates="statistics updates"
    )
    options.add_argument(
        "--start-from", metavar="PATH", help="first reset to these statistics"
    )

    options = add(_compact, table="folder of the table")
    options.add_argument("--partition-by", nargs="+", default=[], metavar="COLUMN")

    add(_vehicles, responses="lookup responses", folder="folder of the vehicle tables")
    add(_redrive, folder="folder of the vehicle tables")

    options = add(_library, lake=lake, events="object events")
    options.add_argument(
        "--bucket", nargs=2, action="append", required=True, metavar=("NAME", "PATH")
    )

    options = add(
        _stream, source="folder to watch", folder="folder for checkpoint and results"
    )
    options.add_argument("job", choices=STREAM_JOBS)
    options.add_argument("--format", default="parquet", choices=["parquet", "json"])
    options.add_argument(
        "--posts", metavar="PATH", help="bronze posts, for the jobs that join them"
    )
    options.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    options.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    options = add(_query, data="folder of the input tables")
    options.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name", help="see 'list'"
    )
    options.add_argument(
        "--output", metavar="PATH", help="store the result here as Parquet"
    )

    commands.add_parser("list", help="Describe the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of its report if it has one."""
    args = build_parser().parse_args(argv)
    if args.command is None:
        _list_queries()
        return
    report = args.command(SparkSession.getActiveSession() or build_session(), args)
    if report is not None:
        report.show(_MAX_DISPLAY_ROWS, truncate=80)
