"""Streaming jobs that update bronze, gold, totals and quality results from page statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tarnflow.functions.times import hour_start
from tarnflow.operators.joins import join_skewed, rows_with_keys
from tarnflow.operators.keyed import get_latest_per_key
from tarnflow.operators.records import explode_typed_records
from tarnflow.plans import gold, silver
from tarnflow.plans.gold_upkeep import UPDATE_ORDER, UPDATE_ORDER_FIELDS
from tarnflow.plans.snapshots import SNAPSHOT_ORDER, snapshots
from tarnflow.quality.rulesets import REFERENTIAL_INTEGRITY_BOUNDS, VIEW_COUNT_BOUNDS
from tarnflow.schemas import STATISTICS_FIELDS, to_ddl
from tarnflow.session import create_local_dataframe
from tarnflow.sources import filesystem
from tarnflow.sources.keyed_table import KeyedTable
from tarnflow.sources.writers import replace_table
from tarnflow.streaming.job import StreamJob, add_to_totals
from tarnflow.workspace import cached, materialize


class BronzeStatistics(StreamJob):
    """Maintains the typed records of each site's latest statistics snapshot from a fetch stream.

    Records are stored as separate rows keyed by site and position, so a large site can be split
    across tasks. Every snapshot has a record at position 1, which identifies the current fetch.
    """

    @property
    def table(self) -> KeyedTable:
        metadata_ddl = (
            "site string, position int, fetched_at timestamp_ntz, fetch_id bigint"
        )
        schema = f"{metadata_ddl}, {to_ddl(STATISTICS_FIELDS)}"
        keys = ["site", "position"]
        return KeyedTable(
            self.spark, f"{self.folder}/bronze", schema, keys, SNAPSHOT_ORDER
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        snapshots_df = snapshots(stream, "statistics_pages", STATISTICS_FIELDS)
        records = explode_typed_records(snapshots_df, "records", STATISTICS_FIELDS)
        return records.writeStream.foreachBatch(
            lambda batch, _: self.table.upsert(batch)
        )

    def result(self) -> DataFrame:
        records = self.table.read()
        current_fetch_ids = records.where("position = 1").select("fetch_id")
        # The semi join drops stale trailing records left by an earlier, longer snapshot.
        latest_df = join_skewed(records, current_fetch_ids, ["fetch_id"], "left_semi")
        return latest_df.select("site", "position", "fetch_id", *STATISTICS_FIELDS)


class GoldAppend(StreamJob):
    """Appends each blog post statistics row to gold exactly once, ignoring duplicate deliveries.

    The output is plain Parquet under ``gold``, with one folder per batch, published when complete.
    """

    def __init__(self, spark: SparkSession, folder: str, posts: DataFrame):
        super().__init__(spark, folder)
        self.posts = posts
        self.path = f"{folder}/gold"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        details = materialize(
            gold.select_post_details(silver.clean("posts", self.posts)).distinct()
        )

        def append_batch(new_df: DataFrame, batch_id: int) -> None:
            folder = f"{self.path}/batch-{batch_id:010d}"
            if not filesystem.exists(self.spark, folder):
                gold_df = gold.join_post_details(
                    silver.clean("statistics_pages", new_df), details
                )
                replace_table(gold_df, folder)

        views = stream.dropna(subset=["id"]).select("page_id", "date", "count", "id")
        return self._for_first_deliveries(views, "page_id", append_batch)

    def result(self) -> DataFrame:
        if not filesystem.exists(self.spark, self.path):
            return create_local_dataframe(self.spark, [], gold.GOLD_SCHEMA)
        return self.spark.read.schema(gold.GOLD_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )


class DailyTotals(StreamJob):
    """Maintains daily page and view totals from updates that correct earlier values.

    An update that supersedes the stored one retracts the old contribution and adds its own.
    """

    @property
    def winners(self) -> KeyedTable:
        schema = (
            f"page_id bigint, day date, views bigint, {to_ddl(UPDATE_ORDER_FIELDS)}"
        )
        return KeyedTable(
            self.spark, f"{self.folder}/winners", schema, ["page_id"], UPDATE_ORDER
        )

    @property
    def totals(self) -> KeyedTable:
        return self._table("totals", "day date, pages bigint, views bigint", ["day"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        updates = stream.selectExpr(
            "page_id",
            "CAST(date AS date) AS day",
            "zeroifnull(count) AS views",
            *UPDATE_ORDER,
        )
        return updates.writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        return self.totals.read().where("pages > 0").drop("batch_id")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        def select_contributions(df: DataFrame, side: str, sign: int) -> DataFrame:
            return df.select(
                "page_id",
                F.struct(*UPDATE_ORDER).alias(side),
                F.expr(
                    f"struct(day, {sign} AS pages, {sign} * views AS views) AS {side}_share"
                ),
            )

        with cached(get_latest_per_key(batch, ["page_id"], UPDATE_ORDER)) as updates:
            existing_df = self.winners.lookup(
                updates.select("page_id"), prune_by="page_id"
            )
            deltas = (
                select_contributions(existing_df, "old", -1)
                .join(select_contributions(updates, "new", 1), "page_id", "right")
                .where("old IS NULL OR new > old")
                .selectExpr("inline(array_compact(array(old_share, new_share)))")
            )
            # Write totals first: if the job fails between the writes, they detect the replay.
            add_to_totals(self.totals, deltas, batch_id)
            self.winners.upsert(updates, unique=True)


class QualityMonitor(StreamJob):
    """Counts delivered updates that violate the statistics quality rules, per extraction hour."""

    MEASURES = (
        "row_count",
        "incomplete_rows",
        "bad_count_rows",
        "future_rows",
        "orphan_rows",
    )

    def __init__(self, spark: SparkSession, folder: str, posts: DataFrame):
        super().__init__(spark, folder)
        self.post_ids = posts.select("id")
        schema = f"hour_start timestamp_ntz, {to_ddl(dict.fromkeys(self.MEASURES, 'bigint'))}"
        self.hours = self._table("hours", schema, ["hour_start"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._count)

    def result(self) -> DataFrame:
        violation_count = F.expr("incomplete_rows + bad_count_rows + future_rows")
        match_rate = F.expr("(row_count - orphan_rows) / row_count")
        passed = (violation_count == 0) & REFERENTIAL_INTEGRITY_BOUNDS.hold_for(
            match_rate
        )
        return self.hours.read().drop("batch_id").withColumn("passed", passed)

    def _count(self, batch: DataFrame, batch_id: int) -> None:
        metrics = batch.groupBy(
            hour_start(F.col("extracted_at")).alias("hour_start"), "id"
        ).agg(
            F.count("*").alias("row_count"),
            F.count_if(F.greatest(*map(F.isnull, STATISTICS_FIELDS))).alias(
                "incomplete_rows"
            ),
            F.count_if(~VIEW_COUNT_BOUNDS.hold_for(F.col("count"))).alias(
                "bad_count_rows"
            ),
            F.count_if(F.col("date") > F.col("extracted_at")).alias("future_rows"),
        )
        with cached(metrics) as post_metrics:
            # Filter posts to the batch's IDs first, so a small batch does not shuffle all posts.
            known_ids = rows_with_keys(
                self.post_ids, post_metrics.select("id").distinct()
            )
            joined_df = post_metrics.join(
                known_ids.distinct().withColumn("known", F.lit(True)), "id", "left"
            )
            orphan_count = F.when(F.isnull("known"), F.col("row_count")).otherwise(0)
            deltas = joined_df.withColumn("orphan_rows", orphan_count)
            add_to_totals(
                self.hours, deltas.select("hour_start", *self.MEASURES), batch_id
            )
