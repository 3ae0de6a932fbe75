"""Transform vehicle lookup responses into current records, success messages and rejects."""

from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.functions import values
from tarnflow.functions.documents import parse_object
from tarnflow.functions.items import to_typed_item_json
from tarnflow.functions.text import format_message
from tarnflow.functions.times import iso_millis
from tarnflow.operators.columns import union_all, with_column_evaluated_once
from tarnflow.operators.keyed import get_latest_per_key
from tarnflow.operators.sequences import with_lag_and_lead
from tarnflow.operators.sizing import repartition_if_small
from tarnflow.schemas import TABLE_SCHEMAS, to_ddl
from tarnflow.session import run_concurrently
from tarnflow.sources.keyed_table import KeyedTable
from tarnflow.sources.writers import WRITE_ERRORS, BeforeWrite, write_split, unchanged
from tarnflow.workspace import cached, materialize

# Response body fields to store, mapped to (column name, data type).
ATTRIBUTES = {
    "make": ("make", "string"),
    "yearOfManufacture": ("year_of_manufacture", "bigint"),
    "engineCapacity": ("engine_capacity", "bigint"),
    "co2Emissions": ("co2_emissions", "bigint"),
    "fuelType": ("fuel_type", "string"),
    "markedForExport": ("marked_for_export", "boolean"),
    "colour": ("colour", "string"),
}

SUCCESS_MESSAGE = "A {year} {colour} {make} has been added to {target} on {time}"

# Ordering columns for deduplication: the highest-sorting response is a vehicle's current one.
RESPONSE_ORDER = ("received_at", "response_id")

RECORD_FIELDS = {
    "registration": "string",
    "response_id": "bigint",
    "received_at": "timestamp_ntz",
    **dict(ATTRIBUTES.values()),
}
REJECT_FIELDS = {
    "response_id": "bigint",
    "registration": "string",
    "status_code": "bigint",
    "reason": "string",
    "payload": "string",
}

_PARSERS_BY_TYPE = {
    "string": values.as_string,
    "bigint": values.as_integer_or_digits,
    "boolean": values.as_boolean,
}


@cache
def _get_parsed_payload_expr() -> Column:
    """Return the payload parsing expression, cached as it is large and used every micro-batch."""
    return parse_object(F.col("payload"), ["statusCode"], body=ATTRIBUTES)


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``status_code``, attributes and rejection ``reason`` (null if valid).

    Missing or mistyped attributes become null. Attributes unused downstream are never cast.
    """
    parsed_df = with_column_evaluated_once(
        repartition_if_small(responses), "document", _get_parsed_payload_expr()
    )
    status = F.col("document.statusCode")
    body = F.col("document.body")
    reason = (
        F.when(F.isnull("payload"), "no_response")
        .when(F.isnull("document"), "bad_json")
        .when(~values.as_unquoted_number(status).eqNullSafe(200), "bad_status")
        .when(F.isnull("registration"), "no_key")
    )
    attribute_cols = {
        name: _PARSERS_BY_TYPE[dtype](body[field])
        for field, (name, dtype) in ATTRIBUTES.items()
    }
    validation_cols = {
        "status_code": values.as_unquoted_integer(status),
        "reason": reason,
    }
    return parsed_df.withColumns(validation_cols | attribute_cols).drop("document")


def get_accepted_records(responses: DataFrame) -> DataFrame:
    """Return a record for each accepted response, including duplicate deliveries."""
    return validate_responses(responses).where("reason IS NULL").select(*RECORD_FIELDS)


def get_latest_records(responses: DataFrame) -> DataFrame:
    """Return each vehicle's latest accepted record, without filling nulls from older records."""
    return get_latest_per_key(
        get_accepted_records(responses), ["registration"], RESPONSE_ORDER
    )


def build_success_messages(records: DataFrame, target: str = "vehicles") -> DataFrame:
    """Build a success message for each record, keyed by ``response_id``."""
    message = format_message(
        SUCCESS_MESSAGE,
        year=F.col("year_of_manufacture"),
        colour=F.col("colour"),
        make=F.col("make"),
        target=F.lit(target),
        time=iso_millis(F.col("received_at")),
    )
    return records.select("response_id", message.alias("message"))


def build_typed_items(records: DataFrame, key: str = "registration") -> DataFrame:
    """Return each record's ``key`` and its attributes serialized as a type-tagged JSON ``item``."""
    attributes = {
        field: (F.col(name), dtype) for field, (name, dtype) in ATTRIBUTES.items()
    }
    return records.select(key, to_typed_item_json(attributes).alias("item"))


def route_responses(responses: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Deduplicate responses, write them to accepted and rejected tables, and return both."""
    validated_df = (
        validate_responses(responses)
        .select(*responses.columns, "status_code", "reason")
        .distinct()
    )
    return write_split(validated_df, path, F.isnull("reason"), ("accepted", "rejected"))


def detect_attribute_changes(responses: DataFrame) -> DataFrame:
    """Return one row per attribute changed by an accepted response, with old and new values."""
    lagged_df = with_lag_and_lead(
        materialize(get_accepted_records(responses).distinct()),
        keys=["registration"],
        order=RESPONSE_ORDER,
        carry=[name for name, _ in ATTRIBUTES.values()],
    )
    comparisons = (
        F.struct(
            F.lit(field).alias("field"),
            F.col("previous")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for field, (name, _) in ATTRIBUTES.items()
    )
    return (
        lagged_df.where("previous IS NOT NULL")
        .select("response_id", "registration", F.inline(F.array(*comparisons)))
        .where("old_value IS DISTINCT FROM new_value")
        .select("response_id", "field", "registration", "old_value", "new_value")
    )


def build_emissions_cube(records: DataFrame) -> DataFrame:
    """Aggregate vehicle counts and mean emissions by make and fuel, by each alone, and overall."""
    level = F.get(
        F.lit(["make_fuel", "make", "fuel", "all"]), F.grouping_id().cast("int")
    )
    cube_df = records.cube("make", "fuel_type").agg(
        level.alias("level"),
        F.count("*").alias("vehicles"),
        F.count("co2_emissions").alias("rated"),
        F.count_if("marked_for_export").alias("exported"),
        F.avg("co2_emissions").alias("mean_co2"),
    )
    return cube_df.select(
        "level", *(name for name in cube_df.columns if name != "level")
    )


@dataclass(frozen=True)
class VehicleStore:
    """The vehicle ingestion tables stored under ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def records(self) -> KeyedTable:
        """The current record for each vehicle."""
        return self._table(
            "records", to_ddl(RECORD_FIELDS), "registration", RESPONSE_ORDER
        )

    @property
    def messages(self) -> KeyedTable:
        """One success message per accepted response."""
        return self._table(
            "messages", "response_id bigint, message string", "response_id"
        )

    @property
    def rejects(self) -> KeyedTable:
        """Rejected responses with their original payloads."""
        return self._table("rejects", to_ddl(REJECT_FIELDS), "response_id")

    @property
    def failed_writes(self) -> KeyedTable:
        """Dead-letter table of raw responses that were accepted but whose record write failed."""
        return self._table(
            "failed_writes", TABLE_SCHEMAS["vehicle_responses"], "response_id"
        )

    def ingest(
        self, responses: DataFrame, before_write: BeforeWrite = unchanged
    ) -> None:
        """Ingest a batch of responses. All writes are keyed upserts, so replays are idempotent.

        Success messages are written only after their records. If the record write fails, the
        responses are saved for :meth:`redrive` and the error is re-raised.
        """

        def upsert_records_and_messages(accepted_df: DataFrame) -> None:
            records = accepted_df.select(*RECORD_FIELDS)
            latest_df = get_latest_per_key(records, ["registration"], RESPONSE_ORDER)
            try:
                self.records.upsert(before_write(latest_df), unique=True)
            except WRITE_ERRORS:
                self.failed_writes.upsert(
                    validate_responses(responses).where("reason IS NULL")
                )
                raise
            self.messages.upsert(build_success_messages(accepted_df))

        rejected_payload = F.when(F.isnotnull("reason"), F.col("payload"))
        with cached(
            validate_responses(responses).withColumn("payload", rejected_payload)
        ) as validated_df:
            writes = [
                partial(
                    upsert_records_and_messages, validated_df.where("reason IS NULL")
                ),
                partial(self.rejects.upsert, validated_df.where("reason IS NOT NULL")),
            ]
            run_concurrently(self.spark, writes)

    def unwritten(self) -> DataFrame:
        """Return the responses in :attr:`failed_writes` that still need to be reprocessed."""
        return self.failed_writes.read().join(
            self.messages.read(), "response_id", "left_anti"
        )

    def redrive(self) -> DataFrame:
        """Re-ingest the :meth:`unwritten` responses and return them."""
        pending_df = materialize(self.unwritten())
        self.ingest(pending_df)
        return pending_df

    def notices(self) -> DataFrame:
        """Return each response's ``notice`` type and ``message`` (the payload if unsuccessful)."""
        dfs_by_notice_type = {
            "added": self.messages.read(),
            "rejected": self.rejects.read().withColumnRenamed("payload", "message"),
            "write_failed": self.unwritten().withColumnRenamed("payload", "message"),
        }
        return union_all(
            df.select("response_id", F.lit(notice_type).alias("notice"), "message")
            for notice_type, df in dfs_by_notice_type.items()
        )

    def _table(
        self,
        name: str,
        schema: str,
        key: str,
        order_by: tuple[str, ...] = ("response_id",),
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, [key], order_by)
