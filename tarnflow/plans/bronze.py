"""Bronze layer: ingest raw JSON documents into typed Parquet, one table per dataset."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.functions.documents import field_names
from tarnflow.functions.paths import dataset_name_from_path, layer_path
from tarnflow.functions.values import as_declared_type
from tarnflow.operators import records
from tarnflow.operators.columns import union_all, with_column_evaluated_once
from tarnflow.plans.lake import SOURCE, Lake
from tarnflow.plans.outcomes import (
    count_outcomes,
    write_counts_and_alerts,
    with_outcome,
)
from tarnflow.plans.silver import is_mapped
from tarnflow.session import create_local_dataframe, run_concurrently
from tarnflow.sources import writers
from tarnflow.sources.delimited import decode_text
from tarnflow.sources.objects import read_objects
from tarnflow.sources.writers import BeforeWrite, replace_table, unchanged
from tarnflow.workspace import materialize

OUTCOME_COLUMNS = ("path", "dataset", "ok", "reason", "row_count", "column_count")
WRITE_FAILED, MISSING = "write_failed", "missing"

# Staged records are hash-partitioned by dataset so that each write can prune most unrelated data.
_NUM_BUCKETS = 31

_log = logging.getLogger(__name__)

FieldTypes = Mapping[str, str]


def list_documents(
    objects: DataFrame, prefix: str = f"{SOURCE}/", suffix: str = "json"
) -> DataFrame:
    """Filter objects by path prefix and suffix, and add a ``dataset`` column."""
    path = F.col("path")
    documents = objects.where(path.startswith(prefix) & path.endswith(suffix))
    return documents.withColumn("dataset", dataset_name_from_path(path))


def read_documents(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Recursively read the JSON files under ``root`` and apply :func:`list_documents`."""
    files = read_objects(spark, root, "json").withColumn(
        "content", decode_text(F.col("content"))
    )
    return list_documents(files, prefix)


def build_manifest(documents: DataFrame) -> DataFrame:
    """Return each document's size and the bronze and silver paths of its dataset."""
    dataset = F.col("dataset")
    bronze_path, silver_path = (
        layer_path(layer, SOURCE, dataset, "parquet") for layer in ("bronze", "silver")
    )
    return documents.select(
        "path",
        "dataset",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        is_mapped(dataset).alias("mapped"),
        F.when(dataset != "", bronze_path).alias("bronze_path"),
        F.when(is_mapped(dataset), silver_path).alias("silver_path"),
    )


def validate_documents(documents: DataFrame) -> DataFrame:
    """Parse each document once and return its outcome and, if valid, its ``records``."""
    parsed = records.with_parsed_records(documents, "content")
    parsed = with_column_evaluated_once(
        parsed, "fields", F.array_size(field_names(F.col("records")))
    )
    failure_reason = (
        F.when(F.col("dataset") == "", "no_name")
        .when(F.col("records").isNull(), "unreadable")
        .when(F.col("fields") == 0, "empty")
    )
    is_valid = F.col("ok")
    return with_outcome(parsed, failure_reason).select(
        "path",
        "dataset",
        "ok",
        "reason",
        F.when(is_valid, F.array_size("records"))
        .otherwise(0)
        .cast("bigint")
        .alias("row_count"),
        F.when(is_valid, F.col("fields"))
        .otherwise(0)
        .cast("bigint")
        .alias("column_count"),
        F.when(is_valid, F.col("records")).alias("records"),
    )


def explode_records(validated: DataFrame) -> DataFrame:
    """Return one row per ``record``. An invalid document yields one row with a null ``index``."""
    return validated.select(
        *OUTCOME_COLUMNS, F.posexplode_outer("records").alias("index", "record")
    )


def infer_schemas(
    df: DataFrame, declared_schemas: Mapping[str, FieldTypes] | None = None
) -> DataFrame:
    """Infer each dataset's undeclared field types from all rows of :func:`explode_records`."""
    is_declared = F.lit(False)
    for dataset, fields in (declared_schemas or {}).items():
        is_declared |= (F.col("dataset") == dataset) & F.col("column_name").isin(
            *fields
        )
    return records.infer_types(df, "record", ["dataset"], unless=is_declared)


def convert_documents(
    lake: Lake,
    documents: DataFrame,
    declared_schemas: Mapping[str, FieldTypes] | None = None,
    expected: Sequence[str] = (),
    before_write: BeforeWrite = unchanged,
) -> DataFrame:
    """Overwrite the bronze table of each dataset with valid documents; return the stored outcomes.

    Each table contains all records and fields of those documents. Fields in ``declared_schemas``
    are always present with their declared types. All other types are inferred.

    If a write fails, that table is left unchanged, its documents are marked ``write_failed``, and
    the other writes continue. An ``expected`` dataset with no documents is marked ``missing``.
    ``before_write`` receives the rows of :func:`explode_records`.
    """
    # Stage one row per record so that downstream tasks can process a large document in parallel.
    exploded = explode_records(validate_documents(documents)).withColumn(
        "table", F.xxhash64("dataset")
    )
    staged = materialize(
        exploded.withColumn("shelf", F.pmod("table", F.lit(_NUM_BUCKETS))), "shelf"
    )
    validated = staged.where("index = 0 OR index IS NULL")

    def write_datasets(
        declared: FieldTypes, inferred: FieldTypes, datasets: Mapping[int, str]
    ) -> list[str]:
        """Write datasets that share a schema in one job, and return the names of any that fail."""
        buckets = {table_id % _NUM_BUCKETS for table_id in datasets}
        batch_df = staged.where("ok").where(
            F.col("shelf").isin(*buckets) & F.col("table").isin(*datasets)
        )
        typed_df = _build_typed_table(before_write(batch_df), declared, inferred)
        paths = {
            table_id: lake.path("bronze", name) for table_id, name in datasets.items()
        }
        try:
            writers.replace_tables(typed_df, typed_df.columns[-1], paths)
            return []
        except writers.WRITE_ERRORS:
            if len(datasets) == 1:
                _log.exception("Could not write bronze dataset %s", *datasets.values())
                return list(datasets.values())
        halves = (dict(list(datasets.items())[start::2]) for start in (0, 1))
        return [
            name for half in halves for name in write_datasets(declared, inferred, half)
        ]

    write_jobs = [
        partial(write_datasets, *group)
        for group in _group_datasets_by_schema(
            staged, validated, declared_schemas or {}
        )
    ]
    failed_datasets = [
        name for names in run_concurrently(lake.spark, write_jobs) for name in names
    ]
    outcomes = _with_dataset_failures(
        validated.select(*OUTCOME_COLUMNS), failed_datasets, expected
    )
    return lake.report("bronze_outcomes", outcomes)


def refresh(
    lake: Lake,
    documents: DataFrame,
    declared_schemas: Mapping[str, FieldTypes] | None = None,
    expected: Sequence[str] = (),
    before_write: BeforeWrite = unchanged,
) -> DataFrame:
    """Run :func:`convert_documents`, then write outcome counts and one alert if anything failed."""
    outcomes = convert_documents(
        lake, documents, declared_schemas, expected, before_write
    )
    write_counts_and_alerts(lake, "bronze", count_outcomes(outcomes))
    return outcomes


def _group_datasets_by_schema(
    staged: DataFrame, validated: DataFrame, declared_schemas: Mapping[str, FieldTypes]
) -> Iterable[tuple[FieldTypes, FieldTypes, dict[int, str]]]:
    """Yield (declared fields, inferred fields, dataset names by table ID) per distinct schema."""
    field = F.struct("ordinal", "column_name", "data_type").alias("field")
    inferred = infer_schemas(staged, declared_schemas).select("dataset", field)
    schemas = (
        union_all([inferred, validated.where("ok").select("dataset")])
        .groupBy("dataset")
        .agg(F.sort_array(F.collect_list("field")).alias("fields"))
        .groupBy(
            F.when(F.col("dataset").isin(*declared_schemas), F.col("dataset")), "fields"
        )
        .agg(F.collect_list(F.struct(F.xxhash64("dataset"), "dataset")))
    )
    for schema_key, fields, datasets in schemas.collect():
        yield declared_schemas.get(schema_key, {}), {
            name: dtype for _, name, dtype in fields
        }, dict(datasets)


def _with_dataset_failures(
    outcomes: DataFrame, failed_datasets: Sequence[str], expected: Sequence[str]
) -> DataFrame:
    """Add dataset-level failures (failed writes, missing datasets) to the document outcomes."""

    def mark_failed(df: DataFrame, reason: str) -> DataFrame:
        zero_counts = dict.fromkeys(("row_count", "column_count"), F.lit(0))
        return with_outcome(df, F.lit(reason)).withColumns(zero_counts)

    is_write_failure = F.col("ok") & F.col("dataset").isin(*failed_datasets)
    outcome_dfs = [
        outcomes.where(~is_write_failure),
        mark_failed(outcomes.where(is_write_failure), WRITE_FAILED),
    ]
    if expected:
        expected_df = create_local_dataframe(
            outcomes.sparkSession, zip(set(expected)), "dataset string"
        )
        found_df = (
            outcomes.select("dataset")
            .where(F.col("dataset").isin(*expected))
            .distinct()
        )
        outcome_dfs.append(
            mark_failed(expected_df.join(found_df, "dataset", "left_anti"), MISSING)
        )
    return union_all(outcome_dfs)


def load_tables(lake: Lake, tables: Mapping[str, DataFrame]) -> None:
    """Write already typed tables to bronze datasets of the same names."""
    write_jobs = [
        partial(replace_table, df, lake.path("bronze", name))
        for name, df in tables.items()
    ]
    run_concurrently(lake.spark, write_jobs)


def read_with_declared_schema(
    documents: DataFrame, fields: FieldTypes, unreadable_path: str
) -> DataFrame:
    """Parse document records with a declared schema; see :func:`records.explode_typed_records`.

    Documents that are not an array of objects are written to ``unreadable_path`` for inspection.
    """
    parsed = records.with_parsed_records(
        documents.select("path", "content"), "content", fields
    )
    is_unreadable = F.col("records").isNull()
    staged = materialize(
        parsed.withColumn("content", F.when(is_unreadable, F.col("content")))
    )
    replace_table(staged.where(is_unreadable).drop("records"), unreadable_path)
    return records.explode_typed_records(staged.drop("content"), "records", fields)


def _build_typed_table(
    df: DataFrame, declared: FieldTypes, inferred: FieldTypes
) -> DataFrame:
    """Select one typed column per field, with the table ID as the last column."""
    record = F.col("record")
    columns = [
        as_declared_type(record[name], dtype) for name, dtype in declared.items()
    ]
    columns += [
        records.as_inferred_type(record[name], dtype)
        for name, dtype in inferred.items()
    ]
    return df.select(*columns, "table").toDF(
        *_disambiguate_column_names([*declared, *inferred, "table"])
    )


def _disambiguate_column_names(fields: Iterable[str]) -> list[str]:
    """Make column names unique ignoring case: after ``ID``, a field ``id`` becomes ``id_2``."""
    fields = list(fields)
    reserved = {field.lower() for field in fields}
    names: dict[str, str] = {}
    for field in fields:
        name, suffix = field, 1
        while (
            not name
            or name.lower() in names
            or (name != field and name.lower() in reserved)
        ):
            suffix += 1
            name = f"{field}_{suffix}"
        names[name.lower()] = name
    return list(names.values())
