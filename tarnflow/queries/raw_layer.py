"""Queries on the JSON objects of the raw layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.functions import paths
from tarnflow.plans import bronze
from tarnflow.queries import sql_parts as sql
from tarnflow.queries.inputs import create_lake, table, get_table_path
from tarnflow.schemas import STATISTICS_FIELDS, TABLE_SCHEMAS
from tarnflow.sources.readers import read_parquet


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze.list_documents(table(spark, data_dir, "raw_objects"))


def layer_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw JSON objects with their datasets, sizes, and bronze and silver paths."""
    return bronze.build_manifest(_load_documents(spark, data_dir))


LAYER_MANIFEST_SQL = f"""
WITH {sql.RAW_DOCUMENTS}
SELECT path, dataset, strlen(content) AS size_bytes,
       dataset IN ('posts', 'statistics_pages', 'term_relationship', 'term_taxonomy', 'terms')
           AS mapped,
       CASE WHEN dataset <> '' THEN format('bronze/blog_api/{{0}}/{{0}}.parquet', dataset) END
           AS bronze_path,
       CASE WHEN mapped THEN format('silver/blog_api/{{0}}/{{0}}.parquet', dataset) END
           AS silver_path
FROM raw_documents
"""


def list_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects that have the raw layer's prefix and the JSON suffix."""
    return layer_manifest(spark, data_dir).select("path", "size_bytes")


LIST_OBJECTS_SQL = f"SELECT path, size_bytes FROM ({LAYER_MANIFEST_SQL})"


def dataset_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw objects of each dataset and flag whether it is allowlisted for silver."""
    by_dataset = layer_manifest(spark, data_dir).groupBy("dataset", "mapped")
    return by_dataset.agg(F.count("*").alias("objects"))


DATASET_ALLOWLIST_SQL = f"""
SELECT dataset, mapped, count(*) AS objects FROM ({LAYER_MANIFEST_SQL}) GROUP BY ALL
"""


def layer_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze and silver paths of each raw object's dataset."""
    return layer_manifest(spark, data_dir).select("path", "bronze_path", "silver_path")


LAYER_PATH_SQL = f"SELECT path, bronze_path, silver_path FROM ({LAYER_MANIFEST_SQL})"


def dataset_name_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dataset name from every object path, regardless of prefix or suffix."""
    dataset_col = paths.dataset_name_from_path(F.col("path")).alias("dataset")
    return table(spark, data_dir, "raw_objects").select("path", dataset_col)


DATASET_NAME_FROM_PATH_SQL = r"""
SELECT path, regexp_replace(string_split(path, '/')[-1], '\.[^.]*$', '') AS dataset FROM raw_objects
"""


def bronze_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw JSON objects to one typed table per dataset and report each outcome."""
    return bronze.convert_documents(
        create_lake(spark), _load_documents(spark, data_dir)
    )


BRONZE_CONVERT_SQL = f"""
WITH {sql.RAW_DOCUMENTS}
SELECT path, dataset, reason IS NULL AS ok, reason, if(ok, len(records), 0) AS row_count,
       if(ok, fields, 0) AS column_count
FROM raw_documents
"""


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each field of each raw dataset from all of its values."""
    records_df = bronze.explode_records(
        bronze.validate_documents(_load_documents(spark, data_dir))
    )
    return bronze.infer_schemas(records_df).drop("ordinal")


_DATE_OR_TIMESTAMP_EXPR = sql.parse_strict_timestamp(
    "text", r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
)

INFER_TYPES_SQL = rf"""
WITH {sql.RAW_DOCUMENTS},
field_values AS (
    SELECT dataset, unnest(json_keys(record)) AS column_name,
           unnest(json_extract_string(record, '$.*')) AS text,
           unnest(json_type(record, '$.*')) AS kind
    FROM (SELECT dataset, unnest(records) AS record FROM raw_documents WHERE dataset <> ''))
SELECT dataset, column_name,
       CASE count(text)
           WHEN 0 THEN 'string'
           WHEN count({_DATE_OR_TIMESTAMP_EXPR}) FILTER (regexp_full_match(
               column_name, '(?s)date|datetime|modified|timestamp.*|.*_at|.*_time'))
               THEN 'timestamp_ntz'
           WHEN count(TRY_CAST(text AS BIGINT)) FILTER (regexp_full_match(text, '-?\d+'))
               THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(text, '-?\d+(\.\d+)?([eE][+-]?\d+)?'))
               THEN 'double'
           WHEN count(*) FILTER (kind = 'BOOLEAN') THEN 'boolean'
           ELSE 'string' END AS data_type,
       count(text) AS value_count
FROM field_values GROUP BY dataset, column_name
"""


def json_scan_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw page statistics with their declared schema, flagging type mismatches."""
    path = get_table_path(data_dir, "raw_objects")
    schema = TABLE_SCHEMAS["raw_objects"]
    objects_df = read_parquet(spark, path, if_missing=schema)
    documents_df = bronze.list_documents(objects_df, suffix="/statistics_pages.json")
    unreadable_path = create_lake(spark).report_path("unreadable_objects")
    return bronze.read_with_declared_schema(
        documents_df, STATISTICS_FIELDS, unreadable_path
    )


_TYPE_MISMATCH_EXPRS = ", ".join(
    f"CASE WHEN (record ->> '{name}') IS NOT NULL AND {name} IS NULL THEN '{name}' END"
    for name in STATISTICS_FIELDS
)

JSON_SCAN_STATISTICS_SQL = f"""
WITH {sql.RAW_DOCUMENTS}
SELECT path, position, {sql.extract_statistics_fields("record")},
       list_sort(list_distinct([{_TYPE_MISMATCH_EXPRS}])) AS bad_fields
FROM (SELECT path, unnest(records) AS record, generate_subscripts(records, 1)::INT AS position
      FROM raw_documents WHERE ends_with(path, '/statistics_pages.json'))
"""
