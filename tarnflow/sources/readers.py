"""Batch readers for Parquet tables and JSON datasets."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnflow.session import create_local_dataframe
from tarnflow.sources.publish import is_published, repair

# By default Spark turns malformed JSON into nulls and rejects strings over 20 million characters.
_OPTIONS = {"parquet": {}, "json": {"mode": "FAILFAST", "maxStringLen": 2**31 - 1}}


def read_files(
    spark: SparkSession,
    paths: str | list[str],
    file_format: str,
    schema: StructType | str,
) -> DataFrame:
    """Read Parquet or JSON Lines with an explicit schema, avoiding a schema inference job."""
    return spark.read.load(paths, file_format, schema, **_OPTIONS[file_format])


def read_parquet(
    spark: SparkSession, path: str, if_missing: str | None = None
) -> DataFrame:
    """Read a Parquet file or table folder.

    If the table is missing, return an empty DataFrame with the schema ``if_missing``, or raise an
    error if no such schema is given.
    """
    if not is_published(spark, path) and if_missing is not None:
        return create_local_dataframe(spark, [], if_missing)
    return spark.read.parquet(path)


def read_parquet_recursive(
    spark: SparkSession,
    folders: Sequence[str],
    merge_schema: bool = True,
    at_least: str | None = None,
) -> DataFrame:
    """Recursively read all Parquet files under ``folders`` as one table.

    Partition discovery is disabled. With ``merge_schema``, every file's footer is read and columns
    missing from a file are filled with nulls. ``at_least`` is a minimum schema: its columns are
    present even if no file has them, or if there are no files.
    """
    for folder in folders:
        repair(spark, folder)
    reader = spark.read.options(recursiveFileLookup=True, mergeSchema=merge_schema)
    if at_least is None:
        return reader.parquet(*folders)
    empty_df = create_local_dataframe(spark, [], at_least)
    try:
        return reader.parquet(*folders).unionByName(empty_df, allowMissingColumns=True)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return empty_df


def read_json(
    spark: SparkSession, path: str, schema: str, one_document_per_file: bool = False
) -> DataFrame:
    """Read a JSON dataset, failing on malformed records. A missing dataset is read as empty.

    The default format is JSON Lines, which is splittable. Set ``one_document_per_file`` for
    multiline JSON such as pretty-printed arrays.
    """
    if not is_published(spark, path):
        return create_local_dataframe(spark, [], schema)
    reader = spark.read.options(**_OPTIONS["json"], multiLine=one_document_per_file)
    return reader.json(path, schema)
