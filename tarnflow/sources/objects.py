"""Read whole files as rows, with listing and reading distributed across tasks.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, so they do
not suit jobs that must report a result for every object. Tasks use Arrow's file systems instead,
which support mounted folders, HDFS, S3 and GCS.
"""

import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.session import create_local_dataframe
from tarnflow.sources import filesystem

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_SCHEMA = "path string, modified_at timestamp_ntz, size_bytes bigint"


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Spark-style URI, which must include a scheme."""
    scheme, _, path = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def read_objects(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    """Return one row for each file under ``root`` whose name ends in ``suffix``.

    The columns are ``path`` (relative to ``root``), ``modified_at`` (in UTC), ``size_bytes`` and
    the binary ``content``, which is read only if it is used.
    """
    fs, base = resolve_arrow_path(filesystem.qualify_path(spark, root))
    base = base.rstrip("/")
    subfolders = [
        info.path for info in fs.get_file_info(FileSelector(base)) if not info.is_file
    ]

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (folder for batch in batches for folder in batch[0].to_pylist()):
            file_infos = fs.get_file_info(
                FileSelector(folder, recursive=folder != base)
            )
            files = [
                info
                for info in file_infos
                if info.is_file and info.path.endswith(suffix)
            ]
            yield pa.record_batch(
                {
                    "path": pa.array(
                        [file.path[len(base) + 1 :] for file in files], pa.string()
                    ),
                    "modified_at": pa.array(
                        [file.mtime for file in files], pa.timestamp("us")
                    ),
                    "size_bytes": pa.array([file.size for file in files], pa.int64()),
                }
            )

    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for path in (path for batch in batches for path in batch.to_pylist()):
            with fs.open_input_file(f"{base}/{path}") as file:
                yield pa.array([file.read()], pa.binary())

    folders_df = create_local_dataframe(
        spark, zip([base, *subfolders]), "folder string"
    )
    # The listing is small but the files are large, so Spark must not coalesce these partitions.
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    listing_df = folders_df.mapInArrow(list_files, _LISTING_SCHEMA).repartition(
        num_tasks, "path"
    )
    return listing_df.withColumn("content", F.arrow_udf(read_files, "binary")("path"))
