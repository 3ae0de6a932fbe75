"""Replace a table's folder without exposing partial writes or deleting data.

Spark's overwrite mode clears a folder before it writes, so a job that fails, or that reads the same
folder, loses the table. This module stages the new files and then swaps them in::

    silver/posts/                         the table, a plain folder
    silver/_staging/posts@<time>/         an in-progress or abandoned write
    silver/_versions/posts@<time>.old/    the version that write replaced, kept for rollback

A swap takes two renames. If the writer is interrupted between them, the next operation that lists,
reads or writes the table completes the swap. Concurrent writers to a table are not supported.
"""

import posixpath
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tarnflow.sources import filesystem

_OLD, _OLD_PARTITIONS = ".old", ".old-partitions"


def new_staging_path(path: str) -> str:
    """Return a unique staging path for the next version of ``path``."""
    parent, name = posixpath.split(path.rstrip("/"))
    timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return posixpath.join(
        parent, "_staging", f"{name}@{timestamp}-{uuid.uuid4().hex[:8]}"
    )


def _parse_staging_path(staged: str) -> tuple[str, str]:
    """Return the target table path and the backup path prefix for a staging folder."""
    staging_root, name = posixpath.split(staged)
    parent = posixpath.dirname(staging_root)
    table = name.rpartition("@")[0]
    return posixpath.join(parent, table), posixpath.join(parent, "_versions", name)


def new_job_staging_path(path: str) -> str:
    """Return a unique staging path for a job that writes several tables alongside ``path``."""
    return _parse_staging_path(new_staging_path(path))[1] + ".job"


def publish(spark: SparkSession, staged: str) -> None:
    """Promote a fully written staging folder or file to the current version."""
    path, backup_prefix = _parse_staging_path(staged)
    repair(spark, path, as_writer=True)
    _swap(spark, staged, path, backup_prefix + _OLD)


def publish_partitions(spark: SparkSession, staged: str) -> None:
    """Swap in the partitions of a fully written staging folder, one at a time."""
    path, backup_prefix = _parse_staging_path(staged)
    filesystem.create_marker(spark, f"{backup_prefix}{_OLD_PARTITIONS}/_started")
    repair(spark, path, as_writer=True)


def complete_pending_swaps(
    spark: SparkSession, parent: str, table: str | None = None, as_writer: bool = False
) -> bool:
    """Resume pending swaps for one or all tables in ``parent``, and return whether any were found.

    Readers only move missing folders into place, which is safe alongside an active writer. Until
    the next write, each partition of an interrupted swap is complete but may be either old or new.
    """
    found = False
    staging_root = posixpath.join(parent, "_staging")
    for name in filesystem.list_names(spark, staging_root):
        if table not in (None, name.rpartition("@")[0]):
            continue
        staged = f"{staging_root}/{name}"
        path, backup_prefix = _parse_staging_path(staged)
        if filesystem.exists(spark, backup_prefix + _OLD):
            found = True
            _complete_swap(spark, staged, path)
        elif filesystem.exists(spark, backup := backup_prefix + _OLD_PARTITIONS):
            found = True
            for partition in _list_partitions(spark, staged):
                if as_writer:
                    _swap(
                        spark, staged + partition, path + partition, backup + partition
                    )
                elif filesystem.exists(spark, backup + partition):
                    _complete_swap(spark, staged + partition, path + partition)
            if as_writer:
                filesystem.rename(spark, staged, f"{backup}/_finished")
    return found


def _list_partitions(spark: SparkSession, root: str, subpath: str = "") -> list[str]:
    """List the non-empty leaf partition folders, as paths relative to ``root``."""
    children = filesystem.list_folders(spark, root + subpath)
    if children:
        return [
            path
            for name in children
            for path in _list_partitions(spark, root, f"{subpath}/{name}")
        ]
    return (
        [subpath] if subpath and filesystem.size_in_bytes(spark, root + subpath) else []
    )


def _swap(spark: SparkSession, staged: str, target: str, backup: str) -> None:
    if filesystem.exists(spark, target) and not filesystem.exists(spark, backup):
        filesystem.rename(spark, target, backup)
    _complete_swap(spark, staged, target)


def _complete_swap(spark: SparkSession, staged: str, target: str) -> None:
    """Perform the second rename of a swap, unless another process has already done so."""
    try:
        filesystem.rename(spark, staged, target)
    except OSError:
        if filesystem.exists(spark, staged) or not filesystem.exists(spark, target):
            raise


def repair(spark: SparkSession, path: str, as_writer: bool = False) -> None:
    """Run :func:`complete_pending_swaps` for the table at ``path``."""
    complete_pending_swaps(spark, *posixpath.split(path.rstrip("/")), as_writer)


def is_published(spark: SparkSession, path: str) -> bool:
    """Run :func:`repair`, then return whether a table exists at ``path``."""
    repair(spark, path)
    return filesystem.exists(spark, path)
