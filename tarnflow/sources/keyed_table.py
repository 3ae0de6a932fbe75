"""A file-backed table with one current row per key."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnflow.operators.columns import require_columns
from tarnflow.operators.joins import rows_with_keys, rows_with_skewed_keys
from tarnflow.operators.keyed import get_latest_per_key, upsert
from tarnflow.session import create_local_dataframe
from tarnflow.sources import filesystem
from tarnflow.sources.publish import is_published
from tarnflow.sources.readers import read_files
from tarnflow.sources.writers import replace_table, replace_text


class _Write(NamedTuple):
    """A folder named ``<number>-<since>-<label>``, covering writes ``since`` through ``number``."""

    number: int
    since: int
    label: str

    @classmethod
    def parse(cls, name: str) -> "_Write":
        number, since, label = name.split("-", 2)
        return cls(int(number), int(since), label)

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.since}-{self.label}"


def _live_writes_after(live: list[_Write], write: _Write) -> list[_Write]:
    """Return the writes that are live once ``write`` is committed."""
    return [*(previous for previous in live if previous.number < write.since), write]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table where the row with the greatest ``order`` is current for each key.

    Each write creates a new folder and is committed once the ``live`` manifest lists it. Partial
    writes are therefore never visible, writes are idempotent, and no operation depends on the
    length of the write history. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    order: Sequence[str]
    file_format: str = "parquet"
    max_folders: int = 16

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        live = self._live_writes()
        base_df = self._scan(live[:1])
        return (
            upsert(base_df, self._scan(live[1:]), self.keys, self.order)
            if live[1:]
            else base_df
        )

    def lookup(
        self,
        keys_df: DataFrame,
        prune_by: str | None = None,
        within: Column | None = None,
    ) -> DataFrame:
        """Return the current rows matching ``keys_df``, which has some or all of the key columns.

        Two options enable file skipping. ``prune_by`` names a non-null integer key column that
        increases over time; its range in ``keys_df`` is computed first and used as a filter.
        ``within`` is a predicate that, once true for a key, must hold for all its later versions.
        """
        live = self._live_writes()
        df = self._scan(live) if within is None else self._scan(live).where(within)
        if live and prune_by:
            min_key, max_key = keys_df.agg(F.min(prune_by), F.max(prune_by)).first()
            df = df.where(F.col(prune_by).between(F.lit(min_key), F.lit(max_key)))
        # A partial key may match a large share of the table, which skews the join.
        semi_join = (
            rows_with_keys
            if {*self.keys} <= {*keys_df.columns}
            else rows_with_skewed_keys
        )
        return get_latest_per_key(semi_join(df, keys_df), self.keys, self.order)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must be unique by key."""
        self._write(df, "full", self._live_writes(), since=0)

    def merge(self, changes: DataFrame) -> None:
        """Apply ``changes`` and rewrite the full table, so that later reads are plain scans."""
        self.replace(upsert(self.read(), self._conform(changes), self.keys, self.order))

    def upsert(
        self, changes: DataFrame, label: str = "changes", unique: bool = False
    ) -> None:
        """Write ``changes`` incrementally, skipping the shuffle if they are ``unique`` by key.

        Once there are ``max_folders`` live folders, recent small ones are compacted into this
        write. A folder is rewritten only after an equal amount of newer data has been added, so
        write cost does not grow linearly with table size.
        """
        live = self._live_writes()
        df = self._conform(changes)
        to_compact = self._recent_small(live) if len(live) >= self.max_folders else []
        if to_compact:
            df = df.unionByName(self._scan(to_compact))
        if to_compact or not unique:
            df = get_latest_per_key(df, self.keys, self.order)
        self._write(df, label, live, to_compact[0].since if to_compact else None)

    def last_label(self) -> str | None:
        """Return the label of the latest write, which streams use to detect replayed batches."""
        live = self._live_writes()
        return live[-1].label if live else None

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer need, for the owner's retention policy."""
        live = self._live_writes()
        older_writes = (write for write in self._all_writes() if write < live[-1])
        return [self._folder(write) for write in older_writes if write not in live]

    def _folder(self, write: _Write) -> str:
        return f"{self.path}/{write.name}"

    def _all_writes(self) -> list[_Write]:
        return list(map(_Write.parse, filesystem.list_folders(self.spark, self.path)))

    def _live_writes(self) -> list[_Write]:
        manifest = f"{self.path}/live"
        if not is_published(self.spark, manifest):
            return reduce(_live_writes_after, self._all_writes(), [])
        return list(
            map(_Write.parse, filesystem.read_text(self.spark, manifest).split("\n"))
        )

    def _recent_small(self, live: list[_Write]) -> list[_Write]:
        sizes = [
            filesystem.size_in_bytes(self.spark, self._folder(write)) for write in live
        ]
        candidates = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return live[next(candidates, -1) :]

    def _scan(self, writes: Sequence[_Write]) -> DataFrame:
        if not writes:
            return create_local_dataframe(self.spark, [], self.schema)
        paths = list(map(self._folder, writes))
        return read_files(self.spark, paths, self.file_format, self.schema)

    def _conform(self, df: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        require_columns(df, schema.names)
        return df.to(schema)

    def _write(
        self, df: DataFrame, label: str, live: list[_Write], since: int | None
    ) -> None:
        number = live[-1].number + 1 if live else 0
        write = _Write(number, number if since is None else since, label)
        replace_table(self._conform(df), self._folder(write), self.file_format)
        manifest_text = "\n".join(
            entry.name for entry in _live_writes_after(live, write)
        )
        replace_text(self.spark, f"{self.path}/live", manifest_text)
