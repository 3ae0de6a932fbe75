"""Storage layout and catalog registration for data lake tables."""

import hashlib
import re
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnflow.session import run_concurrently
from tarnflow.sources import catalog, filesystem
from tarnflow.sources.publish import complete_pending_swaps, is_published
from tarnflow.sources.readers import read_parquet
from tarnflow.sources.writers import replace_text, store

SOURCE = "blog_api"

_MAX_FOLDER_NAME_LENGTH = 200
# Separates the prefix from the hash in a truncated folder name.
_TRUNCATION_MARKER = "~"


def encode_folder_name(dataset: str) -> str:
    """Return a dataset's percent-encoded folder name, truncated and hashed if too long.

    Names come from data, so encoding prevents path traversal, hidden folders and glob expansion.
    """
    if not dataset:
        raise ValueError("A dataset needs a name")
    encoded = re.sub(
        r"\A_|[^A-Za-z0-9_-]",
        lambda match: "".join(f"%{byte:02X}" for byte in match.group().encode()),
        dataset,
    )
    if len(encoded) > _MAX_FOLDER_NAME_LENGTH:
        return (
            encode_folder_name(dataset[:10])
            + _TRUNCATION_MARKER
            + hashlib.sha256(dataset.encode()).hexdigest()
        )
    return encoded


@dataclass(frozen=True)
class Lake:
    """A layered data lake, scoped to one pipeline run.

    Tables are stored in ``<root>/<layer>/<dataset>`` and registered in ``database`` as
    ``<layer>_<dataset>``. Outcomes, alerts and rule results are stored in ``<root>/runs/<run>``.
    """

    spark: SparkSession
    root: str
    database: str = SOURCE
    run: str = "latest"

    def path(self, layer: str, dataset: str) -> str:
        """Return a dataset's path, saving its full name in ``<root>/_names`` if truncated."""
        folder = encode_folder_name(dataset)
        if _TRUNCATION_MARKER in folder and not filesystem.exists(
            self.spark, self._name_file(folder)
        ):
            replace_text(self.spark, self._name_file(folder), dataset)
        return f"{self.root}/{layer}/{folder}"

    def report_path(self, name: str) -> str:
        """Return the path of a report for this run."""
        return f"{self.root}/runs/{encode_folder_name(self.run)}/{name}"

    def datasets(self, layer: str) -> list[str]:
        """List the datasets stored in a layer."""
        complete_pending_swaps(self.spark, f"{self.root}/{layer}")
        return list(
            map(
                self._name_of,
                filesystem.list_folders(self.spark, f"{self.root}/{layer}"),
            )
        )

    def has_dataset(self, layer: str, dataset: str) -> bool:
        """Return whether a dataset has been published."""
        return is_published(self.spark, self.path(layer, dataset))

    def read(self, layer: str, dataset: str) -> DataFrame:
        """Read a Parquet dataset from its folder."""
        return read_parquet(self.spark, self.path(layer, dataset))

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report for this run and return the stored rows."""
        return store(df, self.report_path(name))

    def register(self, *layers: str, refresh: bool = True) -> list[str]:
        """Register each dataset in the given layers in the catalog and return the table names.

        Schemas of already registered tables are refreshed unless ``refresh`` is false.
        """
        self._create_database()
        table_paths = {
            catalog.table_name(layer, dataset): self.path(layer, dataset)
            for layer in layers
            for dataset in self.datasets(layer)
        }
        registrations = [
            partial(catalog.register_table, self.spark, self.database, name, path)
            for name, path in table_paths.items()
            if refresh or not self.has_table(name)
        ]
        run_concurrently(self.spark, registrations)
        return list(table_paths)

    def attach(
        self, layer: str, dataset: str, path: str, if_empty: StructType | None = None
    ) -> None:
        """Register one table, which may be stored outside the lake, without copying it."""
        self._create_database()
        name = catalog.table_name(layer, dataset)
        catalog.register_table(self.spark, self.database, name, path, if_empty)

    def has_table(self, name: str) -> bool:
        """Return whether a table is registered."""
        return self.spark.catalog.tableExists(
            catalog.qualified_table_name(self.database, name)
        )

    def table(self, name: str) -> DataFrame:
        """Read a registered table by its name, such as ``silver_posts``."""
        qualified_name = catalog.qualified_table_name(self.database, name)
        if complete_pending_swaps(self.spark, f"{self.root}/{name.partition('_')[0]}"):
            self.spark.catalog.refreshTable(qualified_name)
        return self.spark.table(qualified_name)

    def _name_file(self, folder: str) -> str:
        return f"{self.root}/_names/{folder}"

    def _name_of(self, folder: str) -> str:
        if _TRUNCATION_MARKER in folder:
            return filesystem.read_text(self.spark, self._name_file(folder))
        return unquote(folder)

    def _create_database(self) -> None:
        catalog.create_database(self.spark, self.database, f"{self.root}/_database")
