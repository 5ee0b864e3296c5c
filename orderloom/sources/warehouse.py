"""The warehouse directory that holds all job output."""

from dataclasses import dataclass
from posixpath import basename, dirname
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import new_temp_path
from orderloom.sources.exports import ARCHIVE_DIR
from orderloom.sources.folders import Folder
from orderloom.sources.tables import StoredTable


@dataclass(frozen=True)
class Warehouse:
    """A namespace of stored tables under ``root``, which is created on first write."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty temporary warehouse in the session's shared directory."""
        return cls(spark, new_temp_path(spark))

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named Parquet table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.root}/tables/{name}")

    def quarantine(self, name: str) -> StoredTable:
        """Return the quarantine table holding the named table's rejected rows and rejection reasons."""
        return StoredTable(self.spark, f"{self.root}/quarantine/{name}")

    def export_path(self, name: str) -> str:
        """Return the path where downstream systems read the named export."""
        return f"{self.root}/exports/{name}"

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/streams/{name}"

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def superseded_folders(self) -> list[str]:
        """List data directories no longer referenced by any table or export, for a retention job to remove.

        Call this only while no job is writing, since staged but uncommitted data is also listed.
        """
        root = Folder(self.spark, self.root)
        tables = [
            StoredTable(self.spark, root.path_of(dirname(name)))
            for name in root.find("*/*/_versions")
        ]
        referenced = {
            part
            for table in tables
            if table.exists()
            for path in table.folders()
            for part in path.split("/")
        }
        unreferenced = [
            name for name in root.find("*/*/data-*") if basename(name) not in referenced
        ]
        return [
            root.path_of(name)
            for name in unreferenced + root.find(f"exports/{ARCHIVE_DIR}/*")
        ]
