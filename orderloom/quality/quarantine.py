"""Route valid rows to a table and invalid rows to its quarantine table in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.sources.tables import StagedWrite, StoredTable
from orderloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StagedSplit:
    """Staged writes for a table and its quarantine table, not yet published to either."""

    name: str
    table: StoredTable
    quarantine: StoredTable
    staged_kept: StagedWrite
    staged_aside: StagedWrite

    @property
    def kept(self) -> DataFrame:
        """The staged valid rows."""
        return self.table.preview(self.staged_kept)

    @property
    def set_aside(self) -> DataFrame:
        """The staged invalid rows, with their rejection reasons."""
        return self.quarantine.preview(self.staged_aside)

    def publish(self, **notes: Any) -> None:
        """Overwrite the quarantine table, then overwrite the main table with ``notes`` as its metadata."""
        self.quarantine.publish(self.staged_aside)
        self.table.publish(self.staged_kept, **notes)

    def publish_remainder(self) -> None:
        """Publish a split of the table's existing rows: append invalid rows to quarantine and keep only valid ones."""
        self.quarantine.publish_more(self.staged_aside)
        self.table.publish(self.staged_kept, **self.table.notes())


def stage_split(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    reason_column: str,
    *detail_columns: str,
    order: Sequence[str] = ()
) -> StagedSplit:
    """Stage rows with a null ``reason_column`` for the main table, and the rest for its quarantine table.

    Only the quarantine table exposes ``reason_column`` and ``detail_columns``. If ``order`` is given, the files
    of both tables are sorted by those columns. The input is not repartitioned.
    """
    table = warehouse.table(name)
    valid, invalid = table.stage_parts(
        df, "kept", F.col(reason_column).isNull(), ["true", "false"], order
    )
    valid = StagedWrite(valid.folders, df.drop(reason_column, *detail_columns).schema)
    return StagedSplit(name, table, warehouse.quarantine(name), valid, invalid)
