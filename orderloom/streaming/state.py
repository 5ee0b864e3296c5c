"""Append-only streaming state, indexed so that each micro-batch can skip irrelevant data."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.sources.tables import StagedWrite, StoredTable

_MASK_BITS = 4096


@dataclass(frozen=True)
class BlockIndexedState:
    """An append-only table with a data-skipping index of the ``block`` values in each appended directory.

    A block is a day or a range of ids. Sets of blocks are stored as fixed-size bitmasks, so distant blocks may
    collide on one bit. A collision can only cause an unnecessary directory to be read.
    """

    table: StoredTable
    block: Column

    def blocks_of(self, df: DataFrame) -> int:
        """Return the bitmask of the blocks present in ``df``."""
        return sum(
            1 << bit
            for (bit,) in df.select(F.pmod(self.block, F.lit(_MASK_BITS)))
            .distinct()
            .collect()
        )

    def append_once(self, df: DataFrame, batch_id: int) -> int:
        """Append a micro-batch unless it is already committed, and return its block mask."""
        last_id = self.table.notes().get("increment", -1)
        if last_id > batch_id:
            raise RuntimeError(
                f"Increment {batch_id} follows {last_id}: the stream's checkpoint was lost or reset."
            )
        if last_id < batch_id:
            self.publish(self.table.stage(df), increment=batch_id)
        return int(self.table.notes()["newest_blocks"], 16)

    def publish(self, staged: StagedWrite, **notes: Any) -> None:
        """Commit a staged append and record its block mask in the table metadata."""
        mask_hex = f"{self.blocks_of(self.table.preview(staged)):x}"
        masks_by_path = self.table.notes().get("blocks", {}) | dict.fromkeys(
            staged.folders, mask_hex
        )
        self.table.publish_more(
            staged, blocks=masks_by_path, newest_blocks=mask_hex, **notes
        )

    def read(self, block_mask: int) -> DataFrame:
        """Read a superset of the given blocks' rows, including unindexed directories (e.g. after compaction)."""
        masks_by_path = self.table.notes().get("blocks", {})
        paths = tuple(
            path
            for path in self.table.folders()
            if int(masks_by_path.get(path, "-1"), 16) & block_mask
        )
        return self.table.preview(StagedWrite(paths, self.table.schema()))
