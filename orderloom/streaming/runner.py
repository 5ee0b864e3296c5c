"""Read source tables as streams and run streaming queries that write to a warehouse."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, replace
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.session import FORCE_SKEW_JOIN_KEY
from orderloom.sources.order_book import OrderBook
from orderloom.sources.schemas import get_source_schema
from orderloom.sources.tables import StoredTable
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.state import BlockIndexedState

# State grows with the data, so keep it in RocksDB on executor disks and checkpoint only the changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRunner:
    """Run streaming jobs with a shared source, sink and trigger configuration.

    New Parquet files are picked up from ``<source>/<table>.parquet``. With a ``poll_interval``, such as
    ``"1 minute"``, a job runs until it is stopped; without one it ends after processing all available data.
    Either way, restarting it on the same warehouse resumes from its checkpoint. Stored state is looked up in
    blocks of ``2 ** id_block_bits`` ids, which should roughly match the id range of one micro-batch.
    """

    source: str
    warehouse: Warehouse
    poll_interval: str | None = None
    bytes_per_increment: int = 256 * 2**30
    id_block_bits: int = 22

    def with_partitions(self, num_partitions: int) -> Self:
        """Return a copy of this runner on a cloned session with ``num_partitions`` shuffle and state partitions."""
        original = self.warehouse.spark
        session = original.newSession()
        for key, value in original.conf.getAll.items() - session.conf.getAll.items():
            # Spark rejects changes to application-wide configs, which do not need to be copied anyway.
            with suppress(AnalysisException):
                session.conf.set(key, value)
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        return replace(self, warehouse=Warehouse(session, self.warehouse.root))

    def state_by_id(self, table: StoredTable, id_column: str) -> BlockIndexedState:
        """Wrap ``table`` as append-only state indexed by ranges of ``id_column``."""
        return BlockIndexedState(table, F.shiftright(id_column, self.id_block_bits))

    def static_tables(self) -> OrderBook:
        """Return a current snapshot of the source tables for use in joins."""
        return OrderBook.from_parquet(self.warehouse.spark, self.source)

    def read(self, table_name: str) -> DataFrame:
        """Read a source table as a stream, using its declared schema."""
        reader = self.warehouse.spark.readStream.schema(get_source_schema(table_name))
        # A glob pattern lets the path match either a single file or a directory.
        pattern = f"{self.source}/{{{table_name}.parquet}}"
        return reader.option("maxBytesPerTrigger", self.bytes_per_increment).parquet(
            pattern
        )

    def start(
        self,
        name: str,
        df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of ``df`` and its batch id to ``write_batch``.

        The last batch may be replayed with the same id after a restart, so ``write_batch`` must be idempotent.
        """
        trigger_options = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .trigger(**trigger_options)
        )
        with _apply_temporary_defaults(
            self.warehouse.spark, {**_STATE_STORE_SETTINGS, FORCE_SKEW_JOIN_KEY: "true"}
        ):
            return writer.start(
                checkpointLocation=self.warehouse.stream_checkpoint(name)
            )


@contextmanager
def _apply_temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for configs the user has not set, so a query can copy them at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
