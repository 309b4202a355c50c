"""Storage for a streaming job's checkpoint, state and output tables."""

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallymill.execution import get_parallelism, session_settings
from tallymill.sources import files
from tallymill.sources.parquet import read_parquet, write_if_absent
from tallymill.sources.stored_table import StoredTable
from tallymill.sources.versions import VersionStore, resolve_output_path

BatchWriter = Callable[[DataFrame, int], None]

CORES_PER_SMALL_STATE_PARTITION = 8

# For state that grows with the stream: RocksDB keeps it on disk, and each commit uploads only the changed keys.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamTarget:
    """A directory in shared storage owned by one streaming job.

    If ``every`` sets a trigger interval, such as "1 minute", the job runs indefinitely. Otherwise it processes the
    available data and stops; restarting it with the same directory resumes from the checkpoint.
    """

    spark: SparkSession
    path: str
    every: str | None = None
    _versions: dict[str, VersionStore] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def table(self, name: str) -> StoredTable:
        """Open a table that each micro-batch replaces. Old versions created through this target are cleaned up."""
        version_store = self._versions.setdefault(
            name, VersionStore(self.spark, f"{self.path}/{name}")
        )
        return StoredTable(self.spark, version_store.path, version_store)

    def pin(self, **parameters: int | str) -> None:
        """Record the parameters that the job's state depends on, and fail if they differ on restart."""
        files.pin_parameters(
            self.spark, f"{self.path}/parameters.json", parameters, "job"
        )

    def add_batch(self, name: str, batch_df: DataFrame, batch_id: int) -> bool:
        """Write a micro-batch's Parquet partition if it does not exist, without listing or reading other partitions."""
        return write_if_absent(batch_df, f"{self.path}/{name}/batch_id={batch_id}")

    def has_batches(self, name: str) -> bool:
        """Return whether the table's first micro-batch has been written."""
        return files.exists(self.spark, f"{self.path}/{name}/batch_id=0")

    def batch(self, name: str, batch_id: int, schema: StructType) -> DataFrame:
        """Read one micro-batch's partition of a table."""
        return read_parquet(
            self.spark, f"{self.path}/{name}/batch_id={batch_id}", schema
        )

    def batches(self, name: str) -> DataFrame:
        """Read all rows written to a table by :meth:`add_batch`, including their ``batch_id``."""
        # Cap partition discovery parallelism; by default, Spark launches one listing task per directory.
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_parallelism(
                self.spark
            )
        }
        with session_settings(self.spark, listing_conf):
            return self.spark.read.parquet(f"{self.path}/{name}")

    def start(
        self,
        stream: DataFrame,
        write_batch: BatchWriter,
        output_mode: str = "append",
        small_state: bool = False,
        growing_state: bool = False,
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch(batch_df, batch_id)`` for every micro-batch.

        ``growing_state`` keeps state on disk in RocksDB rather than in memory, with one partition per core.
        ``small_state`` uses fewer partitions to avoid committing thousands of nearly empty state stores per batch.
        """
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", f"{self.path}/progress"
        )
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        settings = dict(ROCKSDB_STATE_CONF) if growing_state else {}
        if small_state or growing_state:
            cores_per_partition = CORES_PER_SMALL_STATE_PARTITION if small_state else 1
            settings["spark.sql.shuffle.partitions"] = math.ceil(
                get_parallelism(self.spark) / cores_per_partition
            )
        # A query copies the session's settings at startup, so they can be restored immediately afterwards.
        with session_settings(stream.sparkSession, settings):
            return writer.foreachBatch(write_batch).start()


def resolve_output_target(
    spark: SparkSession, output: str | None, job: str
) -> StreamTarget:
    """Return a target at ``output``, defaulting to a new directory in the shared scratch space."""
    return StreamTarget(spark, resolve_output_path(spark, output, job))


def drain_batch(batch_df: DataFrame) -> None:
    """Consume a replayed micro-batch without writing it, because Spark commits state only when its rows are read."""
    batch_df.write.format("noop").mode("append").save()


def make_idempotent_writer(table: StoredTable, write_batch: BatchWriter) -> BatchWriter:
    """Wrap a streaming aggregate's writer so that batches already applied to ``table`` are not written again."""

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            drain_batch(batch_df)
        else:
            write_batch(batch_df, batch_id)

    return write_once
