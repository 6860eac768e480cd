"""Utilities for starting streaming queries and replaying historical deliveries through them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.operators.waves import wave_number
from tillroll.session import is_local, clone_session_with_defaults, task_slots
from tillroll.sources.datasets import read_parquet, replace_parquet
from tillroll.sources.folders import (
    exists,
    move_folder,
    new_replay_path,
    create_scratch_folder,
    scratch_scope,
)
from tillroll.sources.splits import repartition_small_scan, estimate_partition_count
from tillroll.sources.tables import SCHEMAS

REPLAY_WAVES = 3

# Use RocksDB: some jobs keep state for every key seen, which outgrows the heap at cluster scale.
_CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Local disks have atomic renames and their own checksums, so the basic checkpoint manager suffices.
_ONE_MACHINE_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class StreamWorkspace:
    """The directory that holds a streaming job's outputs and checkpoints.

    Without an ``interval``, each query processes the available data and stops, which suits
    scheduled runs. With one, such as ``"1 minute"``, it keeps running on that trigger interval. In
    both modes, a query restarted in the same directory resumes from its checkpoint.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.folder}/{name}"

    def read(self, name: str, schema: str) -> DataFrame:
        """Read the current contents of the output ``name``."""
        return read_parquet(self.spark, self.path(name), schema)

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start a query that checkpoints to ``progress/<name>``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.path(f"progress/{name}"))
        return writer.trigger(**trigger).start()

    def each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        name: str,
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch and free its scratch space afterwards."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                process_batch(batch_df, batch_id)

        return self.start(
            stream_df.writeStream.foreachBatch(process_with_cleanup), name
        )

    def keep_current(self, totals: DataFrame, name: str) -> StreamingQuery:
        """Overwrite the table ``name`` with the complete result after each batch.

        Intended for aggregates that grow with the date range rather than with data volume.
        """
        path = self.path(name)

        def overwrite_table(batch_df: DataFrame, _: int) -> None:
            replace_parquet(batch_df, path)

        return self.start(
            totals.writeStream.outputMode("complete").foreachBatch(overwrite_table),
            name,
        )


def create_streaming_session(spark: SparkSession) -> SparkSession:
    """Clone the session with streaming defaults, preserving the caller's explicit settings."""
    # Cap listing parallelism, or Spark would launch one task per new file in a batch.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            task_slots(spark)
        )
    }
    deployment_conf = _ONE_MACHINE_DEFAULTS if is_local(spark) else _CLUSTER_DEFAULTS
    return clone_session_with_defaults(spark, listing_conf | deployment_conf)


def stream_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read nested receipts as a stream from the Parquet files under ``source_dir``."""
    reader = create_streaming_session(spark).readStream.schema(SCHEMAS["receipts"])
    return reader.parquet(source_dir, recursiveFileLookup=True)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for each query to terminate, and stop them all if one raises an error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay_deliveries(
    receipts: DataFrame,
    name: str,
    start_job: Callable[[DataFrame, StreamWorkspace], Sequence[StreamingQuery]],
    n_waves: int = REPLAY_WAVES,
) -> StreamWorkspace:
    """Backfill a streaming job from a table of deliveries and return its new workspace.

    Deliveries are split into waves in arrival order. For each wave, the job starts, processes it
    as one micro-batch and stops, so every subsequent wave resumes from the checkpoint.
    """
    spark = receipts.sparkSession
    staging_dir = create_scratch_folder(spark)
    source_dir = create_scratch_folder(spark)
    waves = repartition_small_scan(receipts, "receipt_id").withColumn(
        "wave", wave_number(receipts, n_waves)
    )
    waves.write.mode("append").partitionBy("wave").parquet(staging_dir)

    workspace = StreamWorkspace(spark, new_replay_path(spark, name))
    deliveries = stream_deliveries(spark, source_dir)
    # Spark cannot coalesce small state partitions and checkpoints all of them in every batch.
    deliveries.sparkSession.conf.set(
        "spark.sql.shuffle.partitions", estimate_partition_count(receipts)
    )
    for wave in range(n_waves):
        if exists(spark, f"{staging_dir}/wave={wave}"):
            move_folder(spark, f"{staging_dir}/wave={wave}", f"{source_dir}/{wave}")
            await_all(start_job(deliveries, workspace))
    return workspace
