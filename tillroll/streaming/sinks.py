"""Idempotent micro-batch sinks. A retried batch overwrites its own output."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by

from tillroll.sources.datasets import read_parquet
from tillroll.sources.folders import (
    exists,
    list_subfolders,
    make_folder,
    remove_own_folder,
)

BATCHES_PER_SNAPSHOT = 50


def write_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Overwrite the dataset's partition for ``batch_id`` and return the rows read back from it."""
    partition_dir = make_folder(df.sparkSession, f"{path}/batch={batch_id}")
    write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    df.write.mode("overwrite").options(**write_options).parquet(partition_dir)
    return read_parquet(df.sparkSession, partition_dir, df.schema)


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per ``keys``, maintained by upserting each batch.

    Each batch writes new row versions to its own partition, so write cost scales with the batch
    rather than the table. Every ``BATCHES_PER_SNAPSHOT`` batches, a full snapshot is written and
    later reads skip older partitions. Partitions that predate the previous snapshot are then
    deleted if the running application wrote them.
    """

    path: str
    schema: str
    keys: Sequence[str]

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert a batch with one row per key. Must be called for every batch, even empty ones."""
        if batch_id == 0 or batch_id % BATCHES_PER_SNAPSHOT:
            write_batch(updates, self.path, batch_id)
            return
        spark = updates.sparkSession
        new_versions = updates.withColumn("batch", lit(batch_id))
        snapshot = self._newest(
            self._versions(spark, batch_id - 1).unionByName(new_versions)
        )
        write_batch(snapshot, self.path, batch_id)
        # Retain the previous snapshot, since a retry of this batch would start from it.
        for stored_id in self._batches(spark):
            if stored_id < batch_id - BATCHES_PER_SNAPSHOT:
                remove_own_folder(spark, f"{self.path}/batch={stored_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed batch."""
        committed_ids = (
            batch_id
            for batch_id in sorted(self._batches(spark), reverse=True)
            if exists(spark, f"{self.path}/batch={batch_id}/_SUCCESS")
        )
        return self._newest(self._versions(spark, next(committed_ids, -1)))

    def before(self, batch_id: int, lookup_df: DataFrame) -> DataFrame:
        """Return the latest row written before ``batch_id`` for each key in ``lookup_df``."""
        versions = self._versions(lookup_df.sparkSession, batch_id - 1)
        keys = lookup_df.select(*self.keys).distinct()
        return self._newest(versions.join(keys, list(self.keys), "left_semi"))

    def _batches(self, spark: SparkSession) -> list[int]:
        return [
            int(name.removeprefix("batch="))
            for name in list_subfolders(spark, self.path)
        ]

    def _versions(self, spark: SparkSession, last_batch: int) -> DataFrame:
        snapshot_batch_id = last_batch - last_batch % BATCHES_PER_SNAPSHOT
        versions = read_parquet(spark, self.path, f"{self.schema}, batch bigint")
        return versions.where(col("batch").between(snapshot_batch_id, last_batch))

    def _newest(self, versions: DataFrame) -> DataFrame:
        value_columns = versions.drop(*self.keys, "batch").columns
        latest_values = (max_by(name, "batch").alias(name) for name in value_columns)
        return versions.groupBy(*self.keys).agg(*latest_values)
