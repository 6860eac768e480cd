"""Checkpointed Bronze-to-Silver load that can resume after an interruption at any point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillroll.operators.lines import SILVER_COLUMNS, clean_lines
from tillroll.sources.bronze import read_receipts
from tillroll.sources.datasets import read_parquet
from tillroll.sources.folders import new_replay_path
from tillroll.sources.landing import file_id_of, landing_month_of, list_files, unpack
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import SCHEMAS, read_table


class MonthlyLoad:
    """A single load run that processes a Bronze directory in one batch per landing month.

    Each batch overwrites its own Silver partition, then records its files in a checkpoint table.
    A batch with any file missing from the checkpoint is reloaded in full, so a failure during or
    between the two steps neither loses nor duplicates rows.
    """

    def __init__(
        self, spark: SparkSession, bronze: str, silver: str, checkpoint: str
    ) -> None:
        self._spark = spark
        self._bronze = bronze
        self._silver = silver
        self._ledger = checkpoint
        files = list_files(spark, bronze).select(
            "path", landing_month_of("path").alias("batch")
        )
        self._files = materialize(files)

    def run(self) -> list[str]:
        """Load all pending batches and return their names."""
        batches = self.pending()
        for batch in batches:
            self.write_rows(batch)
            self.record(batch)
        return batches

    def pending(self) -> list[str]:
        """Return the months with files missing from the checkpoint, oldest first."""
        pending_files = self._files.join(self.loaded_files(), "path", "left_anti")
        batches = sorted(
            row.batch for row in pending_files.select("batch").distinct().collect()
        )
        if "" in batches:
            raise ValueError(
                f"{self._bronze} has files outside month folders; use sync_folder"
            )
        return batches

    def write_rows(self, batch: str) -> None:
        """Overwrite the batch's Silver partition with the cleaned lines from its files."""
        receipts = read_receipts(self._spark, f"{self._bronze}/{batch}")
        with_file_id = receipts.withColumn("file_id", file_id_of("source_file"))
        lines = clean_lines(with_file_id, "file_id", *SILVER_COLUMNS)
        lines.write.mode("overwrite").parquet(f"{self._silver}/batch={batch}")

    def record(self, batch: str) -> None:
        """Commit the batch by recording its files in the checkpoint."""
        files = self._files.where(col("batch") == batch).select("path")
        files.write.mode("overwrite").parquet(f"{self._ledger}/batch={batch}")

    def loaded_files(self) -> DataFrame:
        """Read the ``(path, batch)`` of every fully loaded file from the checkpoint."""
        return read_parquet(self._spark, self._ledger, "path string, batch string")

    def rows(self) -> DataFrame:
        """Read the Silver rows written so far."""
        schema = f"file_id bigint, {SCHEMAS['purchases']}, batch string"
        return read_parquet(self._spark, self._silver, schema)


def count_rows_per_file(load: MonthlyLoad) -> DataFrame:
    """Return each loaded file with its batch and Silver row count."""
    files = load.loaded_files().select(
        file_id_of("path").alias("file_id"),
        col("batch").cast("date").alias("batch_month"),
    )
    counts = load.rows().groupBy("file_id").agg(count("*").alias("n_rows"))
    return files.join(counts, "file_id", "left").fillna({"n_rows": 0})


def silver_resumable_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load receipt files by month, simulating failure and recovery, and count rows per file.

    The first run stops halfway, at the worst-case point: a batch is written but not yet
    checkpointed. A second run completes the load using only the state on disk.
    """
    bronze = unpack(read_table(spark, data_dir, "receipt_files"))
    root = new_replay_path(spark, "monthly-load")
    paths = (bronze, f"{root}/silver", f"{root}/ledger")

    interrupted_load = MonthlyLoad(spark, *paths)
    batches = interrupted_load.pending()
    started_batches = batches[: len(batches) // 2 + 1]
    for batch in started_batches:
        interrupted_load.write_rows(batch)
        if batch != started_batches[-1]:
            interrupted_load.record(batch)

    resumed_load = MonthlyLoad(spark, *paths)
    resumed_load.run()
    return count_rows_per_file(resumed_load)
