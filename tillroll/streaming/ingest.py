"""Streaming ingestion of Bronze receipt files into the Silver and Gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.classify import with_food_type
from tillroll.operators.lines import SILVER_COLUMNS, clean_lines
from tillroll.operators.waves import split_into_waves
from tillroll.sources.bronze import parse_receipts
from tillroll.sources.folders import exists, new_replay_path, create_scratch_folder
from tillroll.sources.landing import file_id_of, land_files, read_files, shards_for
from tillroll.sources.tables import read_tables
from tillroll.streaming.arrivals import ARRIVALS, foreach_new_file_batch
from tillroll.streaming.runner import REPLAY_WAVES, StreamWorkspace, await_all
from tillroll.streaming.sinks import write_batch

GOLD_LINES_SCHEMA = (
    "file_id bigint, description string, total_price double, store string, "
    "purchased_at timestamp_ntz, food_type string"
)


def start_ingest(
    bronze_dir: str, keywords: DataFrame, workspace: StreamWorkspace
) -> list[StreamingQuery]:
    """Append each new file's cleaned lines to ``silver`` and its classified lines to ``gold``.

    Gold rows are derived from the batch's written Silver output, so the JSON is parsed only once.
    """
    spark = workspace.spark
    if exists(spark, workspace.path("progress/ingest")) and not exists(
        spark, workspace.path(ARRIVALS)
    ):
        raise ValueError(
            f"{workspace.folder} has progress but no list of its files; take a new folder"
        )

    def ingest_batch(file_paths: DataFrame, batch_id: int) -> None:
        files = read_files(file_paths, bronze_dir)
        receipts = parse_receipts(files).withColumn(
            "file_id", file_id_of("source_file")
        )
        lines = clean_lines(receipts, "file_id", *SILVER_COLUMNS)
        silver = write_batch(lines, workspace.path("silver"), batch_id).select(
            "file_id",
            col("ds_item").alias("description"),
            col("vl_total").alias("total_price"),
            "store",
            "purchased_at",
        )
        write_batch(
            with_food_type(silver, keywords, "description"),
            workspace.path("gold"),
            batch_id,
        )

    return foreach_new_file_batch(bronze_dir, workspace, ingest_batch, "ingest")


def stream_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the receipt files in waves, restart the stream for each, and return the Gold table."""
    files, keywords = read_tables(spark, data_dir, "receipt_files", "food_keywords")
    bronze_dir = create_scratch_folder(spark)
    workspace = StreamWorkspace(spark, new_replay_path(spark, "ingest"))
    n_shards = shards_for(files)
    for wave in split_into_waves(files, REPLAY_WAVES):
        land_files(wave, bronze_dir, n_shards)
        await_all(start_ingest(bronze_dir, keywords, workspace))
    return workspace.read("gold", GOLD_LINES_SCHEMA)
