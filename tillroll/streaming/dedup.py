"""Streaming deduplication of fiscal receipts by access key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    current_timestamp,
    inline,
    isnull,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.fiscal import normalize_access_key
from tillroll.functions.text import all_not_null
from tillroll.operators.lines import line_count
from tillroll.operators.versions import arrival_sort_key
from tillroll.sources.tables import read_table
from tillroll.streaming.runner import StreamWorkspace, replay_deliveries
from tillroll.streaming.sinks import write_batch

DEDUPLICATED_SCHEMA = "receipt_id bigint, access_key string, landed_at timestamp_ntz, store string, n_lines bigint"


def start_dedup(deliveries: DataFrame, home: StreamWorkspace) -> list[StreamingQuery]:
    """Append the first delivery per access key, and all deliveries without a key, to ``passed``.

    State never expires because a duplicate can arrive months later, so it holds only each key and
    the timestamps of its first and last batch. A key is new when the two are equal, and its
    earliest delivery is then selected from the batch. ``dropDuplicates`` would keep an arbitrary
    row and would not pre-aggregate hot keys before the shuffle.
    """
    headers = deliveries.select(
        "receipt_id",
        normalize_access_key("access_key").alias("access_key"),
        "landed_at",
        "store",
        line_count().alias("n_lines"),
    )
    new_keys = (
        headers.where(all_not_null("access_key"))
        .withColumn("batch_time", current_timestamp())
        .groupBy("access_key")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
    )
    combined = headers.unionByName(new_keys, allowMissingColumns=True)

    def write_deduplicated(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(_deduplicate_batch(batch_df), home.path("passed"), batch_id)

    return [
        home.start(
            combined.writeStream.outputMode("update").foreachBatch(write_deduplicated),
            "passed",
        )
    ]


def stream_receipt_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the deliveries as a stream and return the deduplicated receipt headers."""
    workspace = replay_deliveries(
        read_table(spark, data_dir, "receipts"), "dedup", start_dedup
    )
    return workspace.read("passed", DEDUPLICATED_SCHEMA)


def _deduplicate_batch(batch_df: DataFrame) -> DataFrame:
    """Return the earliest header for each new key, plus all headers with a null key.

    The batch contains both receipt headers and ``is_new`` marker rows that identify new keys.
    """
    header = struct(*batch_df.drop("is_new").columns)
    is_key_null = isnull("access_key")
    groups = batch_df.groupBy("access_key", when(is_key_null, header)).agg(
        min_by(header, when(isnull("is_new"), arrival_sort_key())).alias("first"),
        count_if(is_key_null | col("is_new")).cast("int").alias("times"),
    )
    return groups.select(inline(array_repeat("first", col("times"))))
