"""Scan, inventory and compact the Bronze folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
)

from tillroll.functions.columns import sum_or_zero
from tillroll.functions.dates import format_month, purchase_time
from tillroll.operators.lines import line_count
from tillroll.sources.bronze import HEADER_FIELDS, read_receipts
from tillroll.sources.datasets import replace_parquet
from tillroll.sources.folders import get_output_path
from tillroll.sources.landing import file_id_of, landing_month_of, list_files, unpack
from tillroll.sources.tables import inline_table, read_table


def compute_folder_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute file counts and sizes per landing month and for ``all``, without reading the files."""
    periods = explode(array(landing_month_of("path"), lit("all"))).alias("period")
    sizes = list_files(spark, folder).select(periods, "size")
    # A null-size placeholder ensures the "all" row is present even for an empty folder.
    placeholder = inline_table(spark, [("all", None)], "period string, size bigint")
    return (
        sizes.union(placeholder)
        .groupBy("period")
        .agg(
            count("size").alias("n_files"),
            count_if(col("size") == 0).alias("n_empty"),
            sum_or_zero("size").alias("total_bytes"),
            coalesce(F.max("size"), lit(0)).alias("max_bytes"),
        )
    )


def compact_folder(spark: SparkSession, folder: str, archive_path: str) -> DataFrame:
    """Overwrite ``archive_path`` with the receipts as nested Parquet, partitioned by purchase month.

    Rebalancing writes a small partition as one file and spreads a large one over several writers.
    """
    month = coalesce(format_month(purchase_time("purchase_date")), lit("unknown"))
    receipts = read_receipts(spark, folder).where("is_readable").drop("is_readable")
    by_month = receipts.withColumn("purchase_month", month).hint(
        "rebalance", "purchase_month"
    )
    return replace_parquet(by_month, archive_path, ["purchase_month"])


def bronze_receipt_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nested receipts from the Bronze files, each with its source file id."""
    receipts = read_receipts(
        spark, unpack(read_table(spark, data_dir, "receipt_files"))
    )
    return receipts.select(
        file_id_of("source_file").alias("file_id"), *HEADER_FIELDS, "purchase"
    )


def bronze_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file and byte counts by landing month and in total."""
    return compute_folder_stats(
        spark, unpack(read_table(spark, data_dir, "receipt_files"))
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small JSON files into Parquet and count receipts, items and source files per month."""
    folder = unpack(read_table(spark, data_dir, "receipt_files"))
    archive = compact_folder(spark, folder, get_output_path(spark, "bronze/archive"))
    return archive.groupBy("purchase_month").agg(
        count("*").alias("n_receipts"),
        F.sum(line_count()).alias("n_items"),
        count_distinct("source_file").alias("n_source_files"),
    )
