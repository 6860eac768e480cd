"""Incrementally sync a Parquet Silver table from a Bronze directory with any layout or file names.

The table stores each file's line items plus a metadata row with its size and modification time.
Both go in the partition for the file's modification date, and partitions are overwritten in full.
Metadata and line items therefore stay consistent if a sync is interrupted, and a sync rewrites
only the partitions of added, modified or deleted files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    date_from_unix_date,
    explode,
    isnull,
    struct,
    when,
)

from tillroll.operators.lines import SILVER_COLUMNS, clean_lines
from tillroll.operators.skew import lookup_join
from tillroll.sources.bronze import parse_receipts
from tillroll.sources.datasets import read_parquet, replace_partitions
from tillroll.sources.folders import require_folder, scratch_scope
from tillroll.sources.landing import list_files, read_files
from tillroll.sources.scratch import MaterializedTable, materialize, store
from tillroll.sources.tables import SCHEMAS, inline_table

_SCHEMA = (
    f"source_file string, {SCHEMAS['purchases']}, "
    "version struct<size:bigint,modified_ns:bigint>, day date"
)


def sync_folder(spark: SparkSession, bronze: str, silver: str) -> DataFrame:
    """Update the table to match a full load of the directory, reading only new and changed files.

    Returns each ``source_file``, relative to the directory, with its ``change``: added, overwritten,
    deleted or unchanged. Raises if the directory is missing, leaving the table unchanged.
    """
    require_folder(spark, bronze)
    files = materialize(_detect_file_changes(spark, bronze, silver))
    with scratch_scope(spark):
        changes = files.where(col("change") != "unchanged")
        days = changes.select(explode(concat(array("day"), "old_days")).alias("day"))
        affected_days = [row.day for row in days.dropna().distinct().collect()]
        if affected_days:
            versions = store(changes.select("source_file", "version", "day"))
            _rewrite_partitions(versions, affected_days, bronze, silver)
    return files.select("source_file", "change")


def read_synced_lines(spark: SparkSession, silver: str) -> DataFrame:
    """Read the table's line items, each with its ``source_file``."""
    rows = read_parquet(spark, silver, _SCHEMA)
    lines = rows.where(col("source_file").isNotNull() & col("version").isNull())
    return lines.select("source_file", *SILVER_COLUMNS)


def _detect_file_changes(spark: SparkSession, bronze: str, silver: str) -> DataFrame:
    source_files = list_files(spark, bronze, hidden=True).select(
        col("path").alias("source_file"),
        struct("size", "modified_ns").alias("version"),
        date_from_unix_date(
            (col("modified_ns") / (86_400 * 10**9)).cast("int")
        ).alias("day"),
    )
    # A sync interrupted between two day partitions can leave a file's metadata in both.
    metadata = read_parquet(spark, silver, _SCHEMA).where(col("version").isNotNull())
    synced_files = metadata.groupBy("source_file").agg(
        collect_list("version").alias("old_versions"),
        collect_list("day").alias("old_days"),
    )
    change_type = (
        when(isnull("old_versions"), "added")
        .when(isnull("version"), "deleted")
        .when(col("old_versions") == array("version"), "unchanged")
        .otherwise("overwritten")
    )
    joined = source_files.join(synced_files, "source_file", "full")
    return joined.withColumns(
        {"change": change_type, "old_days": coalesce("old_days", array())}
    )


def _rewrite_partitions(
    changes: MaterializedTable, days: list, bronze: str, silver: str
) -> None:
    spark = changes.frame.sparkSession
    existing = read_parquet(spark, silver, _SCHEMA).where(col("day").isin(days))
    retained = lookup_join(
        existing.dropna(subset="source_file"), changes, ["source_file"], "left_anti"
    )

    metadata = changes.frame.where(col("version").isNotNull())
    receipts = parse_receipts(
        read_files(metadata.withColumnRenamed("source_file", "path"), bronze)
    )
    lines = materialize(clean_lines(receipts, "source_file", *SILVER_COLUMNS))
    lines_with_day = lookup_join(
        lines, changes.select("source_file", "day"), ["source_file"]
    )
    # A placeholder row forces Spark to overwrite a partition that would otherwise be empty.
    rows = inline_table(spark, zip(days), "day date")
    for df in (retained, metadata, lines_with_day):
        rows = rows.unionByName(df, allowMissingColumns=True)
    replace_partitions(rows.hint("rebalance", "day"), silver, ["day"])
