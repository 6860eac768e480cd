"""Upsert deliveries into a Silver table, keeping the latest version of each receipt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, date_format, isnull, substring, when

from tillroll.functions.dates import truncate_to_day
from tillroll.functions.fiscal import normalize_access_key
from tillroll.operators.lines import clean_lines
from tillroll.operators.skew import lookup_join
from tillroll.operators.versions import arrival_sort_key, receipt_dedup_key
from tillroll.operators.waves import split_into_waves
from tillroll.sources.datasets import read_parquet, replace_partitions
from tillroll.sources.folders import new_replay_path
from tillroll.sources.scratch import MaterializedTable, store
from tillroll.sources.tables import SCHEMAS, read_table

_TABLE_SCHEMA = (
    f"receipt_id bigint, line_no int, access_key string, {SCHEMAS['purchases']}, "
    "landed_at timestamp_ntz, issue_month string"
)


def merge_deliveries(deliveries: DataFrame, table_path: str) -> None:
    """Idempotently upsert a batch of deliveries into the table; batches may arrive in any order.

    All versions of a receipt share a partition value, and only affected partitions are rewritten.
    A version with no lines is stored as a tombstone with ``line_no`` 0, so a late-arriving older
    version cannot replace it.
    """
    target = read_parquet(deliveries.sparkSession, table_path, _TABLE_SCHEMA)
    normalized = deliveries.withColumn("access_key", normalize_access_key("access_key"))
    source = normalized.withColumn("issue_month", _issue_month())
    changes = _detect_changes(target, source)
    if changes.n_rows == 0:
        return

    upsert_ids = changes.select(col("winner").alias("receipt_id"))
    superseded_ids = changes.select(col("loser").alias("receipt_id"))
    affected = target.where(col("issue_month").isin(changes.metrics["months"]))
    retained = lookup_join(affected, superseded_ids, ["receipt_id"], "left_anti")
    upserts = lookup_join(source, upsert_ids, ["receipt_id"], "left_semi")
    lines = clean_lines(
        upserts.hint("rebalance", "issue_month"), *target.columns, keep_empty=True
    )
    replace_partitions(retained.unionByName(lines), table_path, ["issue_month"])


def read_merged_lines(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the line items of a table maintained by ``merge_deliveries``."""
    lines = read_parquet(spark, table_path, _TABLE_SCHEMA).where(col("line_no") > 0)
    return lines.drop("landed_at", "issue_month")


def silver_upsert_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries in batches, so that a corrected receipt replaces its previous lines."""
    table_path = new_replay_path(spark, "merged-receipts")
    for batch in split_into_waves(read_table(spark, data_dir, "receipts"), n_waves=2):
        merge_deliveries(batch, table_path)
    return read_merged_lines(spark, table_path)


def _detect_changes(target: DataFrame, source: DataFrame) -> MaterializedTable:
    """Find new or updated receipts and the versions they supersede, using only header fields."""
    months = [
        row.issue_month for row in source.select("issue_month").distinct().collect()
    ]
    target_headers = target.where(
        col("issue_month").isin(months) & (col("line_no") <= 1)
    )

    def select_versions(df: DataFrame, alias: str) -> DataFrame:
        merge_key = receipt_dedup_key().alias("identity")
        return df.select(merge_key, "issue_month", arrival_sort_key().alias(alias))

    latest = (
        select_versions(target_headers, "held")
        .unionByName(select_versions(source, "offered"), allowMissingColumns=True)
        .groupBy("identity", "issue_month")
        .agg(F.max("held").alias("held"), F.max("offered").alias("offered"))
    )
    changes = latest.where(isnull("held") | (col("offered") > col("held"))).select(
        "issue_month",
        col("offered.receipt_id").alias("winner"),
        col("held.receipt_id").alias("loser"),
    )
    return store(changes, months=collect_set("issue_month"))


def _issue_month() -> Column:
    """Return one of 1,201 partition values: ``yyMM`` from access key digits 3-6, else ``other``.

    A receipt without an access key has only one version and is partitioned by its landing month.
    """
    key_month = substring("access_key", 3, 4)
    return (
        when(isnull("access_key"), date_format(truncate_to_day("landed_at"), "yyMM"))
        .when(key_month.rlike(r"\A[0-9]{2}(0[1-9]|1[0-2])\z"), key_month)
        .otherwise("other")
    )
