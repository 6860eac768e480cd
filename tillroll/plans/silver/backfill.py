"""Backfill a Parquet Silver table that has no receipt key from the delivered receipts.

The table has the eight Silver columns and is partitioned by month. Partitions are overwritten in
full and each basket belongs to a single partition, so a basket is never partially replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, isnull, lit, struct, when

from tillroll.functions.dates import format_month, purchase_time
from tillroll.functions.text import all_not_null
from tillroll.operators.lines import (
    BASKET_KEYS,
    SILVER_COLUMNS,
    clean_lines,
    line_count,
)
from tillroll.operators.skew import lookup_join
from tillroll.operators.versions import ARRIVAL_ORDER
from tillroll.session import clone_session_with_defaults
from tillroll.sources.datasets import read_parquet, replace_parquet, replace_partitions
from tillroll.sources.folders import new_replay_path
from tillroll.sources.scratch import MaterializedTable, store
from tillroll.sources.tables import SCHEMAS, read_table

_SCHEMA = f"{SCHEMAS['purchases']}, month string"
# Each write task sorts its rows by month; splits of this size keep that sort in memory.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


def write_by_month(purchases: DataFrame, table_path: str) -> None:
    """Overwrite the table, partitioned by month. Each task writes one file per month."""
    replace_parquet(
        purchases.withColumn("month", _month_partition()), table_path, ["month"]
    )


def backfill_baskets(
    receipts: DataFrame, table_path: str, audit_path: str, quarantine_path: str
) -> DataFrame:
    """Reload each basket from its latest delivery, unless the line counts already match.

    Removed rows are first appended to ``audit_path``. Receipts with no store, purchase time or
    lines overwrite ``quarantine_path``. Only affected month partitions are rewritten. Returns the
    full table with each row's ``origin``: kept, added or replaced.
    """
    spark = receipts.sparkSession
    is_valid = all_not_null("store", purchase_time("purchase_date")) & (
        line_count() > 0
    )
    replace_parquet(receipts.where(~is_valid), quarantine_path)
    silver = read_parquet(spark, table_path, _SCHEMA)
    mismatches = _find_mismatched_baskets(receipts.where(is_valid), silver)
    # Added baskets have no rows to remove, so only look up the replaced baskets in Silver.
    replaced = store(
        mismatches.frame.where(col("origin") == "replaced").drop("receipt_id")
    )

    if mismatches.n_rows:
        small_split_scan = read_parquet(
            clone_session_with_defaults(spark, _SMALL_SPLIT_SETTINGS),
            table_path,
            _SCHEMA,
        )
        affected = small_split_scan.where(
            col("month").isin(mismatches.metrics["months"])
        )
        removed = lookup_join(affected, replaced, BASKET_KEYS, "left_semi").select(
            *SILVER_COLUMNS
        )
        removed.write.mode("append").parquet(audit_path)
        # Retained rows are read from month partitions, so writing them by month needs no shuffle.
        retained = lookup_join(affected, replaced, BASKET_KEYS, "left_anti").select(
            *silver.columns
        )
        backfill_ids = mismatches.frame.select("receipt_id")
        new_lines = clean_lines(
            lookup_join(receipts, backfill_ids, ["receipt_id"], "left_semi")
        )
        replace_partitions(
            retained.union(_rebalance_by_month(new_lines)), table_path, ["month"]
        )
        silver = read_parquet(spark, table_path, _SCHEMA)

    has_inserts = col("month").isin(mismatches.metrics["added_months"]).eqNullSafe(True)
    labeled = lookup_join(
        silver.where(has_inserts),
        mismatches.select(*BASKET_KEYS, "origin"),
        BASKET_KEYS,
        "left",
    )
    labeled = labeled.unionByName(
        lookup_join(silver.where(~has_inserts), replaced, BASKET_KEYS, "left")
    )
    return labeled.fillna({"origin": "kept"}).select(*SILVER_COLUMNS, "origin")


def silver_backfill_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of Silver, adding missing baskets and replacing partial or duplicated ones."""
    purchases = read_table(
        clone_session_with_defaults(spark, _SMALL_SPLIT_SETTINGS), data_dir, "purchases"
    )
    receipts = read_table(spark, data_dir, "receipts")
    root = new_replay_path(spark, "backfill")
    write_by_month(purchases, f"{root}/silver")
    return backfill_baskets(
        receipts, f"{root}/silver", f"{root}/removed", f"{root}/set_aside"
    )


def _find_mismatched_baskets(
    receipts: DataFrame, silver: DataFrame
) -> MaterializedTable:
    """Return baskets whose line count differs between the latest delivery and Silver."""
    delivery = struct(*ARRIVAL_ORDER, line_count().alias("n_lines"))
    parsed = receipts.withColumn("purchased_at", purchase_time("purchase_date"))
    latest = parsed.groupBy(*BASKET_KEYS).agg(F.max(delivery).alias("last"))
    joined = latest.join(
        silver.groupBy(*BASKET_KEYS).count(), list(BASKET_KEYS), "left"
    )
    origin = when(isnull("count"), "added").otherwise("replaced").alias("origin")
    mismatches = joined.where(~col("count").eqNullSafe(col("last.n_lines")))
    baskets = mismatches.select(*BASKET_KEYS, "last.receipt_id", origin)
    added_months = collect_set(when(col("origin") == "added", _month_partition()))
    return store(
        baskets, months=collect_set(_month_partition()), added_months=added_months
    )


def _month_partition() -> Column:
    return coalesce(format_month("purchased_at"), lit("unknown"))


def _rebalance_by_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("month", _month_partition()).hint("rebalance", "month")
