"""Data quality checks for duplicate, revised, late-arriving and already loaded receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from tillroll.functions.columns import sum_or_zero
from tillroll.functions.dates import (
    truncate_to_day,
    truncate_to_month,
    purchase_time,
    seconds_between,
)
from tillroll.functions.fiscal import normalize_access_key
from tillroll.functions.text import all_not_null
from tillroll.operators.lines import BASKET_KEYS, line_content, line_count
from tillroll.operators.ordered import add_window_columns
from tillroll.operators.quantiles import percentile, rank_and_group_histogram
from tillroll.operators.skew import lookup_join
from tillroll.operators.versions import ARRIVAL_ORDER, arrival_sort_key
from tillroll.sources.scratch import materialize
from tillroll.sources.splits import repartition_small_scan
from tillroll.sources.tables import read_table, read_tables


def find_duplicates_by_content(receipts: DataFrame) -> DataFrame:
    """Return duplicate receipts, each with its group's size and earliest receipt ID.

    Duplicates have the same store, raw purchase date and line items, ignoring line order.
    Only a SHA-256 digest of the content is shuffled, never the line items.
    """
    sorted_lines = sort_array(transform("purchase", line_content))
    content = to_json(struct("store", "purchase_date", sorted_lines.alias("lines")))
    digest = unhex(sha2(content, 256)).alias("digest")
    digests = materialize(
        receipts.where(size("purchase") > 0).select(*ARRIVAL_ORDER, digest)
    )
    groups = digests.groupBy("digest").agg(
        min_by("receipt_id", arrival_sort_key()).alias("kept_id"),
        count("*").alias("group_size"),
    )
    duplicates = lookup_join(digests, groups.where(col("group_size") > 1), ["digest"])
    return duplicates.select("receipt_id", "kept_id", "group_size")


def get_revisions(receipts: DataFrame) -> DataFrame:
    """Return each redelivery of an access key with its ``version_no`` and ``previous_id``."""
    headers = receipts.select(
        normalize_access_key("access_key").alias("access_key"), *ARRIVAL_ORDER
    )
    versions = add_window_columns(
        headers.where(all_not_null("access_key")),
        ["access_key"],
        ARRIVAL_ORDER,
        running={"version_no": lit(1)},
        previous={"previous_id": col("receipt_id")},
    )
    revisions = versions.where(col("version_no") > 1)
    return revisions.select("receipt_id", "access_key", "version_no", "previous_id")


def count_revision_changes(receipts: DataFrame) -> DataFrame:
    """Count the lines each revision kept, added and removed; duplicate lines count separately."""
    revisions = get_revisions(receipts)
    diff_sides = revisions.select(
        struct(*revisions.columns).alias("step"),
        posexplode(array("previous_id", "receipt_id")).alias("side", "receipt_id"),
    )
    joined = lookup_join(
        receipts.select("receipt_id", "purchase"), diff_sides, ["receipt_id"]
    )
    lines = joined.select(
        "step", "side", posexplode_outer("purchase").alias("place", "item")
    )
    line_counts = lines.groupBy("step", line_content(col("item")).alias("line")).agg(
        count_if(all_not_null("place") & (col("side") == 0)).alias("before"),
        count_if(all_not_null("place") & (col("side") == 1)).alias("after"),
    )
    n_unchanged = least("before", "after")
    changes = line_counts.groupBy("step").agg(
        F.sum(n_unchanged).alias("n_kept"),
        F.sum(col("after") - n_unchanged).alias("n_added"),
        F.sum(col("before") - n_unchanged).alias("n_removed"),
    )
    return changes.select("step.*", "n_kept", "n_added", "n_removed")


def reconcile(receipts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compare the line count of each basket's latest delivery with its line count in Silver."""
    parsed = receipts.withColumn("purchased_at", purchase_time("purchase_date"))
    delivery = struct(*ARRIVAL_ORDER, line_count().alias("bronze_lines"))
    latest = (
        parsed.where(all_not_null(*BASKET_KEYS))
        .groupBy(*BASKET_KEYS)
        .agg(F.max(delivery).alias("last"))
    )
    silver_counts = purchases.groupBy(*BASKET_KEYS).agg(
        count("*").alias("silver_lines")
    )
    joined = latest.join(silver_counts, list(BASKET_KEYS), "left").fillna(
        {"silver_lines": 0}
    )

    n_bronze = col("last.bronze_lines")
    n_silver = col("silver_lines")
    status = (
        when(n_silver == n_bronze, "equal")
        .when(n_silver == 0, "missing")
        .when(n_silver < n_bronze, "partial")
        .otherwise("excess")
    )
    return joined.select(
        *BASKET_KEYS, "last.receipt_id", n_bronze, n_silver, status.alias("status")
    )


def compute_daily_ingestion_lag(receipts: DataFrame) -> DataFrame:
    """Compute exact percentiles of purchase-to-landing lag, in seconds, per landing date."""
    delays = receipts.withColumn("purchased_at", purchase_time("purchase_date")).select(
        truncate_to_day("landed_at").alias("landing_date"),
        floor(seconds_between("purchased_at", "landed_at"))
        .cast("bigint")
        .alias("delay"),
        (truncate_to_month("purchased_at") < truncate_to_month("landed_at")).alias(
            "from_earlier_month"
        ),
    )
    histogram = delays.groupBy("landing_date", "delay").agg(
        count("*").alias("n"),
        count("delay").alias("n_dated"),
        count_if("from_earlier_month").alias("n_earlier_month"),
    )
    return rank_and_group_histogram(
        histogram, ["landing_date"], ["delay"], "n_dated"
    ).agg(
        F.sum("n").alias("n_receipts"),
        F.sum(col("n") - col("n_dated")).alias("n_undated"),
        sum_or_zero(when(col("delay") < 0, col("n"))).alias("n_early"),
        F.sum("n_earlier_month").alias("n_earlier_month"),
        percentile("delay", 50).alias("median_delay"),
        percentile("delay", 95).alias("p95_delay"),
        F.max("delay").alias("max_delay"),
    )


def duplicate_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate receipts, matched by content rather than by key."""
    return find_duplicates_by_content(
        repartition_small_scan(read_table(spark, data_dir, "receipts"), "receipt_id")
    )


def receipt_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line changes between consecutive deliveries of each fiscal access key."""
    return count_revision_changes(read_table(spark, data_dir, "receipts"))


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each receipt is missing, partial, complete or has excess rows in Silver."""
    return reconcile(*read_tables(spark, data_dir, "receipts", "purchases"))


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag, which determines the lookback window a refresh needs."""
    return compute_daily_ingestion_lag(read_table(spark, data_dir, "receipts"))
