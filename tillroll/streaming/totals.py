"""Aggregate tables that are updated incrementally as receipts arrive.

State is a few rows per calendar day regardless of data volume, so no watermark is needed and no
receipt is ever dropped because of a batch boundary.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.amounts import units_to_amount, to_money_units
from tillroll.functions.dates import truncate_to_day, purchase_time, seconds_between
from tillroll.functions.text import is_blank
from tillroll.operators.classify import with_food_type
from tillroll.operators.lines import clean_lines, line_count
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_table, read_tables
from tillroll.streaming.runner import StreamWorkspace, replay_deliveries
from tillroll.streaming.sinks import UpsertTable, write_batch

DAILY_SPEND_SCHEMA = (
    "purchase_day date, food_type string, n_lines bigint, units double, spend double"
)
HEALTH_SCHEMA = (
    "window_start timestamp_ntz, n_receipts bigint, n_without_items bigint, "
    "n_without_key bigint, n_bad_date bigint"
)


def get_daily_spend_table(home: StreamWorkspace) -> UpsertTable:
    """Return the table maintained by ``start_daily_spend``; ``units`` is the unrounded spend."""
    return UpsertTable(
        home.path("daily_spend"), DAILY_SPEND_SCHEMA, ("purchase_day", "food_type")
    )


def start_daily_spend(
    deliveries: DataFrame,
    home: StreamWorkspace,
    keywords: DataFrame,
    max_delay_hours: int = 168,
) -> list[StreamingQuery]:
    """Maintain ``daily_spend`` per food type and append excluded receipts to ``set_aside``.

    A receipt is included if it arrived between 0 and ``max_delay_hours`` hours after the purchase.
    """
    delay_seconds = seconds_between(purchase_time("purchase_date"), "landed_at")
    is_on_time = coalesce(delay_seconds.between(0, max_delay_hours * 3600), lit(False))
    table = get_daily_spend_table(home)

    def aggregate_spend(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_lines", "units"))
        return (
            df.groupBy(*table.keys)
            .agg(*sums)
            .withColumn("spend", units_to_amount("units"))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df.where(~is_on_time), home.path("set_aside"), batch_id)
        lines = clean_lines(
            batch_df.where(is_on_time), "purchased_at", "ds_item", "vl_total"
        )
        line_spend = with_food_type(lines, keywords).select(
            truncate_to_day("purchased_at").alias("purchase_day"),
            "food_type",
            lit(1).alias("n_lines"),
            to_money_units("vl_total").alias("units"),
        )
        batch_totals = materialize(aggregate_spend(line_spend))
        table.upsert(
            aggregate_spend(
                batch_totals.unionByName(table.before(batch_id, batch_totals))
            ),
            batch_id,
        )

    return [home.each_batch(deliveries, process_batch, "daily_spend")]


def start_landing_health(
    deliveries: DataFrame, home: StreamWorkspace
) -> list[StreamingQuery]:
    """Maintain volume and data quality counts in ``health``.

    Counts cover 24-hour windows that slide every 6 hours.
    """
    counts = deliveries.groupBy(window("landed_at", "24 hours", "6 hours")).agg(
        count("*").alias("n_receipts"),
        count_if(line_count() == 0).alias("n_without_items"),
        count_if(is_blank("access_key")).alias("n_without_key"),
        count_if(purchase_time("purchase_date").isNull()).alias("n_bad_date"),
    )
    metrics = counts.withColumn("window_start", col("window.start")).drop("window")
    return [home.keep_current(metrics, "health")]


def stream_daily_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the deliveries as a stream and return the final daily spend per food type."""
    receipts, keywords = read_tables(spark, data_dir, "receipts", "food_keywords")
    start_job = partial(start_daily_spend, keywords=keywords)
    workspace = replay_deliveries(receipts, "daily-spend", start_job)
    return get_daily_spend_table(workspace).read(spark).drop("units")


def stream_landing_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the deliveries as a stream and return volume and data quality metrics per window."""
    receipts = read_table(spark, data_dir, "receipts")
    return replay_deliveries(receipts, "health", start_landing_health).read(
        "health", HEALTH_SCHEMA
    )
