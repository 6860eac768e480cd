"""Incrementally maintained table of the latest price per store and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.amounts import is_positive
from tillroll.functions.text import all_non_empty, all_not_null
from tillroll.operators.lines import PRODUCT_STORE_KEYS, STORE_PRODUCT_KEYS, clean_lines
from tillroll.operators.versions import ARRIVAL_ORDER
from tillroll.sources.tables import read_table
from tillroll.streaming.runner import StreamWorkspace, replay_deliveries
from tillroll.streaming.sinks import UpsertTable

LATEST_PRICES_SCHEMA = (
    "store string, cd_item string, price double, purchased_at timestamp_ntz, receipt_id bigint, "
    "n_observations bigint"
)


def get_price_table(home: StreamWorkspace) -> UpsertTable:
    """Return the table that ``start_latest_prices`` maintains in the workspace."""
    return UpsertTable(home.path("prices"), LATEST_PRICES_SCHEMA, STORE_PRODUCT_KEYS)


def start_latest_prices(
    deliveries: DataFrame, home: StreamWorkspace
) -> list[StreamingQuery]:
    """Upsert the latest price of every store product with a valid price in each batch.

    Prices are ordered by purchase time, so a late-arriving receipt increases the observation count
    but does not overwrite a newer price.
    """
    observation_columns = ["purchased_at", *ARRIVAL_ORDER, "line_no", "vl_unit"]
    lines = clean_lines(deliveries, *STORE_PRODUCT_KEYS, *observation_columns)
    is_valid = (
        all_non_empty(*STORE_PRODUCT_KEYS)
        & all_not_null("purchased_at")
        & is_positive("vl_unit")
    )
    latest_prices = (
        lines.where(is_valid)
        .groupBy(*PRODUCT_STORE_KEYS)
        .agg(
            F.max(struct(*observation_columns)).alias("last"),
            count("*").alias("n_observations"),
        )
        .select(
            *STORE_PRODUCT_KEYS,
            col("last.vl_unit").alias("price"),
            "last.purchased_at",
            "last.receipt_id",
            "n_observations",
        )
    )
    writer = latest_prices.writeStream.outputMode("update").foreachBatch(
        get_price_table(home).upsert
    )
    return [home.start(writer, "prices")]


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the deliveries as a stream and return the final price table."""
    receipts = read_table(spark, data_dir, "receipts")
    workspace = replay_deliveries(receipts, "latest-prices", start_latest_prices)
    return get_price_table(workspace).read(spark)
