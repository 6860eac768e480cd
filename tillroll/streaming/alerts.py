"""Streaming alerts on incoming receipts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.amounts import is_positive
from tillroll.functions.text import all_non_empty
from tillroll.operators.filters import Filters, filter_list, match_filters
from tillroll.operators.lines import (
    PRODUCT_STORE_KEYS,
    STORE_PRODUCT_KEYS,
    clean_lines,
    flatten_receipts,
)
from tillroll.operators.ordered import add_window_columns
from tillroll.operators.versions import ARRIVAL_ORDER
from tillroll.sources.scratch import cached
from tillroll.sources.tables import read_table, read_tables
from tillroll.streaming.runner import StreamWorkspace, replay_deliveries
from tillroll.streaming.sinks import UpsertTable, write_batch

FILTER_ALERTS_SCHEMA = (
    "receipt_id bigint, line_no int, filter_id bigint, ds_item string, store string, "
    "vl_unit string, landed_at timestamp_ntz"
)
PRICE_JUMPS_SCHEMA = (
    "receipt_id bigint, cd_item string, store string, price double, previous_id bigint, "
    "previous_price double"
)
_LAST_PRICES_SCHEMA = "store string, cd_item string, receipt_id bigint, price double"


def start_filter_alerts(
    deliveries: DataFrame, home: StreamWorkspace, filters: Filters
) -> list[StreamingQuery]:
    """Append a row to ``filter_alerts`` for each match between an incoming line and a filter."""
    resolved_filters = filter_list(home.spark, filters)

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        matches = match_filters(batch_df, resolved_filters).drop("item", "loja")
        write_batch(matches, home.path("filter_alerts"), batch_id)

    lines = flatten_receipts(
        deliveries, *ARRIVAL_ORDER, "line_no", "ds_item", "store", "vl_unit"
    )
    return [home.each_batch(lines, write_alerts, "filter_alerts")]


def start_price_jump_alerts(
    deliveries: DataFrame, home: StreamWorkspace, factor: float = 1.25
) -> list[StreamingQuery]:
    """Append to ``price_jumps`` each price above ``factor`` times the previous one by arrival.

    Prices must also be compared in order within a batch, and a per-key stateful function would
    process a hot key in a single task. Instead, each batch is unioned with the last known prices
    of its store products, and every price is compared with the preceding one.
    """
    last_prices = UpsertTable(
        home.path("last_prices"), _LAST_PRICES_SCHEMA, STORE_PRODUCT_KEYS
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        new_prices = lines.groupBy(*STORE_PRODUCT_KEYS, *ARRIVAL_ORDER).agg(
            F.min("vl_unit").alias("price")
        )
        # Stored prices get a null landed_at, so they sort before this batch's prices.
        stored_prices = last_prices.before(batch_id, new_prices)
        with cached(
            new_prices.unionByName(stored_prices, allowMissingColumns=True)
        ) as prices:
            write_batch(
                _detect_price_jumps(prices, factor), home.path("price_jumps"), batch_id
            )
            latest_record = F.max(struct(*ARRIVAL_ORDER, "price")).alias("last")
            updates = (
                prices.groupBy(*PRODUCT_STORE_KEYS)
                .agg(latest_record)
                .select(*STORE_PRODUCT_KEYS, "last.*")
            )
            last_prices.upsert(updates.drop("landed_at"), batch_id)

    all_lines = clean_lines(deliveries, *ARRIVAL_ORDER, *STORE_PRODUCT_KEYS, "vl_unit")
    valid_lines = all_lines.where(
        all_non_empty(*STORE_PRODUCT_KEYS) & is_positive("vl_unit")
    )
    return [home.each_batch(valid_lines, process_batch, "price_jumps")]


def stream_filter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the deliveries as a stream and return an alert for each filter match."""
    receipts, filters = read_tables(spark, data_dir, "receipts", "item_filters")
    start_job = partial(start_filter_alerts, filters=filters)
    return replay_deliveries(receipts, "filter-alerts", start_job).read(
        "filter_alerts", FILTER_ALERTS_SCHEMA
    )


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the deliveries as a stream and return price increases of more than 25%."""
    receipts = read_table(spark, data_dir, "receipts")
    workspace = replay_deliveries(receipts, "price-jumps", start_price_jump_alerts)
    return workspace.read("price_jumps", PRICE_JUMPS_SCHEMA)


def _detect_price_jumps(prices: DataFrame, factor: float) -> DataFrame:
    lag_columns = {"earlier": struct("receipt_id", "price")}
    with_previous = add_window_columns(
        prices, PRODUCT_STORE_KEYS, ARRIVAL_ORDER, previous=lag_columns
    )
    return with_previous.where(col("price") > factor * col("earlier.price")).select(
        "receipt_id",
        *STORE_PRODUCT_KEYS,
        "price",
        col("earlier.receipt_id").alias("previous_id"),
        col("earlier.price").alias("previous_price"),
    )
