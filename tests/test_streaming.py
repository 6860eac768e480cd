"""Test micro-batch splitting, snapshot reads and session configuration for streaming jobs."""

from __future__ import annotations
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, run_duckdb_sql, to_tuples
from tillroll.operators.waves import split_into_waves
from tillroll.session import clone_session_with_defaults
from tillroll.sources.tables import read_table
from tillroll.sql_forms import get_sql_query
from tillroll.streaming import prices, runner, sinks, totals


def expected(job, data_dir: str):
    return run_duckdb_sql(get_sql_query(job.__name__), data_dir)


def test_batches_contain_each_delivery_once_in_arrival_order(spark, small_dir):
    receipts_df = read_table(spark, small_dir, "receipts").select(
        "landed_at", "receipt_id"
    )
    batches = [
        sorted(to_tuples(batch_df)) for batch_df in split_into_waves(receipts_df, 4)
    ]
    assert all(batches) and sum(batches, []) == sorted(to_tuples(receipts_df))


def test_price_table_reads_from_latest_snapshot(spark, monkeypatch, small_dir):
    monkeypatch.setattr(sinks, "BATCHES_PER_SNAPSHOT", 2)
    receipts_df = read_table(spark, small_dir, "receipts")
    workspace = runner.replay_deliveries(
        receipts_df, "prices", prices.start_latest_prices, n_waves=6
    )
    prices_dir = Path(workspace.path("prices").removeprefix("file:"))
    assert {path.name for path in prices_dir.iterdir()} == {
        f"batch={n}" for n in range(2, 6)
    }
    for stale_file in prices_dir.glob("batch=[23]/part-*"):
        stale_file.write_text("made unreadable for the test")
    prices_df = prices.get_price_table(workspace).read(spark)
    assert_same_rows(prices_df, expected(prices.stream_latest_prices, small_dir))


def test_cloned_session_preserves_caller_config(spark, configure):
    configured_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.files.maxPartitionNum"
    configure(configured_key, 5)
    cloned_session = clone_session_with_defaults(
        spark, {configured_key: "7", unset_key: "9"}
    )
    assert (
        cloned_session.conf.get(configured_key),
        cloned_session.conf.get(unset_key),
    ) == ("5", "9")
    assert spark.conf.get(unset_key, None) is None
