"""Test the on-disk output of load and publish jobs, including reruns and interrupted writes."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, xxhash64

from tests.compare import assert_same_rows, to_tuples
from tillroll.jobs import all_jobs
from tillroll.plans.gold import monthly, star
from tillroll.plans.silver import sync
from tillroll.sources.datasets import replace_partitions
from tillroll.sources.tables import SCHEMAS, inline_table, read_table


@pytest.fixture
def published(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def purchase(description: str, month: int, total: float) -> tuple:
    return "1", description, 1.0, "UN", total, total, "SOL", datetime(2024, month, 9)


def test_filter_lookup_matches_equivalent_sql(spark, small_dir):
    result_df = all_jobs()["bronze_filter_lookup"](spark, small_dir)
    sql_df = spark.sql(
        "SELECT * FROM PURCHASES, FILTERS "
        "WHERE DS_ITEM ILIKE '%' || item || '%' AND STORE ILIKE '%' || loja || '%'"
    )
    assert not result_df.isEmpty()
    assert_same_rows(sql_df, result_df)


def test_star_schema_retries_with_new_seed_on_key_collision(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        star, "_row_key", lambda columns, seed: xxhash64(*columns) * min(seed, 1)
    )
    rows = [purchase("A", 1, 1.0), purchase("B", 1, 1.0)]
    star_schema = star.publish_star(
        inline_table(spark, rows, SCHEMAS["purchases"]), str(tmp_path)
    )
    assert_same_rows(star_schema.joined().drop("store_key", "product_key"), rows)


def test_monthly_refresh_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def create_purchases_df(*rows):
        return inline_table(spark, rows, SCHEMAS["purchases"])

    path = str(tmp_path)
    monthly.build_monthly_totals(
        create_purchases_df(purchase("A", 1, 1.0), purchase("A", 2, 0.004)), path
    )
    files_before = list_data_files(tmp_path)
    for _ in range(2):
        monthly.add_to_monthly_totals(
            create_purchases_df(purchase("A", 2, 0.004)), path, batch_id=1
        )
    assert files_before & list_data_files(tmp_path) == list_data_files(
        tmp_path / "month=2024-01"
    )
    expected = [
        (date(2024, 1, 1), "SOL", 1, 1.0, False),
        (date(2024, 2, 1), "SOL", 2, 0.01, True),
    ]
    assert_same_rows(monthly.read_monthly_totals(spark, path), expected)


def test_folder_sync_applies_changes_and_recovers_from_partial_write(
    spark, monkeypatch, tmp_path
):
    bronze_dir = tmp_path / "bronze"
    silver_dir = str(tmp_path / "silver")

    def write_receipt_file(name: str, n_items: int, day: int) -> None:
        (bronze_dir / name).write_text(json.dumps({"purchase": [None] * n_items}))
        os.utime(bronze_dir / name, (0, day * 86_400))

    def run_sync() -> tuple[dict, Counter]:
        changes = dict(to_tuples(sync.sync_folder(spark, str(bronze_dir), silver_dir)))
        return changes, Counter(
            row[0] for row in to_tuples(sync.read_synced_lines(spark, silver_dir))
        )

    bronze_dir.mkdir()
    write_receipt_file("nota [1] ã%20:*.json", 2, day=1)
    write_receipt_file("_hidden", 3, day=1)
    write_receipt_file("gone.gz", 1, day=2)
    assert run_sync()[1] == {"nota [1] ã%20:*.json": 2, "_hidden": 3, "gone.gz": 1}

    (bronze_dir / "gone.gz").unlink()
    write_receipt_file("_hidden", 1, day=3)
    write_receipt_file("new", 4, day=3)

    def simulate_partial_write(df, *args):
        replace_partitions(df.where(col("day") == date(1970, 1, 4)), *args)

    with monkeypatch.context() as patch:
        patch.setattr(sync, "replace_partitions", simulate_partial_write)
        changes, _ = run_sync()
    assert sorted(changes.values()) == ["added", "deleted", "overwritten", "unchanged"]
    assert run_sync()[1] == {"nota [1] ã%20:*.json": 2, "_hidden": 1, "new": 4}

    files_before = list_data_files(tmp_path / "silver")
    assert set(run_sync()[0].values()) == {"unchanged"}
    with pytest.raises(FileNotFoundError):
        sync.sync_folder(spark, str(tmp_path / "typo"), silver_dir)
    assert list_data_files(tmp_path / "silver") == files_before
