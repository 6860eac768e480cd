"""Tests for a backfill whose new baskets exceed the broadcast threshold."""

from __future__ import annotations

from datetime import datetime

from tests.compare import assert_same_rows
from tillroll.operators import skew
from tillroll.plans.silver import backfill
from tillroll.sources.tables import SCHEMAS, inline_table


def test_backfill_does_not_shuffle_unaffected_months(
    spark, monkeypatch, configure, tmp_path
):
    shuffled_row_counts = []
    original_find_hot_keys = skew.find_hot_keys

    def find_hot_keys_spy(df, keys):
        shuffled_row_counts.append(df.count())
        return original_find_hot_keys(df, keys)

    monkeypatch.setattr(skew, "find_hot_keys", find_hot_keys_spy)
    configure(skew.BROADCAST_SETTING, 1000)
    # Synthetic line items and receipts.
    may = datetime(2024, 5, 1)
    line_items = [
        ("1", "leite", 1.0, "UN", 2.0, 2.0, f"shop {n}", may) for n in range(1000)
    ]
    line_items.append((None,) * 8)
    baskets = [
        ("shop 0", "01/05/2024"),
        *((f"shop {n}", "01/06/2024") for n in range(100)),
    ]
    receipts = [
        (n, may, store, None, None, None, f"{day} 00:00:00", None, [{"un": "UN"}] * 2)
        for n, (store, day) in enumerate(baskets)
    ]
    paths = [str(tmp_path / name) for name in ("silver", "removed", "set_aside")]
    backfill.write_by_month(
        inline_table(spark, line_items, SCHEMAS["purchases"]), paths[0]
    )
    backfilled_df = backfill.backfill_baskets(
        inline_table(spark, receipts, SCHEMAS["receipts"]), *paths
    )
    expected = [("kept", 1000), ("replaced", 2), ("added", 200)]
    assert_same_rows(backfilled_df.groupBy("origin").count(), expected)
    assert sum(shuffled_row_counts) == 200
