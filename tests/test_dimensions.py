"""Tests for the product dimension when the input exceeds the per-task row limit."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import count, spark_partition_id

from tests.compare import assert_same_rows, to_tuples
from tillroll.operators import skew
from tillroll.plans.silver.dimensions import products
from tillroll.sources.tables import inline_table

LINE_ITEMS_SCHEMA = "store string, cd_item string, ds_item string, un string, purchased_at timestamp_ntz"


@pytest.mark.parametrize("n_copies", [1, 4000])
def test_products_per_partition_are_bounded(spark, monkeypatch, n_copies):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    variants = [("b", "UN"), ("b", None), ("a", "KG")]
    copies_by_code = {str(code): 1 for code in range(1500)} | {"0": n_copies}
    line_items = [
        ("shop", code, *variant, None)
        for code, n in copies_by_code.items()
        for variant in variants * n
    ]
    products_df = products(inline_table(spark, line_items, LINE_ITEMS_SCHEMA))
    expected = [
        ("shop", code, "b", "KG", 2, 3 * n, None, None)
        for code, n in copies_by_code.items()
    ]
    assert_same_rows(products_df, expected)
    partition_counts_df = products_df.groupBy(spark_partition_id()).agg(
        count("n_lines")
    )
    assert max(n for _, n in to_tuples(partition_counts_df)) <= 120
