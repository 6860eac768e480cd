"""Test the physical plan properties that determine how jobs scale."""

from __future__ import annotations

import re

import pytest

from tests.compare import get_physical_plan
from tillroll.jobs import all_jobs
from tillroll.operators.skew import BROADCAST_SETTING
from tillroll.plans.prices.checks import with_previous_price
from tillroll.sources.tables import read_tables


@pytest.fixture
def plan(spark, configure, small_dir):
    configure("spark.sql.maxMetadataStringLength", 1000)
    return lambda name: get_physical_plan(all_jobs()[name](spark, small_dir))


@pytest.mark.parametrize(
    "name",
    [
        "access_key_validation",
        "flatten_keep_empty_receipts",
        "line_total_mismatches",
        "parse_grouped_amounts",
        "purchases_on_filter_list",
        "repair_purchase_dates",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search("Exchange|Python|Arrow", plan(name))


@pytest.mark.parametrize(
    "name, columns",
    [
        ("repair_purchase_dates", "receipt_id purchase_date"),
        ("parse_grouped_amounts", "receipt_id purchase qtde vl_unit vl_total"),
        ("receipt_totals", "receipt_id purchase descricao vl_total"),
        ("keyword_candidates", "ds_item"),
        ("approx_price_quantiles", "ds_item vl_unit"),
        ("rolling_store_spend", "vl_total store purchased_at"),
    ],
)
def test_scans_prune_unused_columns(plan, name, columns):
    (schema,) = re.findall(r"ReadSchema: (\S+)", plan(name))
    assert re.findall(r"(\w+):", schema) == columns.split()


@pytest.mark.parametrize("name", ["filter_price_trend"])
def test_codegen_methods_stay_below_jit_size_limit(
    spark, configure, small_dir, capsys, name
):
    configure("spark.sql.adaptive.enabled", False)
    all_jobs()[name](spark, small_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_price_predicates_are_pushed_down(plan):
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThan\(vl_unit,0\.0\)", plan("price_periods")
    )


@pytest.mark.parametrize("name", ["top_products_per_store", "shopping_list_cost"])
def test_top_n_applies_window_group_limit_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit .* Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["product_abc_classes", "incoming_price_check", "price_periods"]
)
def test_windows_avoid_single_partition_exchange(plan, name):
    assert "SinglePartition" not in plan(name)


@pytest.mark.parametrize("broadcast_bytes", [2**25, 0])
def test_price_check_scans_purchases_once(spark, configure, small_dir, broadcast_bytes):
    configure(BROADCAST_SETTING, broadcast_bytes)
    receipts_df, purchases_df = read_tables(spark, small_dir, "receipts", "purchases")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with_previous_price(
        receipts_df, purchases_df.mapInArrow(count_rows, purchases_df.schema)
    ).collect()
    assert rows_read.value == purchases_df.count()
