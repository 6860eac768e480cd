"""Test jobs on small synthetic inputs against hand-computed results: ties, nulls and boundaries."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from tests.compare import assert_same_rows
from tests.odd_tables import build_keyword_rows, write_tables
from tillroll.jobs import all_jobs

NOON = datetime(2025, 3, 1, 12)
A = ("1", "A", "1", "UN", "2,00", "2,00")
B = ("2", "B", "1", "UN", "3", "3")
NOTHING = (None,) * 6
KEYWORDS = build_keyword_rows([("leite", "Dairy")])


@pytest.fixture
def result(spark, tmp_path):
    return lambda job_name, **tables: all_jobs()[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def line(
    price=1.0, at=NOON, *, code="1", text="LEITE", store="SOL", quantity=1.0
) -> tuple:
    return code, text, quantity, "UN", price, price and price * quantity, store, at


def receipt(
    receipt_id,
    items,
    landed_at=NOON,
    *,
    key=None,
    printed="01/03/2025 10:00:00",
    branch=None,
):
    state, store, cnpj = branch or ("43", "SOL", "1")
    return receipt_id, landed_at, store, cnpj, state, None, printed, key, items


def after_noon(**offset) -> datetime:
    return NOON + timedelta(**offset)


def test_filter_hit_report(result):
    purchases = [line(), line(), line(store="LUA"), line(text="SAL"), line(text=None)]
    filters = [(1, "leite", ""), (2, "LEI_E", "sol"), (3, "sal", None), (4, "nada", "")]
    assert_same_rows(
        result("filter_hit_report", purchases=purchases, item_filters=filters).drop(
            "item", "loja"
        ),
        [(1, 3, 1, 2), (2, 2, 0, 1), (3, 0, 0, 0), (4, 0, 0, 0)],
    )


def test_reload_detection_includes_small_baskets(result):
    loaded_three_times = [line(1.0), line(2.0), line(None)] * 3
    loaded_twice = [line(4.0, store="LUA"), line(math.nan, store="LUA")] * 2
    partial_duplicates = [line(store="MAR")] * 2 + [line(2.0, store="MAR")]
    assert_same_rows(
        result(
            "silver_reloaded_baskets",
            purchases=loaded_three_times
            + loaded_twice
            + partial_duplicates
            + [line(at=None)] * 2,
        ),
        [("SOL", NOON, 3, 9, 3, 6.0, False), ("LUA", NOON, 2, 4, 2, 4.0, True)],
    )


def test_trailing_items_are_recovered_despite_malformed_json_lines(result):
    def build_json(description: str) -> str:
        return f'{{"purchase": [{{"Descrição": "{description}"}}]}}'

    bodies = [
        f"{build_json('loaded')}\n{build_json('second')}\n{build_json('cut')[:20]}\n{build_json('fourth')}\n",
        f"{build_json('cut')[:20]}\n{build_json('after a cut')}",
        f"[\n{build_json('loaded')},\n{build_json('loaded')}\n]",
        f"\ufeff[\n{build_json('loaded')}\n]\r\n{build_json('after an array')}",
    ]
    files = [(file_id, "a.json", NOON, body) for file_id, body in enumerate(bodies)]
    assert_same_rows(
        result("bronze_trailing_items", receipt_files=files).select(
            "file_id", "ds_item"
        ),
        [(0, "second"), (0, "fourth"), (1, "after a cut"), (3, "after an array")],
    )


def test_duplicate_receipts(result):
    receipts = [
        receipt(5, [A, B, None], key="x"),
        receipt(4, [NOTHING, B, A], key="y"),
        receipt(3, [B, None, A], after_noon(seconds=1)),
        receipt(6, [A, A, B, None]),
        receipt(7, [A, B, ("",) * 6]),
        receipt(8, []),
        receipt(9, []),
    ]
    expected = [(3, 4, 3), (4, 4, 3), (5, 4, 3)]
    assert_same_rows(result("duplicate_receipts", receipts=receipts), expected)


def test_receipt_revisions(result):
    receipts = [
        receipt(2, [A, A, None], key="12 34"),
        receipt(3, [NOTHING, B, A], key="1234"),
        receipt(1, None, after_noon(hours=1), key=" 1234"),
        receipt(4, [A], key=" "),
        receipt(5, [A], key=" "),
    ]
    expected = [(3, "1234", 2, 2, 2, 1, 1), (1, "1234", 3, 3, 0, 0, 3)]
    assert_same_rows(result("receipt_revision_diff", receipts=receipts), expected)


def test_arrival_delays(result):
    purchase_times = [
        f"01/03/2025 {time}" for time in ("12:00:01", "12:00:00", "11:59:00")
    ]
    purchase_times += ["28/02/2025 12:00:00"]
    receipts = [
        receipt(n, [A], after_noon(milliseconds=900), printed=ts)
        for n, ts in enumerate(purchase_times)
    ]
    receipts += [
        receipt(8, [A], printed="1/3/2025"),
        receipt(9, [A], after_noon(days=1), printed=None),
    ]
    assert_same_rows(
        result("arrival_delay_report", receipts=receipts),
        [
            (date(2025, 3, 1), 5, 1, 1, 1, 0, 86400, 86400),
            (date(2025, 3, 2), 1, 1, 0, 0, None, None, None),
        ],
    )


def test_spend_rollup(result):
    receipts = [
        receipt(1, [B, B], key="7", branch=("43", "SOL", "1.1")),
        receipt(2, [A, None], key=" 7", branch=("43", "SOL", "11")),
        receipt(3, [B], branch=("43", "SOL", "1/1")),
        receipt(4, None, key="", branch=(None, "", "--")),
    ]
    assert_same_rows(
        result("spend_rollup", receipts=receipts),
        [
            (0, None, None, None, 3, 3, 5.0),
            (1, "43", None, None, 2, 3, 5.0),
            (2, "43", "SOL", None, 2, 3, 5.0),
            (3, "43", "SOL", "11", 2, 3, 5.0),
            (1, "unknown", None, None, 1, 0, 0.0),
            (2, "unknown", "unknown", None, 1, 0, 0.0),
            (3, "unknown", "unknown", "unknown", 1, 0, 0.0),
        ],
    )


def test_price_index_chains_across_missing_months(result):
    prices = [
        ("1", 1, 1.0),
        ("1", 1, 3.0),
        ("1", 2, 16.0),
        ("2", 1, 2.0),
        ("2", 2, 1.0),
    ]
    prices += [
        ("2", 3, math.nan),
        ("3", 2, 9.0),
        ("1", 4, 2.0),
        ("1", 5, 3.0),
        (None, 5, 9.0),
    ]
    purchases = [
        line(price, datetime(2024, month, 1), code=code)
        for code, month, price in prices
    ]
    assert_same_rows(
        result("category_price_index", purchases=purchases, food_keywords=KEYWORDS),
        [
            ("Dairy", date(2024, 2, 1), 2, 2.0, 200.0),
            ("Dairy", date(2024, 5, 1), 1, 1.5, 300.0),
        ],
    )


def test_price_outliers_differ_from_median_by_more_than_4x(result):
    purchases = [
        line(price, None) for price in (0.5, 0.5, 1.0, 3.0, 5.0, 16.0, 16.0, 17.0, 0.0)
    ]
    purchases += [line(price, code="2") for price in (1.0, 1.0, 1.0, 99.0, math.nan)]
    assert_same_rows(
        result("price_outliers", purchases=purchases),
        [("SOL", "1", "LEITE", None, price, 4.0) for price in (0.5, 0.5, 17.0)],
    )


def test_incoming_price_check_uses_latest_strictly_earlier_price(result):
    purchased_at = after_noon(hours=-2)
    previous_at = after_noon(hours=-3)
    history = [
        line(9.0, purchased_at),
        line(5.0, previous_at),
        line(4.0, previous_at),
        line(1.0, after_noon(days=-1)),
    ]
    history += [
        line(math.nan, after_noon(minutes=-150)),
        line(7.0, previous_at, code="2", store="LUA"),
    ]
    assert_same_rows(
        result(
            "incoming_price_check",
            purchases=history,
            receipts=[receipt(1, [None, A, B])],
        ),
        [
            (1, 2, purchased_at, 2.0, previous_at, 4.0, 0.5),
            (1, 3, purchased_at, 3.0, None, None, None),
        ],
    )


def test_repurchase_intervals(result):
    purchases = [line(at=after_noon(hours=hours)) for hours in (0, 11, 12, 24 * 5)]
    purchases += [
        line(at=after_noon(days=8), code="2"),
        line(at=after_noon(days=30), code=""),
        line(at=None),
    ]
    expected = [("SOL", "1", 3, 2.5, 4, 3)]
    assert_same_rows(result("repurchase_intervals", purchases=purchases), expected)


def test_landing_window_includes_start_and_excludes_end(result):
    receipts = [
        receipt(1, [], key=" "),
        receipt(2, [None], after_noon(seconds=-1), key="7", printed=""),
    ]
    assert_same_rows(
        result("stream_landing_health", receipts=receipts),
        [
            (after_noon(hours=-24), 1, 0, 0, 1),
            *((after_noon(hours=hours), 2, 1, 1, 1) for hours in (-18, -12, -6)),
            (NOON, 1, 1, 1, 0),
        ],
    )


def test_spend_change_breakdown(result):
    prior_period = datetime(2023, 5, 31)
    current_period = datetime(2024, 5, 1)
    purchases = [
        line(2.0, prior_period),
        line(3.0, current_period, quantity=2.0),
        line(2.0, prior_period, code="gone"),
    ]
    purchases += [
        line(18.0, current_period, code="new"),
        line(-1.0, current_period),
        line(1.0, datetime(2024, 6, 1)),
    ]
    assert_same_rows(
        result("spend_change_breakdown", purchases=purchases, food_keywords=KEYWORDS),
        [("Dairy", date(2024, 5, 1), 24.0, 4.0, 2.0, 1.5, 2.0)],
    )


def test_barcode_matching_handles_threshold_boundary_and_ties(result):
    low_barcode = "1" * 13
    mid_barcode = "2" * 13
    high_barcode = "3" * 13
    barcode_items = [
        (low_barcode, "pão doce"),
        *[(mid_barcode, "DOCE PAO"), (high_barcode, "pao, doce")] * 2,
    ]
    barcode_items += [(low_barcode, "a b c d e f g h i j")]
    store_code_items = [
        ("1", "PÃO-DOCE"),
        ("1", None),
        ("2", "a b c d e f g"),
        ("3", "a b c d e f"),
        ("4", ""),
    ]
    purchases = [
        line(code=code, text=text) for code, text in barcode_items + store_code_items
    ]
    assert_same_rows(
        result("store_code_barcodes", purchases=purchases).drop("store"),
        [
            ("1", mid_barcode, 1.0),
            ("2", low_barcode, 0.7),
            ("3", None, None),
            ("4", None, None),
        ],
    )
