"""Tests for basket completion when association rules far outnumber the top-k suggestions."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from tests.compare import assert_same_rows
from tillroll.plans.baskets import completion
from tillroll.sources.tables import inline_table


@pytest.mark.parametrize("n_staples", [0, 4, 600])
def test_prunes_rules_that_cannot_affect_top_suggestions(spark, monkeypatch, n_staples):
    rng = random.Random(5)
    products = [f"good {n}" for n in range(600)]
    rules = [
        (item, product, rng.randrange(2, 50) / 100)
        for item in "ab"
        for product in products
    ]
    rules += [("a", "b", 0.9), ("b", "a", 0.9)]
    shares = {product: 0.4 for product in products[:n_staples]}
    rules_df = inline_table(
        spark, rules, "item string, suggestion string, confidence double"
    )
    staples = [("shop", product, share) for product, share in shares.items()]
    staples_df = inline_table(
        spark, staples, "store string, suggestion string, share double"
    )
    candidate_counts = []
    original_top_per_group = completion.top_per_group

    def top_per_group_spy(df, *args):
        candidate_counts.append(df.count())
        return original_top_per_group(df, *args)

    monkeypatch.setattr(completion, "_rules", lambda _: rules_df)
    monkeypatch.setattr(completion, "_staples", lambda _: staples_df)
    monkeypatch.setattr(completion, "top_per_group", top_per_group_spy)
    basket = [("shop", 1, item) for item in "ab"]
    visible_df = inline_table(
        spark, basket, "store string, purchased_at int, item string"
    )

    def sort_key(product: str) -> tuple[float, str]:
        return (
            -max(rule[2] for rule in rules if rule[1] == product)
            - shares.get(product, 0),
            product,
        )

    expected = [("shop", 1, sorted(products, key=sort_key)[:5])]
    assert_same_rows(completion.suggest_items(visible_df, visible_df), expected)
    assert sum(candidate_counts) <= 10 + n_staples


def test_backtest_trains_on_integer_ids_and_returns_strings(spark, monkeypatch):
    history_dtypes = {}
    original_suggest_items = completion.suggest_items

    def suggest_items_spy(history_df, visible_df):
        history_dtypes.update(history_df.dtypes)
        return original_suggest_items(history_df, visible_df)

    monkeypatch.setattr(completion, "suggest_items", suggest_items_spy)
    may = datetime(2024, 5, 1)
    june = datetime(2024, 6, 1)
    line_items = [("shop", may, item) for item in "🛒éZaba"]
    line_items += [
        (store, june, item)
        for store in ("shop", "new", None)
        for item in ("é", "a", "", None)
    ]
    purchases_df = inline_table(
        spark, line_items, "store string, purchased_at timestamp_ntz, ds_item string"
    )
    expected = [("shop", june, "é", [*"Zbé🛒"], True), ("new", june, "é", [], False)]
    assert_same_rows(completion.backtest_suggestions(purchases_df), expected)
    assert history_dtypes["store"] == history_dtypes["item"] == "bigint"
