"""Test frequent pairs, frequent itemsets and text similarity against brute-force references."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.compare import assert_same_rows, get_physical_plan, read_records, to_tuples
from tillroll.operators import itemsets, pairs, similarity
from tillroll.operators.skew import BROADCAST_SETTING
from tillroll.plans.identity.products import similar_descriptions
from tillroll.sources.scratch import store
from tillroll.sources.tables import inline_table


def generate_baskets(n_items: int, n_baskets: int) -> list[list[str]]:
    rng = random.Random(2)
    items = [f"{prefix}{n}" for n in range(n_items // 2) for prefix in "é🛒"]
    weights = [1 / rank for rank in range(1, len(items) + 1)]
    return [
        sorted({*rng.choices(items, weights, k=rng.randrange(9))})
        for _ in range(n_baskets)
    ]


@pytest.mark.parametrize("min_baskets, block", [(5, 256), (3, 3), (5, 6), (1, 4)])
def test_frequent_pairs_with_baskets_containing_all_items(
    spark, monkeypatch, min_baskets, block
):
    monkeypatch.setattr(pairs, "MEMBERS_PER_BLOCK", block)
    monkeypatch.setattr(pairs, "MEMBERS_PER_ROW", block)
    baskets = generate_baskets(60, 200)
    baskets += [sorted({item for basket in baskets for item in basket})] * 3
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b], sum(map(bool, baskets)))
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = inline_table(spark, basket_items, "basket int, item string")
    assert_same_rows(pairs.find_frequent_pairs(df, ["basket"], min_baskets), expected)


def test_large_baskets_with_low_overlap_generate_few_candidate_pairs(
    spark, monkeypatch
):
    candidate_counts = []
    original_tally = pairs._tally
    monkeypatch.setattr(
        pairs,
        "_tally",
        lambda pairs_df: candidate_counts.append(pairs_df.count())
        or original_tally(pairs_df),
    )
    large_basket_rows = [(str(n), f"{n}/{k}") for n in range(10) for k in range(2000)]
    large_basket_rows += [(str(n), item) for n in range(10) for item in "ab"]
    # Add four single-item baskets per rare item so that every item meets the minimum support.
    singleton_rows = [
        (f"{item} {n}", item)
        for _, item in large_basket_rows
        if "/" in item
        for n in range(4)
    ]
    df = store(
        inline_table(
            spark, large_basket_rows + singleton_rows, "basket string, item string"
        )
    ).frame
    assert to_tuples(pairs.find_frequent_pairs(df, ["basket"], 5)) == [
        ("a", "b", 10, 10, 10, 80_010)
    ]
    assert candidate_counts == [6]


@pytest.mark.parametrize(
    "max_baskets, shuffled", [(1000, [False]), (30, [False, True])]
)
def test_only_pairs_of_hot_items_are_shuffled(
    spark, monkeypatch, max_baskets, shuffled
):
    plans, original_tally = [], pairs._tally

    def tally_spy(pairs_df):
        plans.append(get_physical_plan(original_tally(pairs_df)))
        return original_tally(pairs_df)

    monkeypatch.setattr(pairs, "_tally", tally_spy)
    monkeypatch.setattr(pairs, "MAX_BASKETS_PER_TASK", max_baskets)
    baskets = generate_baskets(60, 200)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = inline_table(spark, basket_items, "basket int, item string")
    result_df = pairs.find_frequent_pairs(df, ["basket"], 3).select(
        "item_a", "item_b", "n_both"
    )
    assert_same_rows(
        result_df, [(a, b, n) for (a, b), n in pair_counts.items() if n >= 3]
    )
    assert ["hashpartitioning(id_a" in plan for plan in plans] == shuffled


@pytest.mark.parametrize("max_bytes", [2**20, 0])
def test_frequent_itemsets_with_bitmap_and_tree_strategies(spark, configure, max_bytes):
    configure(BROADCAST_SETTING, max_bytes)
    baskets = generate_baskets(20, 500)
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for itemset in combinations(basket, size)
    )
    expected = [(itemset, n) for itemset, n in itemset_counts.items() if n >= 4]
    assert max(len(itemset) for itemset, _ in expected) >= 4
    baskets_table = store(
        inline_table(spark, [(basket,) for basket in baskets], "items array<string>")
    )
    assert_same_rows(itemsets.find_frequent_itemsets(baskets_table, 4), expected)


def reference_similar_pairs(names: set[str]) -> dict[tuple[str, str], float]:
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)} for name in sorted(names)
    }
    inverted_index = defaultdict(list)
    similar_pairs = {}
    for name, name_trigrams in trigrams.items():
        for other, n_shared in Counter(
            other for trigram in name_trigrams for other in inverted_index[trigram]
        ).items():
            if (
                jaccard := n_shared
                / (len(name_trigrams) + len(trigrams[other]) - n_shared)
            ) >= 0.8:
                similar_pairs[other, name] = jaccard
        for trigram in name_trigrams:
            inverted_index[trigram].append(name)
    return similar_pairs


def assert_finds_similar_pairs(result_df, names: set[str]) -> None:
    rows = to_tuples(result_df)
    expected = reference_similar_pairs(names)
    actual = {(a, b): jaccard for a, b, jaccard in rows}
    assert len(actual) == len(rows) and actual.items() <= expected.items()
    assert len(actual) >= 0.95 * len(expected) > 0


def test_similar_descriptions(spark, medium_dir):
    descriptions = {
        row["ds_item"] or "" for row in read_records(medium_dir, "purchases")
    }
    names = {re.sub(" +", " ", text.lower()).strip(" ") for text in descriptions}
    assert_finds_similar_pairs(similar_descriptions(spark, medium_dir), names)


def test_similar_pairs_among_many_names_with_common_prefix(spark, monkeypatch):
    monkeypatch.setattr(similarity, "MEMBERS_PER_BLOCK", 8)
    rng = random.Random(3)
    suffixes = [
        "".join(rng.choices("abcdé🛒", k=rng.randrange(2, 12))) for _ in range(300)
    ]
    long_text = "".join(rng.choices("abcdefghijklmnop ", k=5000))
    names = {f"leite integral longa vida {suffix}" for suffix in suffixes}
    names |= {"", "ab", "aaa", "aaaa", long_text, long_text[300:]}
    df = inline_table(spark, [(name,) for name in names], "name string")
    assert_finds_similar_pairs(similarity.find_similar_pairs(df, 0.8), names)
