"""Tests for matching store-specific item codes to barcodes.

Results on synthetic rows are compared with brute-force Jaccard similarity over all word sets.
"""

from __future__ import annotations

import random

import pytest

from tests.compare import assert_same_rows
from tillroll.plans.identity import barcodes
from tillroll.sources.tables import inline_table


def assert_best_barcodes(
    spark,
    store_word_sets: list[set],
    barcode_word_sets: list[set],
    min_percent: int = 70,
) -> None:
    rows = [
        ("shop", f"own {n}", " ".join(words)) for n, words in enumerate(store_word_sets)
    ]
    rows += [
        ("shop", f"{n:013}", " ".join(words))
        for n, words in enumerate(barcode_word_sets)
    ]
    expected = []
    for n, a in enumerate(store_word_sets):
        scores = [
            (-len(a & b) / len(a | b), f"{k:013}")
            for k, b in enumerate(barcode_word_sets)
            if 100 * len(a & b) >= min_percent * len(a | b)
        ]
        neg_similarity, barcode = min(scores, default=(None, None))
        expected.append(
            ("shop", f"own {n}", barcode, neg_similarity and -neg_similarity)
        )
    purchases_df = inline_table(
        spark, rows, "store string, cd_item string, ds_item string"
    )
    assert_same_rows(barcodes.assign_barcodes(purchases_df, min_percent), expected)


def test_common_words_do_not_cause_join_explosion(spark, monkeypatch):
    joined_row_counts = []
    original_lookup_join = barcodes.lookup_join

    def lookup_join_spy(*args):
        joined_df = original_lookup_join(*args)
        if "words" in joined_df.columns:
            joined_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(barcodes, "lookup_join", lookup_join_spy)
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(400)]
    word_sets = [set(rng.sample(vocabulary[:20], 5)) for _ in range(800)]
    word_sets += [set(rng.sample(vocabulary, 100)) for _ in range(200)]
    assert_best_barcodes(spark, word_sets[::2], word_sets[1::2])
    assert max(joined_row_counts) <= 3 * len(word_sets)


@pytest.mark.parametrize("min_percent", [70, 40])
def test_finds_best_match_across_word_set_sizes(spark, min_percent):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(1000)]
    originals = [
        rng.sample(vocabulary, size)
        for size in [*range(1, 25), 70, 75, 80, 140, 150, 300] * 4
    ]

    def generate_variants() -> list[set]:
        return [
            {w for w in words if rng.random() < 0.85} | {words[0]}
            for words in originals * 2
        ]

    assert_best_barcodes(spark, generate_variants(), generate_variants(), min_percent)
