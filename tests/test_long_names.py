"""Test the similarity join on long names that share most of their trigrams by chance."""

from __future__ import annotations

import random

from tests.test_pairs import assert_finds_similar_pairs
from tillroll.operators import similarity
from tillroll.sources.tables import inline_table


def test_false_positive_candidates_are_pruned_before_trigram_join(spark, monkeypatch):
    candidate_counts = []
    original_join = similarity.lookup_join

    def join_spy(df, lookup, on, how="inner"):
        if on == ["id_a"]:
            candidate_counts.append(df.count())
        return original_join(df, lookup, on, how)

    monkeypatch.setattr(similarity, "lookup_join", join_spy)
    monkeypatch.setattr(similarity, "MEMBERS_PER_BLOCK", 8)
    # Each random string has about 1,024 distinct trigrams, the boundary where bitmap width changes.
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefghijk", k=2050)) for _ in range(80)]
    names = {*texts, *(text[200:] for text in texts[:10])}
    df = inline_table(spark, [(name,) for name in names], "name string")
    assert_finds_similar_pairs(similarity.find_similar_pairs(df, 0.8), names)
    assert candidate_counts == [10]
