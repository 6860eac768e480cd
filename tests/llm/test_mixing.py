"""Test mix targets against iterative redistribution and the knapsack solver against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, read_records
from tests.llm.corpus import frame, generate_prose, with_conflicting_columns
from tillroll.llm.jobs import source_mix
from tillroll.llm.mixing import fit_budget, plan_mix
from tillroll.operators import skew
from tillroll.sources.tables import inline_table

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        remaining = sizes.total() - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3.0 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.data(),
)
def test_small_budget_fit_is_optimal(counts_by_size, data):
    sizes = np.array(list(counts_by_size))
    counts = np.array(list(counts_by_size.values()))
    budget = data.draw(st.integers(0, int(sizes @ counts)))
    selected = fit_budget(sizes, counts, budget, seed=0)
    choices = product(*(range(count + 1) for count in counts))
    assert ((0 <= selected) & (selected <= counts)).all()
    assert abs(sizes @ selected - budget) == min(
        abs(sizes @ choice - budget) for choice in choices
    )


@pytest.mark.parametrize("most", [3, 10**7])
def test_large_budget_is_met_exactly_without_length_bias(most):
    sizes = np.arange(1, 20_001)
    counts = np.random.default_rng(0).integers(1, most, len(sizes))
    budget = int(sizes @ counts * 0.3)
    selected = fit_budget(sizes, counts, budget, seed=0)
    assert sizes @ selected == budget
    for subset in (slice(0, 5000), slice(15_000, None), counts % 2 == 0):
        assert selected[subset].sum() / counts[subset].sum() == pytest.approx(
            0.3, abs=0.02
        )


def test_job_meets_every_source_target(spark, any_corpus):
    docs = read_records(any_corpus, "documents")
    rows = [
        (d["doc_id"], d["source"], len((d["text"] or "").encode().split()))
        for d in docs
    ]
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    targets = reference_targets(sizes)

    actual = source_mix(spark, any_corpus).collect()
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in actual],
        [
            (doc_id, size, sizes[source], targets[source])
            for doc_id, source, size in rows
        ],
    )
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 3 for row in actual
    )
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        tolerance = (
            max(row.size for row in source_rows) / 2
            if len(source_rows) < 20
            else 0.002 * target
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, abs=tolerance + 0.5
        )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_splits_skewed_group_of_identical_rows(
    spark, configure, monkeypatch, broadcast_bytes
):
    configure(skew.BROADCAST_SETTING, broadcast_bytes)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 20)
    rows = [(1, "a b", "same")] * 100 + [(n, "a b", None) for n in range(2, 102)]
    rows += [(200, "a", "tiny"), (201, "a", "unweighted")]
    docs = with_conflicting_columns(frame(spark, rows))
    weights_by_source = {"same": 3.0, None: 1.0, "tiny": 9.0, "absent": 9.0}
    weights = inline_table(spark, weights_by_source.items(), WEIGHTS_SCHEMA)
    mix = plan_mix(docs, weights, budget=363)
    mixed = mix.documents()
    assert mixed.dtypes == docs.dtypes
    assert Counter(row.source for row in mixed.collect()) == {
        "same": 135,
        None: 45,
        "tiny": 3,
    }
    planned = mix.report().where("copies > 0").groupBy("doc_id").agg(F.sum("copies"))
    assert_same_rows(mixed.groupBy("doc_id").count(), planned)


def test_sampling_depends_on_seed_not_row_order(spark):
    rows = [(n, generate_prose(n, 3), "a", "en", 1 + n % 4) for n in range(200)]

    def sample_doc_ids(input_rows: list[tuple], seed: int) -> set[int]:
        weights = inline_table(spark, [("a", 1.0)], WEIGHTS_SCHEMA)
        mix = plan_mix(
            frame(spark, input_rows),
            weights,
            size=col("n_chars"),
            budget=250,
            seed=seed,
        )
        return {row.doc_id for row in mix.documents().collect()}

    baseline_ids = sample_doc_ids(rows, 1)
    assert sum(1 + n % 4 for n in baseline_ids) == 250
    assert baseline_ids == sample_doc_ids(rows[::-1], 1) != sample_doc_ids(rows, 2)
