"""Mix sources to target weights by sampling whole documents, solving the budget as a subset sum.

Each source's target is split into full passes over the source and a remainder. Documents are counted
by exact size, so the remainder is a bounded knapsack problem over a few thousand sizes, regardless
of the document count. The solution gives the number of documents of each size that get an extra
copy, and a seeded hash selects them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillroll.functions.columns import sum_or_zero
from tillroll.llm.side_tables import lookup_join_wide_rows
from tillroll.llm.texts import pack_row, make_text_udf, text_or_empty, unpack_row
from tillroll.operators.ordered import add_window_columns
from tillroll.operators.skew import lookup_join
from tillroll.sources.scratch import MaterializedTable, materialize, store

# The final portion of a budget, which is solved exactly. The rest is allocated proportionally.
KNAPSACK_BUDGET = 2**15
# A stratum is all documents of one source and size. The source is a struct for null-safe joins.
_STRATUM_COLUMNS = ["origin", "size"]


def word_count(spark: SparkSession, text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""

    def count_words(texts: pa.Array) -> list[int]:
        return [len(text.split()) for text in texts.to_pylist()]

    return make_text_udf(spark, lambda: count_words, "bigint")(
        text_or_empty(text).cast("binary")
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin in code point order, nulls last."""
    sources = materialize(
        docs.select("source", isnull("source").alias("last")).distinct()
    )
    ranked = add_window_columns(
        sources, [], ["last", "source"], running={"place": lit(1)}
    )
    weight = lit([float(weight) for weight in weights])[
        (col("place") - 1) % len(weights)
    ]
    return ranked.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan, stored as a lookup table by source and size to avoid shuffling text."""

    _rows: DataFrame
    _draws: DataFrame
    _rules: MaterializedTable

    def report(self) -> DataFrame:
        """Return ``(doc_id, source, size, source_size, target, copies, taken)`` per input row."""
        rows = self._draws.withColumn("place", explode(sequence(lit(1), "n")))
        copies = _copy_count(col("place"))
        return lookup_join(rows, self._rules, _STRATUM_COLUMNS).select(
            *("doc_id", "origin.source", "size", "source_size", "target"),
            copies.alias("copies"),
            (copies * col("size")).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return the input rows unchanged, each repeated according to its planned copy count."""
        with_rules = lookup_join_wide_rows(self._rows, self._rules, _STRATUM_COLUMNS)
        ranked = with_rules.withColumn("place", lit(1))
        if self._rules.metrics["n_parted"]:
            needs_tiebreak = _splits_duplicates() & (col("draw") == col("last_draw"))
            ties = materialize(with_rules.where(needs_tiebreak))
            ranked_ties = add_window_columns(
                ties, _STRATUM_COLUMNS, ["draw"], running={"place": lit(1)}
            )
            ranked = ranked.where(~needs_tiebreak).unionByName(ranked_ties)
        repeats = array_repeat(lit(0), _copy_count(col("place")).cast("int"))
        return unpack_row(ranked.select("row", explode(repeats)))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    budget: int | None = None,
    max_passes: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate a budget across sources using ``weights``, a DataFrame of ``(source, weight)``.

    ``size`` is the document size and defaults to the word count. ``budget`` defaults to the total
    size of all documents. Each target is capped at ``max_passes`` times the source size, and the
    excess is redistributed to the other sources by weight. Null is treated as a separate source,
    and sources without a positive weight get no allocation. Documents of size 0 or null are only
    included in full passes. The result is deterministic for the same rows and seed, regardless of
    row order and partitioning.
    """
    size = word_count(docs.sparkSession, col("text")) if size is None else size
    rows = pack_row(
        docs,
        origin=_source_key(),
        size=greatest(size.cast("bigint"), lit(0)),
        draw=xxhash64(lit(seed), "doc_id", "text"),
    )
    draws = materialize(
        rows.groupBy(*_STRATUM_COLUMNS, "draw", "row.doc_id").agg(
            F.count("*").alias("n")
        )
    )
    strata = materialize(
        draws.groupBy(_STRATUM_COLUMNS).agg(F.sum("n").alias("n_docs"))
    )
    targets = _compute_source_targets(strata, weights, budget, max_passes)

    def compute_quotas(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        source_size = source["source_size"][0].as_py()
        target = round(source["target"][0].as_py())
        passes, remainder = divmod(target, max(source_size, 1))
        extra = fit_budget(
            source["size"].to_numpy(), source["n_docs"].to_numpy(), remainder, seed
        )
        source = source.append_column("passes", [[passes] * len(source)])
        return source.append_column("extra", [extra])

    with_targets = lookup_join(strata, targets, ["origin"])
    template_df = with_targets.withColumns(
        {name: lit(None).cast("bigint") for name in ("passes", "extra")}
    )
    quotas = with_targets.groupBy("origin").applyInArrow(
        compute_quotas, template_df.schema
    )
    return MixPlan(rows, draws, _rules(draws, quotas))


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each size to select so the total is at or near the budget.

    The same fraction is first sampled from every size, with randomised rounding, to preserve the
    source's length distribution. The knapsack solver then fills the remaining budget.
    """
    rng = np.random.default_rng(seed)
    counts = np.where(sizes > 0, counts, 0)
    proportional_budget = max(budget - KNAPSACK_BUDGET, 0)
    frac_part, int_part = np.modf(
        counts * min(proportional_budget / max(int(sizes @ counts), 1), 1.0)
    )
    selected = int_part.astype(np.int64)
    remaining = proportional_budget - int(sizes @ selected)
    for index in np.argsort(rng.random(len(sizes)) - frac_part):
        if sizes[index] <= remaining and selected[index] < counts[index]:
            selected[index] += 1
            remaining -= sizes[index]
    order = np.argsort(
        rng.exponential(size=len(sizes)) / np.maximum(counts - selected, 1)
    )
    selected[order] += solve_bounded_knapsack(
        sizes[order], (counts - selected)[order], budget - int(sizes @ selected)
    )
    return selected


def solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return the count per size, up to ``counts``, that brings the total closest to the budget.

    Ties go to the smaller total. Each count is split into bundles of 1, 2, 4, ... documents (binary
    decomposition), which can form any number up to that count. Earlier sizes are preferred.
    """
    limit = min(2 * budget, budget + int(sizes.max(initial=0)))
    reachable = np.arange(limit + 1) == 0
    last_bundle = np.zeros(limit + 1, np.int64)
    bundles = []
    for index, (size, count) in enumerate(zip(sizes.tolist(), counts.tolist())):
        count = min(count, limit // size) if size else 0
        quantity = 1
        while count and not reachable[budget]:
            quantity = min(quantity, count)
            step = quantity * size
            new_sums = step + np.flatnonzero(reachable[:-step] & ~reachable[step:])
            reachable[new_sums], last_bundle[new_sums] = True, len(bundles)
            bundles.append((index, quantity))
            count, quantity = count - quantity, 2 * quantity

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros(len(sizes), np.int64)
    while total:
        index, quantity = bundles[last_bundle[total]]
        selected[index] += quantity
        total -= quantity * sizes[index]
    return selected


def _source_key() -> Column:
    return struct(col("source").cast("string").alias("source"))


def _compute_source_targets(
    strata: DataFrame, weights: DataFrame, budget: int | None, max_passes: int
) -> DataFrame:
    """Return ``(origin, source_size, target)``, allocating the budget by weighted water-filling."""
    source_size = F.sum(col("size") * col("n_docs")).alias("source_size")
    source_weights = weights.groupBy(_source_key().alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    sources = store(
        strata.groupBy("origin")
        .agg(source_size)
        .join(source_weights, "origin", "left"),
        total=sum_or_zero("source_size"),
    )
    budget = sources.metrics["total"] if budget is None else budget
    if budget < 0 or max_passes < 0:
        raise ValueError("the budget and the number of passes cannot be negative")
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * max_passes

    level, prev_n_uncapped = 0.0, None
    while True:
        is_capped = cap <= weight * level
        capped_total, uncapped_weight, n_uncapped = sources.frame.agg(
            sum_or_zero(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
            count_if(~is_capped),
        ).first()
        if not uncapped_weight or n_uncapped == prev_n_uncapped:
            target = least(cap, weight * level).alias("target")
            return sources.frame.select("origin", "source_size", target)
        level = max(level, (budget - capped_total) / uncapped_weight)
        prev_n_uncapped = n_uncapped


def _rules(draws: DataFrame, quotas: DataFrame) -> MaterializedTable:
    """Find each stratum's cutoff hash for an extra copy, and how many rows at the cutoff get one.

    Sampling hashes (``draw``) are first bucketed by their leading byte and counted. Only the bucket
    containing the cutoff is then sorted, which avoids a full sort of arbitrarily large strata.
    """
    bucketed = draws.select(
        *_STRATUM_COLUMNS, shiftright("draw", 56).alias("band"), "draw", "n"
    )
    buckets = bucketed.groupBy(*_STRATUM_COLUMNS, "band").agg(F.sum("n").alias("n"))
    buckets = buckets.withColumn(
        "up_to", F.sum("n").over(Window.partitionBy(_STRATUM_COLUMNS).orderBy("band"))
    )
    cutoff_buckets = _find_quota_cutoffs(
        lookup_join(buckets, quotas, _STRATUM_COLUMNS)
    ).drop("n")

    candidates = materialize(
        lookup_join(bucketed, cutoff_buckets, [*_STRATUM_COLUMNS, "band"]).drop("band")
    )
    ranked = add_window_columns(
        candidates, _STRATUM_COLUMNS, ["draw"], running={"up_to": col("n")}
    )
    renames = {"draw": "last_draw", "n": "n_last", "extra": "n_last_taken"}
    rules = _find_quota_cutoffs(ranked).withColumnsRenamed(renames)
    return store(rules, n_parted=count_if(_splits_duplicates()))


def _find_quota_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return the row that exhausts each stratum's ``extra`` quota, with the quota left for it.

    If the quota is zero, the stratum's first row is returned.
    """
    n_before = col("up_to") - col("n")
    is_cutoff = greatest("extra", lit(1)).between(n_before + 1, col("up_to"))
    return (
        ranked.where(is_cutoff)
        .withColumn("extra", col("extra") - n_before)
        .drop("up_to")
    )


def _splits_duplicates() -> Column:
    """Check whether a rule selects only some of the exact duplicates at its cutoff."""
    return col("n_last_taken").between(1, col("n_last") - 1)


def _copy_count(row_number: Column) -> Column:
    """Return a row's copy count, given its rule and its row number among rows with the same hash."""
    draw, cutoff = col("draw"), col("last_draw")
    has_extra_copy = (draw < cutoff) | (
        (draw == cutoff) & (row_number <= col("n_last_taken"))
    )
    return col("passes") + has_extra_copy.cast("bigint")
