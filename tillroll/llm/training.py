"""Shared classifier training utilities: fold assignment, bounded sampling, and an optimiser."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, lit, xxhash64

from tillroll.llm.packing import Batches, map_to_rows
from tillroll.llm.sparse import SparseRows
from tillroll.sources.scratch import materialize

MAX_SAMPLE_ENTRIES = 8_000_000


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row is in ``fold``, by CRC-32 of its ``doc_id`` string; false for nulls."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return assigned_fold.eqNullSafe(fold)


def majority_vote_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``(doc_id, label)`` per document by majority vote of 0/1 labels; ties give 1."""
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col(column).cast("int").isin(0, 1)
    )
    label = (avg(col(column).cast("int")) >= 0.5).cast("int")
    return valid_labels.groupBy("doc_id").agg(label.alias("label"))


def seeded_sample(frame: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hash, adding a ``draw`` column spanning 0 to 1.

    Rows with a negligible chance of being sampled are filtered out before the shuffle.
    """
    fraction = min(1.0, max_rows / max(frame.count(), 1))
    draw = (xxhash64(lit(seed), *frame.columns) / 2.0**64 + 0.5) / fraction
    candidates = frame.withColumn("draw", draw).where(
        col("draw") <= 1.1 + 100 / max_rows
    )
    return candidates.distinct().orderBy("draw").limit(max_rows)


def fit_on_sample(
    docs: DataFrame,
    sample: DataFrame,
    features: Column,
    max_entries: int,
    fit: Callable[[SparseRows, np.ndarray], tuple],
) -> tuple:
    """Run ``fit`` on the features and labels of a ``seeded_sample`` of ``(doc_id, label)``.

    ``fit`` runs in a single task, and only its result, a plain tuple of numbers and arrays, is
    collected to the driver. Full documents are taken in sample order up to ``max_entries`` feature
    entries in total, so long texts cannot exhaust memory. Documents are deduplicated by id.
    """

    def fit_partition(batches: Batches) -> Iterator[tuple[bytes]]:
        selected_batches, n_entries = [], 0
        for batch in batches:
            running_totals = n_entries + np.cumsum(
                batch["columns"].value_lengths().to_numpy()
            )
            selected_batches.append(batch.filter(running_totals <= max_entries))
            n_entries = running_totals[-1]
        table = pa.Table.from_batches(selected_batches)
        yield (
            pickle.dumps(fit(SparseRows.from_arrow(table), table["label"].to_numpy())),
        )

    ids = broadcast(materialize(sample))
    sampled = docs.join(ids, "doc_id", "left_semi").select(
        "doc_id", features.alias("features")
    )
    deduplicated = sampled.groupBy("doc_id").agg(F.min("features").alias("features"))
    examples = deduplicated.join(ids, "doc_id").select("label", "draw", "features.*")
    sorted_examples = examples.repartition(1).sortWithinPartitions("draw")
    if results := map_to_rows(
        sorted_examples, fit_partition, "result binary"
    ).collect():
        return pickle.loads(results[0].result)
    empty = np.empty(0, np.int64)
    return fit(SparseRows.counting(empty, empty, 0), empty)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015) for a single weight array."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self.weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(
        self, gradient: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply one gradient descent update to all weights, or only to those at ``indices``."""
        self._steps += 1
        mean = self._mean[indices] = 0.9 * self._mean[indices] + 0.1 * gradient
        mean_square = self._square[indices] = (
            0.99 * self._square[indices] + 0.01 * gradient**2
        )
        bias_correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self.weights[indices] -= (
            self._rate * bias_correction * mean / (np.sqrt(mean_square) + 1e-8)
        )
