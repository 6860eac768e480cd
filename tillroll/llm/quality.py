"""A quality classifier: a factorisation machine over words, text structure and metadata.

Each feature has a weight and a low-dimensional latent vector, and each pairwise interaction is the
dot product of two such vectors. This lets the effect of uppercase letters depend on text length, for
example, without a parameter per pair. A document's interactions sum to half the difference between
the square of the sum and the sum of the squares, which takes time linear in its number of features
(Rendle, 2010).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, pmod, xxhash64

from tillroll.llm.sparse import FEATURES_TYPE, SparseRows, sigmoid
from tillroll.llm.texts import make_text_udf, text_or_empty
from tillroll.llm.training import MAX_SAMPLE_ENTRIES, Adam, fit_on_sample, seeded_sample
from tillroll.llm.words import WordHasher, HashedWords, all_characters, to_code_points

# Default metadata, available for every document: its size, bucketed by powers of four.
SIZE_CLASS = {"size_class": "floor(log(4, 1 + coalesce(octet_length(text), 0)))"}

# Features are indexed in this order: structure statistics, metadata values, words.
_N_STATISTICS = 12
_N_METADATA = 2**12
_N_WORDS = 2**16
_WORD_FEATURE_OFFSET = _N_STATISTICS + _N_METADATA
_N_FEATURES = _WORD_FEATURE_OFFSET + _N_WORDS
_STEPS, _BATCH_ROWS, _DECAY = 400, 64, 1e-3
_SYMBOL, _LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SPACE = range(6)


class FactorisationMachine(NamedTuple):
    """Model parameters: a bias, plus a weight and a row of latent factors for each feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def evaluate(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logit per row, the scaled factors per entry, and their sums per row."""
        terms = self.factors.take(rows.columns, axis=0) * rows.values[:, None]
        sums = rows.row_sums(terms)
        unary_terms = self.weights[rows.columns] * rows.values - 0.5 * _squared_norms(
            terms
        )
        return (
            self.bias + rows.row_sums(unary_terms) + 0.5 * _squared_norms(sums),
            terms,
            sums,
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine with its standardisation parameters and metadata expressions."""

    machine: FactorisationMachine
    means: np.ndarray
    spreads: np.ndarray
    metadata: Mapping[str, str]


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Mapping[str, str] = SIZE_CLASS,
    rank: int = 8,
    max_examples: int = 12_000,
    max_entries: int = MAX_SAMPLE_ENTRIES,
    seed: int = 0,
) -> QualityModel:
    """Train on ``labels``, a DataFrame of ``(doc_id, label)`` with 1 for good and 0 for bad.

    ``metadata`` maps names to SQL expressions over ``docs`` that serve as categorical features.
    Training uses a seeded sample of at most ``max_examples`` whole documents, limited to
    ``max_entries`` feature entries in total. With no labelled documents, every score is 0.5.
    """

    def make_extractor() -> Callable[..., pa.Array]:
        extract_features = _FeatureExtractor()
        return lambda texts, categories: extract_features(texts, categories).to_arrow()

    def fit(rows: SparseRows, targets: np.ndarray) -> tuple:
        statistics = rows.values[rows.columns < _N_STATISTICS].reshape(
            -1, _N_STATISTICS
        )
        train_stats = (
            statistics if len(targets) else np.zeros((1, _N_STATISTICS), np.float32)
        )
        means = train_stats.mean(axis=0)
        scales = train_stats.std(axis=0) + 0.02
        standardised = _standardise(rows, means, scales)
        return (
            means,
            scales,
            *fit_factorisation_machine(standardised, targets, _N_FEATURES, rank, seed),
        )

    features_udf = make_text_udf(docs.sparkSession, make_extractor, FEATURES_TYPE)
    sample = seeded_sample(
        labels.select("doc_id", "label").dropna(), max_examples, seed
    )
    features = features_udf(text_or_empty(), _hash_metadata(metadata))
    means, scales, *params = fit_on_sample(docs, sample, features, max_entries, fit)
    return QualityModel(FactorisationMachine(*params), means, scales, dict(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1. Empty text is scored on its metadata and zero statistics."""
    broadcast_params = docs.sparkSession.sparkContext.broadcast(tuple(model.machine))
    means, scales = model.means, model.spreads

    def make_scorer() -> Callable[..., np.ndarray]:
        extract_features = _FeatureExtractor()
        machine = FactorisationMachine(*broadcast_params.value)

        def score_batch(texts: pa.Array, categories: pa.Array) -> np.ndarray:
            rows = _standardise(extract_features(texts, categories), means, scales)
            return sigmoid(machine.evaluate(rows)[0])

        return score_batch

    score_udf = make_text_udf(docs.sparkSession, make_scorer, "double")
    return docs.withColumn(
        "score", score_udf(text_or_empty(), _hash_metadata(model.metadata))
    )


def fit_factorisation_machine(
    rows: SparseRows, targets: np.ndarray, n_features: int, rank: int, seed: int
) -> FactorisationMachine:
    """Minimise logistic loss over random mini-batches, updating only each batch's active features."""
    rng = np.random.default_rng(seed)
    init_factors = rng.normal(
        0, 0.01 if len(targets) else 0, (n_features, rank)
    ).astype(np.float32)
    bias = Adam(np.zeros(1), 0.05)
    weights = Adam(np.zeros(n_features, np.float32), 0.02)
    factors = Adam(init_factors, 0.005)
    machine = FactorisationMachine(bias.weights, weights.weights, factors.weights)
    for _ in range(_STEPS if len(targets) else 0):
        batch_indices = rng.integers(len(targets), size=_BATCH_ROWS)
        batch = rows.take(batch_indices)
        logits, terms, sums = machine.evaluate(batch)
        errors = ((sigmoid(logits) - targets[batch_indices]) / _BATCH_ROWS).astype(
            np.float32
        )
        weight_grads = batch.per_entry(errors) * batch.values
        factor_grads = weight_grads[:, None] * (batch.per_entry(sums) - terms)

        active, inverse = np.unique(batch.columns, return_inverse=True)
        factor_grad_sums = np.stack(
            [np.bincount(inverse, grad) for grad in factor_grads.T], axis=1
        )
        factors.step(factor_grad_sums + _DECAY * factors.weights[active], active)
        weights.step(
            np.bincount(inverse, weight_grads) + _DECAY * weights.weights[active],
            active,
        )
        bias.step(errors.sum())
    return machine


class _FeatureExtractor:
    """Convert texts and their metadata to sparse rows with L2-normalised word features."""

    def __init__(self) -> None:
        self._hasher = WordHasher(stem_chars=3)
        characters = all_characters()
        self._kinds = np.full(len(characters), _SYMBOL, np.uint8)
        self._kinds[np.strings.isalpha(characters)] = _LETTER
        self._kinds[np.strings.isupper(characters)] = _CAPITAL
        self._kinds[np.strings.isdigit(characters)] = _DIGIT
        self._kinds[np.strings.isspace(characters)] = _SPACE
        self._kinds[to_code_points(".,;:'\"()-")] = _PUNCTUATION

    def __call__(self, texts: pa.Array, categories: pa.ListArray) -> SparseRows:
        strings = texts.to_pylist()
        words = self._hasher(strings)
        counts = SparseRows.counting(
            words.rows, _WORD_FEATURE_OFFSET + words.hashes % _N_WORDS, len(texts)
        )
        term_freqs = counts.values / counts.per_entry(counts.row_sums(counts.values))

        statistics = self._statistics(strings, words, counts)
        metadata = categories.flatten().to_numpy().reshape(len(texts), -1)
        return counts._replace(values=np.sqrt(term_freqs)).extended(
            np.hstack([np.indices(statistics.shape)[1], _N_STATISTICS + metadata]),
            np.hstack([statistics, np.ones(metadata.shape)]),
        )

    def _statistics(
        self, texts: list[str], words: HashedWords, counts: SparseRows
    ) -> np.ndarray:
        """Compute character, word and line ratios. Square roots separate small ratios from zero."""
        char_counts = np.array(
            [np.bincount(self._kinds[to_code_points(t)], minlength=6) for t in texts]
        )
        line_ratios = np.array([_compute_line_ratios(text) for text in texts])
        n_chars = np.maximum(char_counts.sum(axis=1), 1)
        n_words = np.maximum(counts.row_sums(counts.values), 1)
        repeats_previous = (np.diff(words.hashes) == 0) & (np.diff(words.rows) == 0)
        ratios = [
            *(
                char_counts[:, kind] / n_chars
                for kind in (_SYMBOL, _CAPITAL, _DIGIT, _PUNCTUATION)
            ),
            char_counts[:, _SPACE] / n_chars,
            counts.lengths / n_words,
            counts.row_sums(counts.values * (counts.values - 1)) / n_words**2,
            np.bincount(words.rows[1:][repeats_previous], minlength=len(texts))
            / n_words,
            np.bincount(words.rows[words.hashes == words.stems], minlength=len(texts))
            / n_words,
            *line_ratios.T,
            np.log(n_words) / 10,
        ]
        return np.sqrt(np.stack(ratios, axis=1))


def _compute_line_ratios(text: str) -> tuple[float, float]:
    """Return the fractions of text in duplicate lines and in lines without terminal punctuation."""
    lines = text.splitlines()
    total = sum(map(len, lines))
    unterminated = sum(
        len(line) for line in lines if not line.endswith((".", "!", "?", '"'))
    )
    return (total - sum(map(len, set(lines)))) / max(total, 1), unterminated / max(
        total, 1
    )


def _hash_metadata(metadata: Mapping[str, str]) -> Column:
    hashes = (
        xxhash64(lit(name), expr(sql).cast("string")) for name, sql in metadata.items()
    )
    return array(*(pmod(value, lit(_N_METADATA)) for value in hashes)).cast(
        "array<int>"
    )


def _standardise(rows: SparseRows, means: np.ndarray, scales: np.ndarray) -> SparseRows:
    values = rows.values.copy()
    is_statistic = rows.columns < _N_STATISTICS
    columns = rows.columns[is_statistic]
    values[is_statistic] = (values[is_statistic] - means[columns]) / scales[columns]
    return rows._replace(values=values)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
