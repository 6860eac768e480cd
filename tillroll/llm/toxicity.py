"""A toxicity classifier trained only on confirmed toxic documents and unlabelled text.

A known fraction of the unlabelled text, the class prior, is toxic. Subtracting the prior-weighted
loss on positives from the unlabelled loss estimates the loss on clean text without negative labels.
Overfitting drives this estimate below zero, in which case training takes a gradient ascent step
(non-negative positive-unlabelled learning; Kiryo, Niu, du Plessis and Sugiyama, 2017).

The model is linear in the words and word stems of the full text. Weights are non-negative, so no
amount of harmless text can mask an insult. Each training step drops random features (dropout), so
a text need not contain all the insults that co-occurred in training. A rare insult only ever seen
alongside a common one may still get too little weight to flag a text on its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.llm.sparse import FEATURES_TYPE, SparseRows, sigmoid
from tillroll.llm.texts import make_text_udf, text_or_empty
from tillroll.llm.training import MAX_SAMPLE_ENTRIES, Adam, fit_on_sample, seeded_sample
from tillroll.llm.words import WordHasher

THRESHOLD = 0.3
_N_BUCKETS = 2**22
_MIN_EVIDENCE, _MIN_PRECISION = 3.0, 0.3
_STEPS, _RATE, _SHRINKAGE = 300, 0.1, 0.005
# Dropout compensates for scarce positives, so its rate decays once there are enough of them.
_MAX_DROPOUT, _FEW_CONFIRMED = 0.3, 300
# Cap the bias so that a text without toxic features scores at most about 0.1 for any prior.
_MAX_BIAS = -2.2


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: the hash buckets that indicate toxicity, their weights, and the intercept."""

    columns: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    *,
    max_confirmed: int = 3_000,
    max_unlabelled: int = 10_000,
    max_entries: int = MAX_SAMPLE_ENTRIES,
    seed: int = 0,
) -> ToxicityModel:
    """Train with the ``doc_id``s in ``confirmed`` as positives and all of ``docs`` as unlabelled.

    ``prior`` is the fraction of toxic documents in ``docs``. Training uses a seeded sample of at
    most ``max_confirmed`` positive and ``max_unlabelled`` unlabelled full documents, capped at
    ``max_entries`` feature entries in total. Without positives, the model scores everything 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior must lie between 0 and 1, not {prior}")

    def sample_ids(ids: DataFrame, label: int, max_rows: int) -> DataFrame:
        return seeded_sample(
            ids.select("doc_id", lit(label).alias("label")), max_rows, seed
        )

    def make_feature_extractor() -> Callable[[pa.Array], pa.Array]:
        hasher = WordHasher()
        return lambda texts: _extract_features(hasher, texts).to_arrow()

    sample = sample_ids(confirmed, 1, max_confirmed).union(
        sample_ids(docs, 0, max_unlabelled)
    )
    features = make_text_udf(docs.sparkSession, make_feature_extractor, FEATURES_TYPE)(
        text_or_empty()
    )
    fit = partial(_fit_positive_unlabelled, prior, seed=seed)
    return ToxicityModel(*fit_on_sample(docs, sample, features, max_entries, fit))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1. A text without words gets the model's minimum score."""
    return docs.withColumn("score", _score_column(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.where(_score_column(docs.sparkSession, model) < threshold)


def _fit_positive_unlabelled(
    prior: float, rows: SparseRows, labels: np.ndarray, seed: int
) -> tuple:
    """Minimise the non-negative risk under the sigmoid loss and return the model's fields."""
    is_positive = labels == 1
    n_positive = int(is_positive.sum())
    n_unlabelled = int((~is_positive).sum())
    if not (n_positive and n_unlabelled and prior):
        return np.empty(0, np.int64), np.empty(0), -math.inf

    columns = _select_discriminative_features(rows, is_positive, prior)
    entries = np.flatnonzero(np.isin(rows.columns, columns, kind="table"))
    row_idx = np.searchsorted(rows.offsets, entries, side="right") - 1
    col_idx = np.searchsorted(columns, rows.columns[entries])
    values = rows.values[entries]

    # Per-example weights in the positive (toxic) and negative (clean) risk terms.
    pos_weights = is_positive * prior / n_positive
    neg_weights = ~is_positive / n_unlabelled - pos_weights
    # Regularise a feature more if it appears in few positives, or in long ones, which contain
    # many words by chance.
    support = np.bincount(
        col_idx, is_positive[row_idx] / np.sqrt(rows.lengths[row_idx]), len(columns)
    )
    median_support = np.median(support) if len(columns) else 0.0
    l2_penalty = _SHRINKAGE * prior / math.sqrt(n_positive) * median_support / support
    dropout = _MAX_DROPOUT * min(1.0, _FEW_CONFIRMED / n_positive)
    rng = np.random.default_rng(seed)
    word_optim = Adam(np.zeros(len(columns)), _RATE)
    bias_optim = Adam(np.log([prior / max(1 - prior, 1e-6)]), _RATE)
    for _ in range(_STEPS):
        masked_values = values * (rng.random(len(columns)) >= dropout)[col_idx]
        logits = np.bincount(
            row_idx, word_optim.weights[col_idx] * masked_values, len(is_positive)
        )
        scores = sigmoid(logits + bias_optim.weights)
        is_overfit = neg_weights @ scores < 0
        logit_grads = (
            (-neg_weights if is_overfit else neg_weights - pos_weights)
            * scores
            * (1 - scores)
        )
        gradient = np.bincount(
            col_idx, logit_grads[row_idx] * masked_values, len(columns)
        )
        word_optim.step(gradient + l2_penalty * word_optim.weights)
        bias_optim.step(logit_grads.sum())
        np.maximum(word_optim.weights, 0, out=word_optim.weights)
        np.minimum(bias_optim.weights, _MAX_BIAS, out=bias_optim.weights)
    nonzero = word_optim.weights > 0
    return columns[nonzero], word_optim.weights[nonzero], float(bias_optim.weights[0])


def _select_discriminative_features(
    rows: SparseRows, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the hash buckets that are significantly overrepresented in positive examples."""
    is_positive_entry = rows.per_entry(is_positive)
    columns, a = np.unique(rows.columns[is_positive_entry], return_counts=True)
    b = np.bincount(rows.columns[~is_positive_entry], minlength=_N_BUCKETS)[columns]
    pos_rate = is_positive.mean()
    log_likelihood_ratio = a * np.log(a / (a + b) / pos_rate) + b * np.log(
        np.maximum(b, 1) / (a + b) / (1 - pos_rate)
    )
    meets_precision = prior * a / pos_rate >= max(_MIN_PRECISION, prior) * b / (
        1 - pos_rate
    )
    return columns[(a > 1) & meets_precision & (log_likelihood_ratio >= _MIN_EVIDENCE)]


def _extract_features(hasher: WordHasher, texts: pa.Array) -> SparseRows:
    words = hasher(texts.to_pylist())
    buckets = np.concatenate([words.hashes, words.stems]) % _N_BUCKETS
    counts = SparseRows.counting(np.tile(words.rows, 2), buckets, len(texts))
    return counts._replace(values=1 + np.log(counts.values))


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    def make_scorer() -> Callable[[pa.Array], np.ndarray]:
        hasher = WordHasher()
        weights = np.zeros(_N_BUCKETS, np.float32)
        weights[model.columns] = model.weights

        def score_texts(texts: pa.Array) -> np.ndarray:
            rows = _extract_features(hasher, texts)
            terms = (weights[rows.columns] * rows.values).astype(np.float64)
            return sigmoid(rows.row_sums(terms) + model.bias)

        return score_texts

    return make_text_udf(spark, make_scorer, "double")(text_or_empty())
