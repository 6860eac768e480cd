"""A naive Bayes classifier for short descriptions, with the model stored as a DataFrame.

Training is an aggregation and prediction is a join, so the vocabulary and the labels can grow with
the data. Extra key columns allow multiple models in one table, e.g. for cross-validation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exp,
    explode,
    length,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    substring,
    when,
)

from tillroll.functions.text import fold_accents, all_not_null
from tillroll.operators.skew import lookup_join
from tillroll.sources.scratch import materialize

SMOOTHING = 0.1
# Receipts abbreviate words, so word prefixes are used as features too.
STEM_LENGTHS = (3, 4, 6)
# Every text has this feature. Its weight is the label's prior.
_PRIOR_FEATURE = ""
_SCORE_TERM_COLUMNS = ("label", "weight", "per_known", "n_known")


def count_features(examples: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` per key, ``feature`` and ``label`` for ``(text, label)`` examples."""
    return materialize(
        _explode_features(examples).groupBy(*keys, "feature", "label").count()
    )


@dataclass(frozen=True)
class DescriptionModel:
    """A sparse model with one ``weights`` row per observed key, ``feature`` and ``label``.

    A label's score for a text is the sum of its ``weight``s, plus ``per_known`` for each of the
    text's in-vocabulary features, which accounts for unseen feature-label pairs. ``n_known`` is 1
    in exactly one row per feature, so summing it counts the in-vocabulary features.
    """

    weights: DataFrame

    @classmethod
    def train(cls, examples: DataFrame) -> DescriptionModel:
        """Train on rows with non-null ``text`` and ``label``."""
        return cls.from_counts(count_features(examples))

    @classmethod
    def from_counts(cls, counts: DataFrame) -> DescriptionModel:
        """Build one model per distinct key from the output of ``count_features``."""
        keys = counts.drop("feature", "label", "count").columns
        total_counts = counts.groupBy(*keys, "feature", "label").agg(
            F.sum("count").alias("count")
        )
        row_number = F.row_number().over(
            Window.partitionBy(*keys, "feature").orderBy("label")
        )
        pairs = total_counts.withColumn("n_known", (row_number == 1).cast("int"))
        is_prior = col("feature") == _PRIOR_FEATURE
        feature_weights = pairs.where(~is_prior).select(
            *keys,
            "feature",
            "label",
            log1p(col("count") / SMOOTHING),
            lit(0.0),
            "n_known",
        )

        label_stats = pairs.groupBy(*keys, "label").agg(
            F.min("feature").alias("feature"),
            log(F.sum(when(is_prior, col("count")))).alias("weight"),
            F.sum("count").alias("total"),
            F.sum("n_known").alias("n_known"),
        )
        vocabulary_size = F.sum("n_known").over(Window.partitionBy(*keys, "feature"))
        per_known = log(SMOOTHING / (col("total") + SMOOTHING * vocabulary_size))
        priors = label_stats.select(
            *keys, "feature", "label", "weight", per_known, lit(0)
        )
        return cls(
            feature_weights.union(priors).toDF(*keys, "feature", *_SCORE_TERM_COLUMNS)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DescriptionModel:
        """Load a model written by ``save``."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write the model to ``path`` as Parquet, overwriting any existing model."""
        self.weights.write.mode("overwrite").parquet(path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and its probability, ``confidence``.

        ``df`` needs a non-null ``text`` and the model's key columns. Out-of-vocabulary features are
        ignored. Both new columns are null if the model had no training data.
        """
        join_keys = self.weights.drop(*_SCORE_TERM_COLUMNS).columns
        # Features carry a row ID, so a long text is not copied for each of its words.
        with_ids = materialize(df.withColumn("_row", monotonically_increasing_id()))
        weighted = lookup_join(
            _explode_features(with_ids).select("_row", *join_keys),
            self.weights,
            join_keys,
        )
        sums = weighted.groupBy("_row", "label").agg(
            *(F.sum(c).alias(c) for c in _SCORE_TERM_COLUMNS[1:])
        )

        row_window = Window.partitionBy("_row")
        score = col("weight") + col("per_known") * F.sum("n_known").over(row_window)
        # Round so that floating-point summation order cannot break ties.
        scored = sums.withColumn("score", F.round(score, 9))
        with_gaps = scored.withColumn(
            "gap", F.max("score").over(row_window) - col("score")
        )
        predictions = with_gaps.groupBy("_row").agg(
            F.min(when(col("gap") == 0, col("label"))).alias("prediction"),
            (1 / F.sum(exp(-col("gap")))).alias("confidence"),
        )
        return with_ids.join(predictions, "_row", "left").drop("_row")


def _explode_features(df: DataFrame) -> DataFrame:
    """Replace ``text`` with one row per ``feature``: the prior, and accent-folded words and stems.

    The first word usually names the product, so its features are emitted again with a ``^`` prefix.
    """
    words = regexp_extract_all(fold_accents("text"), lit(r"[\p{L}\p{N}]+"), 0)
    word = col("_word")
    is_first = coalesce("_place", lit(0)) == 0
    stems = (when(length(word) >= n, substring(word, 1, n)) for n in STEM_LENGTHS)
    word_features = [concat(word, lit("$")), *stems]
    first_word_features = (
        when(is_first, concat(lit("^"), feature)) for feature in word_features
    )
    features = array(
        when(is_first, _PRIOR_FEATURE), *word_features, *first_word_features
    )
    return (
        df.select("*", posexplode_outer(words).alias("_place", "_word"))
        .select(*df.drop("text").columns, explode(features).alias("feature"))
        .where(all_not_null("feature"))
    )
