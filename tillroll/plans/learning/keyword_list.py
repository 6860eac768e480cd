"""Learning an ordered keyword list from manual labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    md5,
    struct,
    substring,
    when,
)

from tillroll.functions.text import distinct_words, all_not_null
from tillroll.functions.vocabulary import NON_FOOD
from tillroll.operators.classify import with_best_keyword
from tillroll.operators.ordered import add_window_columns
from tillroll.operators.skew import lookup_join
from tillroll.operators.substrings import match_substrings
from tillroll.plans.learning.food_types import get_valid_labels
from tillroll.sources.datasets import publish
from tillroll.sources.scratch import MaterializedTable, materialize, store
from tillroll.sources.tables import read_table

MIN_DESCRIPTIONS = 3
# Minimum keyword precision for each pass, measured on the descriptions not yet covered.
PRECISION_THRESHOLDS = (0.8, 0.7, 0.5, 0.0)
# Receipts abbreviate words, so word prefixes are also candidates.
STEM_LENGTHS = (3, 4, 5, 6, 8)


def learn_keywords(labels: DataFrame) -> DataFrame:
    """Fit a keyword table to the labels as a decision list (Rivest, 1987).

    A keyword with low precision on its own, such as a substring of a longer word, becomes reliable
    once earlier keywords cover its false positives. Each keyword classifies at least
    ``MIN_DESCRIPTIONS`` distinct descriptions and is assigned their most frequent label.
    """
    label_counts = materialize(
        get_valid_labels(labels).groupBy(lower("text").alias("text"), "label").count()
    )
    words = label_counts.select(
        explode(distinct_words("text", min(STEM_LENGTHS))).alias("word")
    )
    prefixes = array("word", *(substring("word", 1, length) for length in STEM_LENGTHS))
    all_matches = match_substrings(
        label_counts, col("text"), words.select(explode(prefixes).alias("keyword"))
    )
    remaining = all_matches.withColumn("text", md5("text"))
    pass_results = []
    for pass_index, min_precision in enumerate(PRECISION_THRESHOLDS):
        matches = materialize(remaining)
        pass_results.append(
            _select_reliable_keywords(matches, pass_index, min_precision)
        )
        covered = lookup_join(
            matches, pass_results[-1], ["keyword"], "left_semi"
        ).select("text")
        remaining = matches.join(covered.distinct(), "text", "left_anti")

    selected = reduce(DataFrame.union, (result.frame for result in pass_results))
    ordered = materialize(
        add_window_columns(selected, [], ["rank"], running={"priority": lit(1)})
    )
    keys = ["priority", "keyword"]
    classified = with_best_keyword(label_counts, ordered, keys, "text").where(
        all_not_null("priority")
    )
    negated_counts = classified.groupBy(*keys, "label").agg(
        (-F.sum("count")).alias("rarity")
    )
    top_label = F.min(struct("rarity", "label"))["label"]
    is_food = when(top_label == NON_FOOD, "No").otherwise("Yes")
    return negated_counts.groupBy(*keys).agg(
        top_label.alias("food_type"), is_food.alias("is_food")
    )


def score_keywords(labels: DataFrame, keywords: DataFrame) -> DataFrame:
    """Count total and correct predictions for each keyword that classifies a labelled example."""
    classified = with_best_keyword(
        get_valid_labels(labels), keywords, keywords.columns, "text"
    )
    is_correct = col("label") == col("food_type")
    return (
        classified.where(all_not_null("priority"))
        .groupBy(*keywords.columns)
        .agg(count("*").alias("n_decided"), count_if(is_correct).alias("n_right"))
    )


def keyword_list_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and publish a keyword list that can replace the manually maintained one."""
    labels = read_table(spark, data_dir, "item_labels")
    return score_keywords(
        labels, publish(learn_keywords(labels), "models/food_keywords")
    )


def _select_reliable_keywords(
    matches: DataFrame, pass_index: int, min_precision: float
) -> MaterializedTable:
    """Return ``(keyword, rank)`` for candidates that are the best match for enough descriptions.

    Dropping the other candidates can only increase the coverage of those selected.
    """
    label_counts = matches.groupBy("keyword", "label").agg(F.sum("count").alias("n"))
    # Add 1 to the denominator to avoid overestimating the precision of low-support keywords.
    scored = label_counts.groupBy("keyword").agg(
        (F.max("n") / (F.sum("n") + 1)).alias("reliability")
    )
    candidates = scored.where(col("reliability") >= min_precision).select(
        "keyword", _keyword_rank(pass_index)
    )
    ranked = lookup_join(matches, candidates, ["keyword"])
    best_matches = ranked.groupBy("text").agg(F.min("rank").alias("rank"))
    selected = (
        best_matches.groupBy("rank").count().where(col("count") >= MIN_DESCRIPTIONS)
    )
    return store(selected.select("rank.keyword", "rank"))


def _keyword_rank(pass_index: int) -> Column:
    """Build a sort key: earliest pass, highest precision, then longest (most readable) keyword."""
    sort_keys = (
        lit(pass_index),
        -col("reliability"),
        -F.length("keyword"),
        col("keyword"),
    )
    return struct(*sort_keys).alias("rank")
