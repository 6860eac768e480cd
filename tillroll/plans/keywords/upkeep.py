"""Maintenance reports for the keyword list: unused, conflicting and missing keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    isnull,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tillroll.functions.columns import sum_or_zero
from tillroll.functions.text import distinct_words
from tillroll.operators.classify import with_best_keyword, join_matching_keywords
from tillroll.operators.lines import count_lines_by_description
from tillroll.sources.tables import read_tables


def count_keyword_hits(purchases: DataFrame, keywords: DataFrame) -> DataFrame:
    """Count the lines each keyword matches and classifies, and report which keyword shadows it.

    A keyword that contains an earlier one is shadowed: it can never be the best match. This is
    detected by classifying the keywords themselves as if they were descriptions.
    """
    rules = keywords.withColumn("winner", col("priority"))
    classified = with_best_keyword(
        count_lines_by_description(purchases), rules, ["winner"]
    )
    is_best_match = col("winner") == col("priority")
    hit_counts = (
        join_matching_keywords(classified, keywords)
        .groupBy("priority")
        .agg(
            F.sum("n_lines").alias("n_matched"),
            sum_or_zero(when(is_best_match, col("n_lines"))).alias("n_decided"),
        )
    )
    report = with_best_keyword(keywords, rules, ["winner"], "keyword").join(
        hit_counts, "priority", "left"
    )
    hidden_by = when(~is_best_match, col("winner")).alias("hidden_by")
    return report.fillna({"n_matched": 0, "n_decided": 0}).select(
        "priority", "keyword", "food_type", "n_matched", "n_decided", hidden_by
    )


def find_conflicting_descriptions(
    purchases: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Return descriptions matching multiple food types, with the best match and the other types."""
    matched = (
        join_matching_keywords(count_lines_by_description(purchases), keywords)
        .groupBy("ds_item", "n_lines")
        .agg(
            min_by(struct("food_type", "keyword"), "priority").alias("winner"),
            collect_set("food_type").alias("types"),
        )
    )
    other_types = sort_array(array_remove("types", col("winner.food_type")))
    conflicts = matched.where(size("types") > 1)
    return conflicts.select(
        "ds_item", "winner.*", other_types.alias("other_types"), "n_lines"
    )


def find_top_unmatched_words(
    purchases: DataFrame, keywords: DataFrame, n_words: int = 200
) -> DataFrame:
    """Return the most frequent words of three or more letters in lines with no keyword match."""
    classified = with_best_keyword(
        count_lines_by_description(purchases), keywords, ["priority"]
    )
    words = classified.where(isnull("priority")).select(
        explode(distinct_words("ds_item", min_length=3)).alias("word"), "n_lines"
    )
    word_counts = words.groupBy("word").agg(
        F.sum("n_lines").alias("n_lines"), count("*").alias("n_descriptions")
    )
    entry = struct(
        (-col("n_lines")).alias("rarity"), "word", "n_lines", "n_descriptions"
    )
    top_words = word_counts.orderBy(desc("n_lines"), "word").limit(n_words)
    ranking = top_words.agg(sort_array(collect_list(entry)).alias("entries"))
    return ranking.select(posexplode("entries").alias("index", "entry")).select(
        "entry.word",
        (col("index") + 1).alias("place"),
        "entry.n_lines",
        "entry.n_descriptions",
    )


def keyword_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which keywords are used, unused or shadowed by an earlier keyword."""
    return count_keyword_hits(
        *read_tables(spark, data_dir, "purchases", "food_keywords")
    )


def category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions whose food type depends on keyword priority."""
    return find_conflicting_descriptions(
        *read_tables(spark, data_dir, "purchases", "food_keywords")
    )


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 candidate keywords that would classify the most unmatched lines."""
    return find_top_unmatched_words(
        *read_tables(spark, data_dir, "purchases", "food_keywords")
    )
