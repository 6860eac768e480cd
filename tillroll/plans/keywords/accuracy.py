"""Evaluation of the keyword rule using manual labels and review samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from tillroll.functions.text import all_not_null
from tillroll.operators.classify import with_food_type
from tillroll.operators.lines import count_lines_by_description
from tillroll.operators.ordered import top_per_group
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_tables


def build_confusion_matrix(labels: DataFrame, keywords: DataFrame) -> DataFrame:
    """Build the keyword rule's confusion matrix. The diagonal shares are recall and precision."""
    labelled = labels.where(all_not_null("food_type")).withColumnRenamed(
        "food_type", "label_type"
    )
    cell_counts = (
        with_food_type(labelled, keywords, "description", "rule_type")
        .groupBy("label_type", "rule_type")
        .agg(count("*").alias("n"))
    )
    shares = {
        f"share_of_{axis}": col("n")
        / F.sum("n").over(Window.partitionBy(f"{axis}_type"))
        for axis in ("label", "rule")
    }
    return cell_counts.withColumns(shares)


def sample_per_type(
    purchases: DataFrame, keywords: DataFrame, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` distinct descriptions per food type.

    Sampling uses a seeded hash of the text, so it does not depend on row order or partitioning.
    """
    classified = materialize(
        with_food_type(count_lines_by_description(purchases), keywords)
    )
    sample_hash = xxhash64(lit(seed), "ds_item")
    sampled = top_per_group(
        classified, ["food_type"], [sample_hash, "ds_item"], sample_size
    )
    type_sizes = classified.groupBy("food_type").agg(count("*").alias("type_size"))
    return sampled.join(type_sizes, "food_type").select(
        "ds_item", "food_type", "n_lines", "type_size"
    )


def keyword_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the keyword rule against the manual labels."""
    return build_confusion_matrix(
        *read_tables(spark, data_dir, "item_labels", "food_keywords")
    )


def category_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 25 descriptions per food type for manual review."""
    return sample_per_type(*read_tables(spark, data_dir, "purchases", "food_keywords"))
