"""Training and cross-validation of a description classifier using manual labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    explode,
    lit,
    lower,
    pmod,
    trim,
    xxhash64,
)

from tillroll.functions.text import all_not_null
from tillroll.operators.bayes import DescriptionModel, count_features
from tillroll.operators.classify import with_food_type
from tillroll.operators.lines import count_lines_by_description
from tillroll.sources.folders import get_output_path
from tillroll.sources.tables import read_tables


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return ``(label_id, text, label)`` for labels with a non-null description and food type."""
    valid_labels = labels.where(all_not_null("description", "food_type"))
    return valid_labels.select(
        "label_id", col("description").alias("text"), col("food_type").alias("label")
    )


def predict_food_types(purchases: DataFrame, model: DescriptionModel) -> DataFrame:
    """Return each distinct description with its line count, predicted type and confidence."""
    descriptions = count_lines_by_description(purchases).withColumnRenamed(
        "ds_item", "text"
    )
    predictions = model.predict(descriptions)
    return predictions.withColumnsRenamed(
        {"text": "ds_item", "prediction": "predicted_type"}
    )


def cross_validate(
    labels: DataFrame, keywords: DataFrame, n_folds: int = 5
) -> DataFrame:
    """Return each label with the keyword rule's type and the model's out-of-fold prediction.

    Descriptions that differ only in case or padding share a fold to prevent data leakage. Features
    are counted once per fold, and the counts are reused to train the models for the other folds.
    """
    fold = pmod(xxhash64(lower(trim("text"))), lit(n_folds)).cast("int")
    examples = get_valid_labels(labels).withColumn("fold", fold)
    other_folds = array_remove(lit(list(range(n_folds))), col("fold"))
    feature_counts = count_features(examples, ["fold"]).withColumn(
        "fold", explode(other_folds)
    )
    predictions = DescriptionModel.from_counts(feature_counts).predict(examples)
    return with_food_type(predictions, keywords, "text", "rule_type").select(
        "label_id",
        col("label").alias("label_type"),
        "rule_type",
        "fold",
        col("prediction").alias("predicted_type"),
    )


def learned_food_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the manual labels, save it, and classify every description."""
    labels, purchases = read_tables(spark, data_dir, "item_labels", "purchases")
    model_path = get_output_path(spark, "models/food_type")
    DescriptionModel.train(get_valid_labels(labels)).save(model_path)
    return predict_food_types(purchases, DescriptionModel.load(spark, model_path))


def food_type_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the classifier, with the keyword rule as a baseline."""
    return cross_validate(*read_tables(spark, data_dir, "item_labels", "food_keywords"))
