"""Entity resolution for product descriptions, using shared item codes or text similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, to_json

from tillroll.functions.text import all_non_empty, normalize_name, all_not_null
from tillroll.operators.classify import with_best_keyword
from tillroll.operators.graph import find_connected_components, find_nearest_sources
from tillroll.operators.lines import STORE_PRODUCT_KEYS, count_lines_by_description
from tillroll.operators.similarity import find_similar_pairs
from tillroll.operators.skew import lookup_join
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_table, read_tables


def count_code_usage(purchases: DataFrame) -> DataFrame:
    """Count lines per description, store and code, materialized to scan purchases only once."""
    with_description = purchases.where(all_non_empty("ds_item"))
    return materialize(with_description.groupBy("ds_item", *STORE_PRODUCT_KEYS).count())


def find_shared_codes(code_usage: DataFrame) -> DataFrame:
    """Return the edges between descriptions (``member``) and their shared store codes (``link``).

    Most codes have a single description and connect nothing, so they are excluded from the graph.
    """
    with_code = code_usage.where(all_non_empty(*STORE_PRODUCT_KEYS))
    shared_codes = (
        with_code.groupBy(*STORE_PRODUCT_KEYS)
        .count()
        .where(col("count") > 1)
        .drop("count")
    )
    link = to_json(array(*STORE_PRODUCT_KEYS)).alias("link")
    return lookup_join(with_code, shared_codes, STORE_PRODUCT_KEYS).select(
        col("ds_item").alias("member"), link
    )


def group_descriptions(purchases: DataFrame) -> DataFrame:
    """Return each description with the name, size and line count of its shared-code component."""
    code_usage = count_code_usage(purchases)
    descriptions = code_usage.groupBy("ds_item").agg(F.sum("count").alias("n_lines"))
    components = find_connected_components(
        find_shared_codes(code_usage)
    ).frame.withColumnRenamed("member", "ds_item")
    with_group = materialize(descriptions.join(components, "ds_item", "left"))
    group_stats = (
        with_group.where(all_not_null("group"))
        .groupBy("group")
        .agg(
            F.min("ds_item").alias("name"),
            count("*").alias("size"),
            F.sum("n_lines").alias("lines"),
        )
    )
    return lookup_join(with_group, group_stats, ["group"], "left").select(
        "ds_item",
        coalesce("name", "ds_item").alias("group_name"),
        coalesce("size", lit(1)).alias("group_size"),
        coalesce("lines", "n_lines").alias("group_lines"),
    )


def propagate_categories(purchases: DataFrame, keywords: DataFrame) -> DataFrame:
    """Assign each description the type of its nearest keyword match in the shared-code graph."""
    code_usage = count_code_usage(purchases)
    descriptions = code_usage.select(col("ds_item").alias("member")).distinct()
    classified = materialize(
        with_best_keyword(descriptions, keywords, ["priority"], "member")
    )
    sources = classified.where(all_not_null("priority")).withColumnRenamed(
        "priority", "rank"
    )
    nearest = find_nearest_sources(find_shared_codes(code_usage), sources)
    food_types = keywords.select(col("priority").alias("rank"), "food_type")
    propagated = classified.select("member").join(
        lookup_join(nearest, food_types, ["rank"]), "member", "left"
    )
    return propagated.select(
        col("member").alias("ds_item"),
        "hops",
        col("rank").alias("priority"),
        "food_type",
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group descriptions of the same product across stores using shared item codes."""
    return group_descriptions(read_table(spark, data_dir, "purchases"))


def category_spread_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate food types through shared item codes to descriptions with no keyword match."""
    return propagate_categories(
        *read_tables(spark, data_dir, "purchases", "food_keywords")
    )


def similar_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of descriptions with a character trigram similarity of at least 0.8."""
    descriptions = count_lines_by_description(read_table(spark, data_dir, "purchases"))
    return find_similar_pairs(
        descriptions.select(normalize_name("ds_item").alias("name")), threshold=0.8
    )
