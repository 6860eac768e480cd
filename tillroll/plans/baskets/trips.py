"""Hourly shopping patterns and basket segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    from_json,
    hour,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform_values,
    weekday,
)
from pyspark.sql.types import StructType

from tillroll.functions.amounts import total_spend
from tillroll.functions.text import all_not_null
from tillroll.operators.classify import with_food_type
from tillroll.operators.lines import BASKET_KEYS
from tillroll.operators.quantiles import median, rank_and_group_histogram
from tillroll.operators.skew import lookup_join
from tillroll.sources.scratch import materialize, store
from tillroll.sources.tables import read_table, read_tables


def aggregate_baskets_by_hour(purchases: DataFrame) -> DataFrame:
    """Compute basket count, mean size and exact median value by weekday (1 is Monday) and hour."""
    baskets = (
        purchases.where(all_not_null(*BASKET_KEYS))
        .groupBy(*BASKET_KEYS)
        .agg(F.count("*").alias("n_lines"), total_spend("vl_total").alias("value"))
    )
    time_columns = {
        "weekday_no": weekday("purchased_at") + 1,
        "hour_no": hour("purchased_at"),
    }
    histogram = (
        baskets.withColumns(time_columns)
        .groupBy(*time_columns, "value")
        .agg(F.count("*").alias("n"), F.sum("n_lines").alias("n_lines"))
    )
    return rank_and_group_histogram(histogram, list(time_columns), ["value"], "n").agg(
        F.sum("n").alias("n_baskets"),
        (F.sum("n_lines") / F.sum("n")).alias("mean_lines"),
        median("value").alias("median_value"),
    )


def build_basket_profiles(purchases: DataFrame, keywords: DataFrame) -> DataFrame:
    """Compute each basket's ``n_lines`` and ``profile``, its share of lines per food type.

    The profile is a map keyed by a zero-based index of all purchased food types, sorted by name.
    """
    lines = with_food_type(
        purchases.where(all_not_null(*BASKET_KEYS)).select(*BASKET_KEYS, "ds_item"),
        keywords,
    )
    counts = materialize(lines.groupBy(*BASKET_KEYS, "food_type").count())
    food_types = counts.select("food_type").distinct()
    type_index = (
        row_number().over(
            Window.partitionBy(all_not_null("food_type")).orderBy("food_type")
        )
        - 1
    )
    baskets = (
        lookup_join(counts, food_types.withColumn("number", type_index), ["food_type"])
        .groupBy(*BASKET_KEYS)
        .agg(
            F.sum("count").alias("n_lines"),
            map_from_entries(collect_list(struct("number", "count"))).alias("profile"),
        )
    )
    shares = transform_values("profile", lambda _, count: count / col("n_lines"))
    return baskets.withColumn("profile", shares)


def segment_baskets(
    profiles: DataFrame, n_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Replace ``profile`` with a k-means ``segment`` and the ``distance`` to its centroid."""
    stored = store(profiles, last=F.max(array_max(map_keys("profile"))))
    if stored.n_rows == 0:
        return stored.frame.drop("profile").withColumns(
            {"segment": lit(0), "distance": lit(0.0)}
        )
    features = stored.frame.withColumn(
        "features", _to_sparse_vector("profile", stored.metrics["last"] + 1)
    )
    kmeans = KMeans(
        k=n_segments, seed=seed, maxIter=100, tol=2e-3, predictionCol="segment"
    )
    clustered = materialize(kmeans.fit(features).transform(features).drop("features"))

    def squared_difference(_: Column, share: Column, mean: Column) -> Column:
        return (coalesce(share, lit(0.0)) - mean) ** 2

    # Safe to broadcast: the centroids are no larger than the centres k-means already broadcast.
    with_centroids = clustered.join(broadcast(_compute_centroids(clustered)), "segment")
    squared_diffs = map_values(map_zip_with("profile", "mean", squared_difference))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return with_centroids.select(
        *profiles.drop("profile").columns, "segment", distance.alias("distance")
    )


def shopping_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basket count, size and value by weekday and hour."""
    return aggregate_baskets_by_hour(read_table(spark, data_dir, "purchases"))


def basket_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster baskets into six segments by their mix of food types."""
    purchases, keywords = read_tables(spark, data_dir, "purchases", "food_keywords")
    return segment_baskets(build_basket_profiles(purchases, keywords))


def _to_sparse_vector(map_col: str, size: int) -> Column:
    """Convert a map to a sparse vector via JSON, as only Spark's readers build one without Python."""
    entries = sort_array(map_entries(map_col))
    vector = struct(lit(0), lit(size), entries["key"], entries["value"])
    typed_vector = vector.cast(VectorUDT.sqlType().simpleString()).alias("vector")
    return from_json(
        to_json(struct(typed_vector)), StructType().add("vector", VectorUDT())
    ).vector


def _compute_centroids(clustered: DataFrame) -> DataFrame:
    shares = clustered.select("segment", posexplode("profile"))
    sums = shares.groupBy("segment", "key").agg(
        F.sum("value").alias("total"), count_if(col("pos") == 0).alias("n_first")
    )
    n_baskets = F.sum("n_first").over(Window.partitionBy("segment"))
    means = sums.select(
        "segment", struct("key", col("total") / n_baskets).alias("entry")
    )
    return means.groupBy("segment").agg(
        map_from_entries(collect_list("entry")).alias("mean")
    )
