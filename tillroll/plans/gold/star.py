"""Publish Silver as a star schema: a fact table with store and product dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, xxhash64

from tillroll.operators.lines import AMOUNT_COLUMNS, SILVER_COLUMNS
from tillroll.operators.skew import lookup_join
from tillroll.sources.datasets import replace_parquet
from tillroll.sources.folders import get_output_path
from tillroll.sources.scratch import MaterializedTable, store
from tillroll.sources.tables import read_table

# Hash seeds to try. With a billion dimension rows, about 1 seed in 40 has a 64-bit collision.
KEY_SEEDS = 8


class StarSchema(NamedTuple):
    """The published dimension and fact tables."""

    stores: MaterializedTable
    products: MaterializedTable
    facts: DataFrame

    def joined(self) -> DataFrame:
        """Join the fact table to its store and product dimensions."""
        with_stores = lookup_join(self.facts, self.stores, ["store_key"])
        with_products = lookup_join(with_stores, self.products, ["product_key"])
        return with_products.select(*SILVER_COLUMNS, "store_key", "product_key")


def publish_star(purchases: DataFrame, output_dir: str) -> StarSchema:
    """Overwrite the ``stores``, ``products`` and ``facts`` datasets under ``output_dir``.

    Surrogate keys are hashes of the dimension attributes, so they can be computed from each fact
    row and the fact table is written without a join or a shuffle.
    """
    stores, store_key = _publish_dimension(
        purchases, ["store"], "store_key", f"{output_dir}/stores"
    )
    products, product_key = _publish_dimension(
        purchases, ["cd_item", "ds_item", "un"], "product_key", f"{output_dir}/products"
    )
    facts = purchases.select(store_key, product_key, *AMOUNT_COLUMNS, "purchased_at")
    return StarSchema(stores, products, replace_parquet(facts, f"{output_dir}/facts"))


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and return the facts joined back to their dimensions."""
    purchases = read_table(spark, data_dir, "purchases")
    return publish_star(purchases, get_output_path(spark, "gold/star")).joined()


def _publish_dimension(
    purchases: DataFrame, columns: Sequence[str], key_name: str, path: str
) -> tuple[MaterializedTable, Column]:
    """Write a dimension table using the first hash seed that produces no key collisions."""
    distinct_rows = purchases.select(*columns).distinct()
    for seed in range(KEY_SEEDS):
        key = _row_key(columns, seed).alias(key_name)
        dimension = store(
            distinct_rows.select(key, *columns), partial(replace_parquet, path=path)
        )
        if dimension.frame.groupBy(key_name).count().where(col("count") > 1).isEmpty():
            return dimension, key
    raise OverflowError(f"{path} has too many rows for 64-bit hash keys")


def _row_key(columns: Sequence[str], seed: int) -> Column:
    # xxhash64 skips nulls, so add null flags to distinguish ('a', null) from (null, 'a').
    return xxhash64(lit(seed), *columns, *map(isnull, columns))
