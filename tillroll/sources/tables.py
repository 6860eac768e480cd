"""Schemas and readers for input tables, each stored as ``<name>.parquet`` in a data folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.sources.database import SilverDatabase
from tillroll.sources.scratch import materialize

PURCHASES = "purchases"
SOURCE_SETTING = "spark.tillroll.purchases.source"

ITEM_TYPE = "struct<codigo:string,descricao:string,qtde:string,un:string,vl_unit:string,vl_total:string>"
_KEYWORDS_SCHEMA = "priority bigint, keyword string, food_type string, is_food string"

SCHEMAS = {
    "receipt_files": "file_id bigint, file_name string, landed_at timestamp_ntz, body string",
    "receipts": (
        "receipt_id bigint, landed_at timestamp_ntz, store string, cnpj string, "
        "store_state_code string, store_address string, purchase_date string, "
        f"access_key string, purchase array<{ITEM_TYPE}>"
    ),
    "purchases": (
        "cd_item string, ds_item string, qtde double, un string, vl_unit double, "
        "vl_total double, store string, purchased_at timestamp_ntz"
    ),
    "item_filters": "filter_id bigint, item string, loja string",
    "saved_searches": "search_id bigint, item string, loja string",
    "food_keywords": _KEYWORDS_SCHEMA,
    "revised_keywords": _KEYWORDS_SCHEMA,
    "item_labels": "label_id bigint, description string, food_type string",
}


def uses_live_silver(spark: SparkSession) -> bool:
    """Return whether ``purchases`` is read from the Silver database instead of the data folder."""
    source = spark.conf.get(SOURCE_SETTING, "folder")
    if source not in ("folder", "database"):
        raise ValueError(f"{SOURCE_SETTING} is folder or database, not {source!r}")
    return source == "database"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema, avoiding a schema inference job.

    A live Silver table is materialized once, so that repeated scans see the same snapshot.
    """
    if name == PURCHASES and uses_live_silver(spark):
        purchases = SilverDatabase.for_session(spark).read(PURCHASES)
        return materialize(purchases.to(StructType.fromDDL(SCHEMAS[PURCHASES])))
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the plan, so reading it runs no tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
