"""Audit Bronze files for data that a load would silently drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    concat,
    count_if,
    explode,
    posexplode,
    split,
    when,
)

from tillroll.operators.json_audit import (
    with_fields,
    with_unparsed_text,
    with_validation_result,
)
from tillroll.operators.lines import SILVER_COLUMNS, clean_lines
from tillroll.sources.bronze import ITEM_FIELDS, RECEIPT_SCHEMA, parse_receipts
from tillroll.sources.datasets import replace_parquet
from tillroll.sources.folders import get_output_path
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_table


def validate_files(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Validate every file and overwrite ``quarantine_path`` with those that are not ``ok``.

    File bodies are decoded once and retained only for invalid files.
    """
    is_invalid = col("status") != "ok"
    results = with_validation_result(files).select(
        "file_id", "file_name", "verdict.*", "body"
    )
    validated = materialize(results.withColumn("body", when(is_invalid, col("body"))))
    replace_parquet(validated.where(is_invalid), quarantine_path)
    return validated.drop("body")


def profile_json_fields(files: DataFrame) -> DataFrame:
    """Compute occurrence counts and the first landing time for each field name and JSON type."""
    # Append the distinct fields to the full list so one explode counts both values and files.
    exploded_fields = posexplode(concat("fields", array_distinct("fields"))).alias(
        "place", "field"
    )
    fields = with_fields(files).withColumn("n", array_size("fields"))
    is_distinct_entry = col("place") >= col("n")
    parts = split("field", " ", 3)
    counts = (
        fields.select("landed_at", "n", exploded_fields)
        .groupBy("field")
        .agg(
            count_if(~is_distinct_entry).alias("n_values"),
            count_if(is_distinct_entry).alias("n_files"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )
    field_columns = (
        parts[0].alias("level"),
        parts[2].alias("field_name"),
        parts[1].alias("json_type"),
    )
    field_stats = counts.select(
        *field_columns, "n_values", "n_files", "first_landed_at"
    )
    field_name = col("field_name")
    in_schema = when(col("level") == "item", field_name.isin(*ITEM_FIELDS)).otherwise(
        field_name.isin(*RECEIPT_SCHEMA.names)
    )
    return field_stats.withColumn("in_schema", in_schema)


def recover_skipped_items(files: DataFrame) -> DataFrame:
    """Return cleaned items from lines that start with a complete receipt but are skipped on load.

    Lines are parsed independently, so a malformed line, even the first, does not affect the others.
    """
    lines = explode(split("unread", "\n"))
    unparsed_lines = (
        with_unparsed_text(files).select("file_id", lines).toDF("path", "content")
    )
    receipts = parse_receipts(unparsed_lines).withColumnRenamed(
        "source_file", "file_id"
    )
    return clean_lines(receipts, "file_id", *SILVER_COLUMNS)


def bronze_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's status, receipts and items, and quarantine invalid files."""
    files = read_table(spark, data_dir, "receipt_files")
    return validate_files(files, get_output_path(spark, "quarantine/files"))


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed fields and types, flagging whether each field is in the schema."""
    return profile_json_fields(read_table(spark, data_dir, "receipt_files"))


def bronze_trailing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the items that a load drops from files with one receipt per line (JSON Lines)."""
    return recover_skipped_items(read_table(spark, data_dir, "receipt_files"))
