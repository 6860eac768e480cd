"""Column-level data profiling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, trim, when

from tillroll.functions.amounts import is_finite
from tillroll.functions.columns import sum_or_zero
from tillroll.sources.tables import read_table


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, invalid and exact distinct counts, min and max.

    Blank strings and non-finite doubles are invalid. For string columns, min and max are lengths.
    Each column is aggregated separately, which for Parquet adds up to a single full scan.
    """
    return reduce(
        DataFrame.union, (_profile_column(df, name, dtype) for name, dtype in df.dtypes)
    )


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each Silver column to check data quality after a load."""
    return profile_columns(read_table(spark, data_dir, "purchases"))


def _profile_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    value, count = col("value"), col("count")
    if dtype == "string":
        is_invalid = trim(value) == ""
        range_value = length(value)
    elif dtype == "double":
        is_invalid = ~is_finite(value)
        range_value = when(is_finite(value), value)
    else:
        is_invalid = lit(False)
        range_value = lit(None)
    value_counts = df.groupBy(col(name).alias("value")).count()
    return value_counts.agg(
        lit(name.lower()).alias("column_name"),
        sum_or_zero(count).alias("n_rows"),
        sum_or_zero(when(value.isNull(), count)).alias("n_null"),
        sum_or_zero(when(is_invalid, count)).alias("n_unusable"),
        F.count(value).alias("n_distinct"),
        F.min(range_value.cast("double")).alias("min_value"),
        F.max(range_value.cast("double")).alias("max_value"),
    )
