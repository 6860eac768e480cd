"""Flatten nested receipts into line items for the Silver and Gold layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    posexplode_outer,
    struct,
)

from tillroll.functions.amounts import comma_decimal
from tillroll.functions.columns import array_length
from tillroll.functions.dates import purchase_time

# Maps raw item fields to Silver column names.
ITEM_COLUMNS = {
    "codigo": "cd_item",
    "descricao": "ds_item",
    "qtde": "qtde",
    "un": "un",
    "vl_unit": "vl_unit",
    "vl_total": "vl_total",
}
SILVER_COLUMNS = (*ITEM_COLUMNS.values(), "store", "purchased_at")
AMOUNT_COLUMNS = ("qtde", "vl_unit", "vl_total")

# Silver has no primary key. These keys identify a product within a store and a basket.
STORE_PRODUCT_KEYS = ("store", "cd_item")
BASKET_KEYS = ("store", "purchased_at")
# Product key ordered for faster sorting: comparisons resolve sooner on codes than on store names.
PRODUCT_STORE_KEYS = ("cd_item", "store")

# Maps Silver column names to their English names in Gold.
GOLD_COLUMN_NAMES = {
    "cd_item": "CODE",
    "ds_item": "DESCRIPTION",
    "qtde": "QUANTITY",
    "un": "UNIT",
    "vl_unit": "UNIT_PRICE",
    "vl_total": "TOTAL_PRICE",
    "store": "STORE",
    "purchased_at": "PURCHASED_AT",
}


def flatten_receipts(
    receipts: DataFrame, *columns: str, keep_empty: bool = False
) -> DataFrame:
    """Explode ``purchase`` into one row per line item, leaving item fields unparsed.

    ``columns`` may include Silver columns (all by default), other receipt columns, or the 1-based
    ``line_no``. Only the requested item fields are read from storage. Receipts with no line items
    are dropped, unless ``keep_empty`` is set, in which case they yield one row with ``line_no`` 0.
    """
    columns = columns or SILVER_COLUMNS
    fields = {name: field for field, name in ITEM_COLUMNS.items() if name in columns}
    # Zip the requested fields for nested schema pruning; a direct explode reads every field.
    zipped = arrays_zip(
        *(col("purchase")[field].alias(field) for field in fields.values())
    )
    items = zipped if 0 < len(fields) < len(ITEM_COLUMNS) else col("purchase")
    explode = posexplode_outer if keep_empty else posexplode
    timestamped = receipts.withColumn("purchased_at", purchase_time("purchase_date"))
    lines = timestamped.select("*", explode(items).alias("_place", "_item"))
    line_no = coalesce(col("_place") + 1, lit(0))
    values = {name: col("_item")[field] for name, field in fields.items()}
    return lines.withColumns({"line_no": line_no, **values}).select(*columns)


def parse_amounts(
    lines: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS
) -> DataFrame:
    """Parse decimal-comma string columns as doubles, replacing the original columns."""
    return lines.withColumns({name: comma_decimal(name) for name in columns})


def clean_lines(
    receipts: DataFrame, *columns: str, keep_empty: bool = False
) -> DataFrame:
    """Apply ``flatten_receipts`` and parse amounts as doubles to match the Silver schema."""
    lines = flatten_receipts(receipts, *columns, keep_empty=keep_empty)
    return parse_amounts(
        lines, [name for name in lines.columns if name in AMOUNT_COLUMNS]
    )


def line_count() -> Column:
    """Count a receipt's line items, reading only the shortest item field."""
    return array_length("purchase.un")


def line_content(item: Column) -> Column:
    """Normalize a ``purchase`` element for comparison, treating null as a struct of nulls."""
    return struct(*(item[field].alias(field) for field in ITEM_COLUMNS))


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str], *, strict: bool = True
) -> DataFrame:
    """Rename columns using case-insensitive matching.

    Raises ``ValueError`` for missing columns unless ``strict`` is false. Spark silently ignores
    them, which leads to downstream errors that are hard to trace.
    """
    existing = {column.lower() for column in df.columns}
    missing = [name for name in mapping if name.lower() not in existing]
    if strict and missing:
        raise ValueError(f"cannot rename {missing}: the columns are {df.columns}")
    renames = {old.lower(): new for old, new in mapping.items()}
    return df.toDF(*(renames.get(column.lower(), column) for column in df.columns))


def uppercase_column_names(df: DataFrame) -> DataFrame:
    """Convert column names to uppercase for BI tools."""
    return df.toDF(*map(str.upper, df.columns))


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Convert column names to lowercase for use within the library."""
    return df.toDF(*map(str.lower, df.columns))


def count_lines_by_description(purchases: DataFrame) -> DataFrame:
    """Return ``n_lines`` per distinct non-null description, so each is processed only once."""
    with_description = purchases.where(col("ds_item").isNotNull())
    return with_description.groupBy("ds_item").agg(count("*").alias("n_lines"))
