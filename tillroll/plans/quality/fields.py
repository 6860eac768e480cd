"""Row-level validation and repair of receipts and line items, requiring no shuffle."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, when

from tillroll.functions.amounts import comma_decimal, grouped_decimal, is_finite
from tillroll.functions.dates import repaired_purchase_time
from tillroll.functions.fiscal import normalize_access_key, access_key_status
from tillroll.functions.text import is_blank, all_not_null
from tillroll.operators.lines import (
    AMOUNT_COLUMNS,
    SILVER_COLUMNS,
    flatten_receipts,
    parse_amounts,
)
from tillroll.sources.datasets import replace_parquet
from tillroll.sources.folders import get_output_root
from tillroll.sources.splits import repartition_small_scan
from tillroll.sources.tables import read_table


def line_checks() -> dict[str, Column]:
    """Return the validation predicates for a flattened line item, keyed by field name."""
    return {
        "descricao": ~is_blank("ds_item"),
        "store": ~is_blank("store"),
        "purchase_date": all_not_null("purchased_at"),
        **{
            name: is_finite(comma_decimal(name)).eqNullSafe(True)
            for name in AMOUNT_COLUMNS
        },
    }


def validate_and_route_lines(
    receipts: DataFrame, quarantine_path: str, silver_path: str
) -> DataFrame:
    """Write cleaned valid lines to ``silver_path`` and invalid lines to ``quarantine_path``.

    Overwrites both datasets and returns the quarantined lines, with their raw values and failure
    reasons.
    """
    lines = flatten_receipts(
        receipts, "receipt_id", "line_no", *SILVER_COLUMNS, "purchase_date"
    )
    checks = line_checks()
    is_valid = reduce(operator.and_, checks.values())
    replace_parquet(
        parse_amounts(lines.where(is_valid)).drop("purchase_date"), silver_path
    )
    failures = array_compact(
        array(*(when(~checks[name], name) for name in sorted(checks)))
    )
    invalid_lines = lines.where(~is_valid).withColumn("reasons", failures)
    return replace_parquet(invalid_lines.drop("purchased_at"), quarantine_path)


def find_total_mismatches(purchases: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return lines whose ``gap`` between total and quantity times price exceeds ``tolerance``."""
    raw_gap = col("vl_total") - col("qtde") * col("vl_unit")
    has_finite_amounts = (
        is_finite("qtde") & is_finite("vl_unit") & is_finite("vl_total")
    )
    # Decimal rounding is slow, so pre-filter to the few lines near or above the tolerance.
    candidates = purchases.where(
        has_finite_amounts & (F.abs(raw_gap) > tolerance - 1e-5)
    )
    return candidates.withColumn("gap", F.round(raw_gap, 5)).where(
        F.abs("gap") > tolerance
    )


def flatten_keep_empty_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten receipts into numbered raw lines, with a placeholder line 0 per empty receipt."""
    receipts = read_table(spark, data_dir, "receipts")
    return flatten_receipts(
        receipts, "receipt_id", "line_no", *SILVER_COLUMNS, keep_empty=True
    )


def parse_grouped_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse line amounts as exact decimals, including formats such as ``R$ 1.234,56``."""
    receipts = repartition_small_scan(
        read_table(spark, data_dir, "receipts"), "receipt_id"
    )
    lines = flatten_receipts(receipts, "receipt_id", "line_no", *AMOUNT_COLUMNS)
    return lines.withColumns({name: grouped_decimal(name) for name in AMOUNT_COLUMNS})


def item_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid lines to Silver and return the quarantined lines with their failure reasons."""
    receipts = repartition_small_scan(
        read_table(spark, data_dir, "receipts"), "receipt_id"
    )
    root = get_output_root(spark)
    quarantined = validate_and_route_lines(
        receipts, f"{root}/quarantine/lines", f"{root}/silver/checked_lines"
    )
    return quarantined.select("receipt_id", "line_no", "reasons")


def repair_purchase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each receipt's purchase time in any supported format and report the matched format."""
    receipts = read_table(spark, data_dir, "receipts")
    repaired = receipts.withColumn("reading", repaired_purchase_time("purchase_date"))
    return repaired.select("receipt_id", "reading.*")


def access_key_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each receipt's fiscal access key for use as a merge key."""
    return read_table(spark, data_dir, "receipts").select(
        "receipt_id",
        normalize_access_key("access_key").alias("access_key"),
        access_key_status("access_key", "cnpj").alias("status"),
    )


def line_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Silver lines whose total differs from quantity times unit price by over a cent."""
    return find_total_mismatches(read_table(spark, data_dir, "purchases"))
