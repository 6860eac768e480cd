"""Price anomaly checks against each store product's median or previous price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when

from tillroll.functions.amounts import is_positive
from tillroll.functions.text import all_non_empty, all_not_null
from tillroll.operators.lines import PRODUCT_STORE_KEYS, STORE_PRODUCT_KEYS, clean_lines
from tillroll.operators.ordered import add_window_columns
from tillroll.operators.quantiles import median, rank_and_group_histogram
from tillroll.operators.skew import can_broadcast, lookup_join
from tillroll.sources.scratch import materialize, store
from tillroll.sources.splits import repartition_small_scan
from tillroll.sources.tables import read_table, read_tables


def find_price_outliers(
    purchases: DataFrame, factor: float = 4, min_lines: int = 5
) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below their product's exact median.

    A product can only have outliers if its max/min price ratio is at least ``factor``, so the
    expensive median is computed only for those few products.
    """
    price = col("vl_unit")
    median_price = col("median_price")
    lines = purchases.where(
        all_non_empty(*STORE_PRODUCT_KEYS) & is_positive(price)
    ).select(*STORE_PRODUCT_KEYS, "ds_item", "purchased_at", price)
    is_candidate = (count("*") >= min_lines) & (F.max(price) >= F.min(price) * factor)
    products = lines.groupBy(*STORE_PRODUCT_KEYS).agg(is_candidate.alias("is_suspect"))
    candidates = materialize(
        lookup_join(
            lines, products.where("is_suspect"), STORE_PRODUCT_KEYS, "left_semi"
        )
    )
    histogram = candidates.groupBy(*STORE_PRODUCT_KEYS, price).count()
    medians = rank_and_group_histogram(
        histogram, STORE_PRODUCT_KEYS, ["vl_unit"], "count"
    ).agg(median("vl_unit").alias("median_price"))
    is_outlier = (price > median_price * factor) | (price < median_price / factor)
    return lookup_join(candidates, medians, STORE_PRODUCT_KEYS).where(is_outlier)


def with_previous_price(receipts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add the latest strictly earlier Silver price to each priced, timestamped receipt line.

    This as-of join unions incoming lines with historical prices and forward-fills within each
    product, so no line is joined to a product's full history. For a small batch, the history is
    filtered to the batch's products before the shuffle.
    """
    is_valid = all_not_null("purchased_at") & is_positive("vl_unit")
    price_cols = [*STORE_PRODUCT_KEYS, "purchased_at", "vl_unit"]
    incoming = store(
        clean_lines(receipts, *price_cols, "receipt_id", "line_no").where(is_valid)
    )
    history = purchases.where(is_valid & all_non_empty(*STORE_PRODUCT_KEYS)).select(
        *price_cols
    )
    if can_broadcast(incoming):
        history = lookup_join(
            history,
            incoming.select(*STORE_PRODUCT_KEYS),
            STORE_PRODUCT_KEYS,
            "left_semi",
        )

    # On timestamp ties, incoming lines sort first, then historical prices in descending order.
    timeline = incoming.frame.unionByName(
        history, allowMissingColumns=True
    ).withColumns({"is_known": isnull("line_no"), "cheapness": -col("vl_unit")})
    forward_filled = add_window_columns(
        materialize(timeline),
        PRODUCT_STORE_KEYS,
        ["purchased_at", "is_known", "cheapness"],
        previous={"last": when(col("is_known"), struct("purchased_at", "vl_unit"))},
    )
    return forward_filled.where(~col("is_known")).select(
        "receipt_id",
        "line_no",
        "purchased_at",
        "vl_unit",
        col("last.purchased_at").alias("previous_at"),
        col("last.vl_unit").alias("previous_price"),
        (col("vl_unit") / col("last.vl_unit")).alias("price_ratio"),
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit price outliers, such as those caused by a misplaced decimal separator."""
    return find_price_outliers(read_table(spark, data_dir, "purchases"))


def incoming_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each incoming price with the last known price before the purchase."""
    receipts, purchases = read_tables(spark, data_dir, "receipts", "purchases")
    return with_previous_price(
        repartition_small_scan(receipts, "receipt_id"), purchases
    )
