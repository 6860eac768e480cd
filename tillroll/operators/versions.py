"""Deduplication of repeated deliveries of the same receipt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit, max_by, struct

from tillroll.functions.fiscal import normalize_access_key

# Order deliveries by landing time, with the receipt id as a tie-breaker.
ARRIVAL_ORDER = ("landed_at", "receipt_id")


def arrival_sort_key() -> Column:
    """Return a sort key that orders deliveries by arrival."""
    return struct(*ARRIVAL_ORDER)


def receipt_dedup_key() -> Column:
    """Return a receipt's deduplication key: its normalized fiscal access key.

    Deliveries without an access key fall back to their own id, so they are neither merged nor
    skewed into one task. The fallback contains a space, so it cannot collide with an access key.
    """
    return coalesce(
        normalize_access_key("access_key"), concat(lit("delivery "), "receipt_id")
    )


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each receipt, using partial aggregation before the shuffle."""
    latest = max_by(struct(*deliveries.columns), arrival_sort_key()).alias("latest")
    return (
        deliveries.groupBy(receipt_dedup_key().alias("identity"))
        .agg(latest)
        .select("latest.*")
    )
