"""Split deliveries into consecutive batches (waves) to simulate incremental arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx


def wave_number(deliveries: DataFrame, n_waves: int) -> Column:
    """Return each row's zero-based wave index, bucketed by approximate ``landed_at`` quantiles.

    Rows with the same timestamp fall into the same wave, so some waves may be empty.
    """
    landed_at = col("landed_at")
    probabilities = [wave / n_waves for wave in range(1, n_waves + 1)]
    quantiles = percentile_approx(landed_at, probabilities, 100).cast("array<string>")
    cutoffs = (deliveries.agg(quantiles).first()[0] or [])[:-1]
    return sum(
        (
            (landed_at > lit(cutoff).cast("timestamp_ntz")).cast("int")
            for cutoff in cutoffs
        ),
        lit(0),
    )


def split_into_waves(deliveries: DataFrame, n_waves: int) -> list[DataFrame]:
    """Return one DataFrame per wave, with each input row in exactly one of them."""
    wave_index = wave_number(deliveries, n_waves)
    return [deliveries.where(wave_index == wave) for wave in range(n_waves)]
