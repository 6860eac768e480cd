"""Two-way fixed effects by least squares, such as price = store effect + product effect."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit

from tillroll.operators.graph import find_connected_components
from tillroll.operators.skew import find_hot_keys, lookup_join
from tillroll.sources.scratch import MaterializedTable, cached, materialize, store
from tillroll.sources.splits import estimate_partition_count

# Adds each link's mean ``value`` (``link_mean``) and row count (``link_size``) to its rows.
LinkSummarizer = Callable[[DataFrame], DataFrame]


def fit_member_effects(observations: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """Fit ``value = member effect + link effect`` to ``(member, link, value)`` rows.

    Rows must be unique by member and link. Returns ``(member, n_links, effect)``. Effects are only
    comparable among members connected through shared links, and are mean-centred within each
    connected component.

    Demeaning values by link eliminates the link effects. What remains is a sparse symmetric system
    with one unknown per member, solved by the preconditioned conjugate gradient variant of
    Chronopoulos and Gear (1989), which needs one pass per iteration. All vectors are columns of a
    materialized table; only scalars are collected to the driver.
    """
    materialized = materialize(observations)
    if find_hot_keys(materialized, ["link"]).pieces:
        effects = _solve(materialized, _summarize_by_join, tolerance)
    else:
        # Cache the rows partitioned and sorted by link to avoid a shuffle and sort per iteration.
        partitioned = materialized.repartition(
            estimate_partition_count(materialized), "link"
        )
        with cached(partitioned.sortWithinPartitions("link")) as by_link:
            effects = _solve(by_link, _summarize_by_window, tolerance)

    with_groups = lookup_join(
        effects, find_connected_components(materialized), ["member"]
    )
    group_means = with_groups.groupBy("group").agg(avg("effect").alias("centre"))
    effect = (col("effect") - col("centre")).alias("effect")
    return lookup_join(with_groups, group_means, ["group"]).select(
        "member", "n_links", effect
    )


def _summarize_by_window(rows: DataFrame) -> DataFrame:
    window = Window.partitionBy("link")
    summary = {
        "link_mean": avg("value").over(window),
        "link_size": count("*").over(window),
    }
    return rows.withColumns(summary)


def _summarize_by_join(rows: DataFrame) -> DataFrame:
    summary = avg("value").alias("link_mean"), count("*").alias("link_size")
    return lookup_join(rows, rows.groupBy("link").agg(*summary), ["link"])


def _initialize_state(summarized: DataFrame) -> MaterializedTable:
    return store(
        summarized.groupBy("member").agg(
            count("*").alias("n_links"),
            # A member with no shared links has an all-zero equation, so any positive scale works.
            greatest(F.sum(1 - 1 / col("link_size")), lit(0.5)).alias("scale"),
            F.sum(col("value") - col("link_mean")).alias("residual"),
            *(
                lit(0.0).alias(name)
                for name in ("effect", "direction", "direction_image")
            ),
        )
    )


def _solve(
    observations: DataFrame, summarize: LinkSummarizer, tolerance: float
) -> DataFrame:
    """Run conjugate gradient until every preconditioned residual is within ``tolerance``."""
    state = _initialize_state(summarize(observations))
    scaled_residual = col("residual") / col("scale")
    prev_norm_sq = prev_alpha = None
    # Exact arithmetic needs at most one iteration per member; the rest allow for rounding error.
    for _ in range(2 * state.n_rows + 10):
        # Matrix-vector product: sum each member's deviations from its link means.
        vector = state.select("member", scaled_residual.alias("value"))
        summarized = summarize(
            lookup_join(observations.drop("value"), vector, ["member"])
        )
        matvec = F.sum(col("value") - col("link_mean")).alias("image")
        prev_state = state
        state = store(
            lookup_join(summarized.groupBy("member").agg(matvec), state, ["member"]),
            size=F.sum(scaled_residual * col("residual")),
            curvature=F.sum(scaled_residual * col("image")),
            largest=F.max(F.abs(scaled_residual)),
        )
        prev_state.discard()
        if (state.metrics["largest"] or 0) <= tolerance:
            return state.frame.select("member", "n_links", "effect")

        norm_sq = state.metrics["size"]
        curvature = state.metrics["curvature"]
        beta = norm_sq / prev_norm_sq if prev_norm_sq else 0.0
        alpha = norm_sq / (
            curvature - (beta * norm_sq / prev_alpha if prev_alpha else 0.0)
        )
        direction = scaled_residual + beta * col("direction")
        direction_image = col("image") + beta * col("direction_image")
        state = state.select(
            "member",
            "n_links",
            "scale",
            (col("residual") - alpha * direction_image).alias("residual"),
            (col("effect") + alpha * direction).alias("effect"),
            direction.alias("direction"),
            direction_image.alias("direction_image"),
        )
        prev_norm_sq, prev_alpha = norm_sq, alpha
    raise ArithmeticError("the member effects did not converge")
