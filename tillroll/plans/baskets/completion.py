"""Item recommendations for basket completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
)

from tillroll.functions.dates import truncate_to_month
from tillroll.operators.lines import BASKET_KEYS
from tillroll.operators.ordered import top_per_group
from tillroll.operators.pairs import find_frequent_pairs
from tillroll.operators.skew import lookup_join, aggregate_by_keys
from tillroll.plans.baskets.together import get_basket_lines
from tillroll.sources.scratch import MaterializedTable, materialize, store
from tillroll.sources.tables import read_table

# Minimum support count, confidence and lift for an association rule. Items that are merely
# popular are scored by their share of the store's baskets instead.
MIN_BASKETS = 5
MIN_CONFIDENCE = 0.02
MIN_LIFT = 2
# Minimum share of a store's baskets that must contain an item for it to count as a staple.
MIN_STORE_SHARE = 0.02
# Stores with more staples than this skip rule pruning, so their baskets carry no staple list.
MAX_LISTED_STAPLES = 500


def suggest_items(
    history: DataFrame, visible: DataFrame, n_suggestions: int = 5
) -> DataFrame:
    """Return ranked ``suggestions`` for each basket in ``visible``, omitting baskets with none.

    Both inputs have one row per basket and item, as in ``get_distinct_basket_items``. An item's
    score is the share of the store's past baskets that contain it, plus the highest confidence
    among the rules that suggest it from a visible item.
    """
    staples = store(_staples(history))
    rule_candidates = _apply_association_rules(
        visible, _rules(history), staples.frame, n_suggestions
    )
    staple_candidates = lookup_join(
        visible.select(*BASKET_KEYS).distinct(), staples, ["store"]
    )
    seen_items = visible.select(
        *BASKET_KEYS, col("item").alias("suggestion"), lit(True).alias("visible")
    )
    candidates = rule_candidates.unionByName(staple_candidates, True).unionByName(
        seen_items, True
    )
    return aggregate_by_keys(
        candidates, BASKET_KEYS, lambda df: _top_unseen_suggestions(df, n_suggestions)
    )


def backtest_suggestions(purchases: DataFrame) -> DataFrame:
    """Hold out one item per multi-item basket in the latest month and predict it from earlier months.

    Stores and items go through many shuffles, so they are encoded as order-preserving integers.
    """
    lines = get_basket_lines(purchases)
    store_codes, item_codes = (
        _build_encoding_table(lines, name) for name in ("store", "item")
    )
    encoded = materialize(
        _map_column_values(
            _map_column_values(lines, "store", store_codes), "item", item_codes
        )
    )
    month = unix_date(truncate_to_month("purchased_at"))
    basket_items = store(
        aggregate_by_keys(encoded, BASKET_KEYS, lambda df: df.distinct()),
        latest=F.max(month),
    )
    is_latest_month = month == lit(basket_items.metrics["latest"])
    test_items = basket_items.frame.where(is_latest_month)
    test_baskets = test_items.groupBy(*BASKET_KEYS).agg(
        F.max("item").alias("hidden_item"), count("*").alias("n")
    )
    holdout = store(test_baskets.where(col("n") > 1).drop("n"))
    visible = lookup_join(test_items, holdout, BASKET_KEYS).where(
        col("item") != col("hidden_item")
    )

    predictions = suggest_items(
        basket_items.frame.where(~is_latest_month),
        materialize(visible.drop("hidden_item")),
    )
    store_labels, item_labels = (
        codes.select("number", "text") for codes in (store_codes, item_codes)
    )
    exploded = materialize(predictions.select(*BASKET_KEYS, posexplode("suggestions")))
    decoded = _map_column_values(
        exploded.toDF(*BASKET_KEYS, "place", "suggestion"), "suggestion", item_labels
    )
    results = _map_column_values(holdout.frame, "hidden_item", item_labels)
    results = _map_column_values(
        results.join(_collect_suggestions(decoded), list(BASKET_KEYS), "left"),
        "store",
        store_labels,
    )
    suggestions = coalesce("suggestions", array().cast("array<string>"))
    return results.withColumns(
        {
            "suggestions": suggestions,
            "hit": array_contains(suggestions, col("hidden_item")),
        }
    )


def basket_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest item suggestions on the latest month's baskets and flag the hits."""
    return backtest_suggestions(read_table(spark, data_dir, "purchases"))


def _build_encoding_table(df: DataFrame, name: str) -> MaterializedTable:
    """Build an order-preserving ``(text, number)`` dictionary encoding for a column."""
    distinct_values = df.select(col(name).alias("text")).distinct().orderBy("text")
    return store(distinct_values.withColumn("number", monotonically_increasing_id()))


def _map_column_values(
    df: DataFrame, name: str, mapping: MaterializedTable
) -> DataFrame:
    """Map the values of column ``name`` from the first column of ``mapping`` to the second."""
    source, target = map(col, mapping.frame.columns)
    joined = lookup_join(
        df, mapping.select(source.alias(name), target.alias("_new")), [name]
    )
    return joined.withColumn(name, col("_new")).select(df.columns)


def _apply_association_rules(
    visible: DataFrame, rules: DataFrame, staples: DataFrame, n_suggestions: int
) -> DataFrame:
    """Return ``suggestion`` and ``confidence`` per basket for rules that can affect its top N.

    For each item, enough top-confidence rules are kept to fill the list even if they also suggest
    every visible item. A lower-ranked rule can only outscore those if it suggests a staple.
    """
    confidence_window = Window.partitionBy("item").orderBy(
        desc("confidence"), "suggestion"
    )
    ranked_rules = rules.withColumn("rank", row_number().over(confidence_window))
    basket_sizes = visible.groupBy(*BASKET_KEYS).agg(count("*").alias("n_visible"))
    staple_hashes = when(
        count("*") <= MAX_LISTED_STAPLES, collect_list(F.hash("suggestion"))
    )
    store_staples = staples.groupBy("store").agg(
        count("*").alias("n_staples"), staple_hashes.alias("staples")
    )
    antecedents = lookup_join(
        lookup_join(visible, basket_sizes, BASKET_KEYS, "left"),
        store_staples,
        ["store"],
        "left",
    )
    is_low_ranked = (col("rank") >= col("n_visible") + n_suggestions).eqNullSafe(True)
    is_non_staple = array_contains("staples", F.hash("suggestion")).eqNullSafe(False)
    can_prune = is_low_ranked & (isnull("n_staples") | is_non_staple)
    candidates = lookup_join(materialize(antecedents), ranked_rules, ["item"])
    return candidates.where(~can_prune).select(*BASKET_KEYS, "suggestion", "confidence")


def _top_unseen_suggestions(candidates: DataFrame, n_suggestions: int) -> DataFrame:
    score = sum(coalesce(F.max(name), lit(0.0)) for name in ("confidence", "share"))
    scored = candidates.groupBy(*BASKET_KEYS, "suggestion").agg(
        score.alias("score"), count("visible").alias("n_visible")
    )
    unseen = scored.where(col("n_visible") == 0)
    return _collect_suggestions(
        top_per_group(unseen, BASKET_KEYS, [desc("score"), "suggestion"], n_suggestions)
    )


def _collect_suggestions(ranked: DataFrame) -> DataFrame:
    sorted_suggestions = sort_array(collect_list(struct("place", "suggestion")))[
        "suggestion"
    ]
    return ranked.groupBy(*BASKET_KEYS).agg(sorted_suggestions.alias("suggestions"))


def _rules(history: DataFrame) -> DataFrame:
    """Mine ``(item, suggestion, confidence)`` rules from frequent pairs, in both directions."""
    pairs = find_frequent_pairs(history, BASKET_KEYS, MIN_BASKETS)
    lift = col("n_both") / col("n_a") * col("n_baskets") / col("n_b")
    rule_structs = (
        struct(
            col(f"item_{antecedent}").alias("item"),
            col(f"item_{consequent}").alias("suggestion"),
            # Smooth the denominator so that low-support rules don't get inflated confidence.
            (col("n_both") / (col(f"n_{antecedent}") + 4 * MIN_BASKETS)).alias(
                "confidence"
            ),
        )
        for antecedent, consequent in ("ab", "ba")
    )
    rules = pairs.where(lift >= MIN_LIFT).select(inline(array(*rule_structs)))
    return rules.where(col("confidence") >= MIN_CONFIDENCE)


def _staples(history: DataFrame) -> DataFrame:
    """Return ``(store, suggestion, share)`` for each store's most frequently bought items."""
    keys = ["store", "suggestion"]
    sales = history.select("store", col("item").alias("suggestion"))
    item_counts = aggregate_by_keys(
        sales, keys, lambda df: df.groupBy(keys).agg(count("*").alias("n"))
    )
    basket_counts = history.groupBy("store").agg(
        count_distinct("purchased_at").alias("n_baskets")
    )
    share = (col("n") / col("n_baskets")).alias("share")
    shares = lookup_join(item_counts, basket_counts, ["store"]).select(
        "store", "suggestion", share
    )
    return shares.where(col("share") >= MIN_STORE_SHARE)
