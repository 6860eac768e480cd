"""Test joins and window operations on skewed data where one key holds a third of the rows."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tests.compare import assert_same_rows, get_physical_plan, to_tuples
from tillroll.operators import skew
from tillroll.operators.ordered import add_window_columns
from tillroll.operators.quantiles import median, percentile, rank_and_group_histogram
from tillroll.sources.scratch import materialize, store
from tillroll.sources.tables import inline_table

N_ROWS = 6000


@pytest.fixture(autouse=True)
def as_on_large_data(monkeypatch, configure):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows: a third with key 0, a third with a null key, the rest across many keys."""
    rng = random.Random(0)
    keys = [rng.choice([0, None, rng.randrange(1, 400)]) for _ in range(N_ROWS)]
    records = [
        (key, position, rng.randrange(-50, 500)) for position, key in enumerate(keys)
    ]
    rng.shuffle(records)
    return materialize(
        inline_table(spark, records, "key int, place int, value int").repartition(16)
    )


def largest_partition_fraction(df) -> float:
    partition_sizes = [
        n for _, n in to_tuples(df.groupBy(spark_partition_id()).agg(count("check")))
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_find_hot_keys_detects_only_skewed_keys(rows):
    assert len(skew.find_hot_keys(rows, ["key"]).pieces) == 2
    assert not skew.find_hot_keys(rows, ["place"]).pieces


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, configure, rows, how):
    configure(skew.BROADCAST_SETTING, 0)
    lookup_rows = [(key, name) for key in [None, *range(0, 400, 2)] for name in "ab"]
    lookup_df = inline_table(spark, lookup_rows, "key bigint, name string")
    joined_df = skew.lookup_join(rows, lookup_df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, rows.join(lookup_df, "key", how))


def test_salting_distributes_duplicate_rows_across_partitions(spark, configure, rows):
    configure(skew.BROADCAST_SETTING, 0)
    configure("spark.sql.shuffle.partitions", 32)
    lookup_df = inline_table(
        spark, [(key, True) for key in range(400)], "key int, check boolean"
    )
    assert (
        largest_partition_fraction(
            skew.lookup_join(rows.select("key"), lookup_df, ["key"])
        )
        < 0.2
    )


def test_broadcast_depends_on_measured_size(spark, configure, rows):
    lookup = store(inline_table(spark, [(0, "x" * 1000)], "key int, name string"))
    assert (lookup.n_rows, lookup.n_bytes) == (1, 1016)
    for threshold, is_broadcast in [(1016, True), (1015, False)]:
        configure(skew.BROADCAST_SETTING, threshold)
        assert (
            "Broadcast" in get_physical_plan(skew.lookup_join(rows, lookup, ["key"]))
        ) == is_broadcast


def test_lookup_join_respects_disabled_auto_broadcast(spark, configure, rows):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = inline_table(spark, [(0,)], "key int")
    assert "Broadcast" not in get_physical_plan(
        skew.lookup_join(rows, lookup_df, ["key"])
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_skew_aware_window_matches_native_window(rows, keys):
    value_col = col("value")
    sparse_col = when(col("value") == 7, col("place"))
    result_df = add_window_columns(
        rows,
        keys,
        ["place"],
        running={"sum": value_col},
        totals={"all": value_col},
        previous={"at": sparse_col},
    )
    partition_window = Window.partitionBy(*keys)
    preceding_window = partition_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = rows.select(
        "*",
        F.sum(value_col).over(partition_window.orderBy("place")),
        F.sum(value_col).over(partition_window),
        F.max(sparse_col).over(preceding_window),
    )
    assert_same_rows(result_df, expected_df)


def test_skew_aware_window_distributes_duplicate_rows_across_partitions(
    configure, rows
):
    configure("spark.sql.shuffle.partitions", 32)
    duplicates_df = rows.select("key", (col("place") * 0).alias("place"))
    numbered_df = add_window_columns(
        duplicates_df, ["key"], ["place"], running={"check": lit(1)}
    )
    assert numbered_df.distinct().count() == N_ROWS
    assert largest_partition_fraction(numbered_df) < 0.2


def test_quantiles_are_exact_for_hot_keys(rows):
    values_by_key = defaultdict(list)
    for key, _, value in to_tuples(rows.orderBy("value")):
        values_by_key[key].append(value)
    expected = [
        (
            key,
            float(statistics.median(values)),
            values[math.ceil(len(values) * 95 / 100) - 1],
        )
        for key, values in values_by_key.items()
    ]
    ranked_histogram = rank_and_group_histogram(
        rows.groupBy("key", "value").count(), ["key"], ["value"], "count"
    )
    assert_same_rows(
        ranked_histogram.agg(median("value"), percentile("value", 95)), expected
    )
