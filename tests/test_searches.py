"""Test saved searches on inputs too large for the session's shuffle partition count."""

from __future__ import annotations

import re

from tests.compare import assert_same_rows, get_physical_plan, run_duckdb_sql
from tillroll.operators import skew
from tillroll.plans.lookups import searches
from tillroll.sources.scratch import MaterializedTable
from tillroll.sql_forms import get_sql_query


def test_item_store_aggregate_partitions_scale_with_row_count(
    spark, monkeypatch, small_dir
):
    plans, original_join = [], searches.lookup_join

    def join_spy(df, lookup, *args):
        plans.append(
            get_physical_plan(
                lookup.frame if isinstance(lookup, MaterializedTable) else lookup
            )
        )
        return original_join(df, lookup, *args)

    monkeypatch.setattr(searches, "lookup_join", join_spy)
    monkeypatch.setattr(skew, "task_slots", lambda _: 1)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    result_df = searches.saved_search_summary(spark, small_dir)
    assert_same_rows(
        result_df, run_duckdb_sql(get_sql_query("saved_search_summary"), small_dir)
    )
    partition_counts = re.findall(
        r"hashpartitioning\(item#\d+, store#\d+, (\d+)\)", plans[-1]
    )
    assert partition_counts and min(map(int, partition_counts)) > 8


def test_shuffle_lookup_join_partitions_scale_with_row_count(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    configure(skew.BROADCAST_SETTING, 0)
    joined_df = skew.lookup_join(spark.range(1000), spark.range(0, 1000, 2), ["id"])
    assert joined_df.rdd.getNumPartitions() == 20
    assert_same_rows(joined_df, spark.range(0, 1000, 2))
