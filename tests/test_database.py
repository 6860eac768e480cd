"""Tests for embedded database loads, reads and lookups, including state after a failure."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from tests.compare import assert_same_rows, to_tuples
from tillroll.sources import conditions
from tillroll.sources.database import SETTING_PREFIX, SilverDatabase
from tillroll.sources.tables import inline_table, read_table

PURCHASES_SCHEMA = "ds_item string, store string, qtde double"
ROWS = [
    ("TOMATE ITALIANO", "SOL LTDA", 1.0),
    ("GUISADO C/ TOMATE", "SOL", 2.0),
    ("ARROZ", "SOL", math.nan),
    (None, "SOL", 4.0),
]
LOOKUP_FILTERS = [{"item": "guisado", "loja": "sol"}, {"item": "tomate", "loja": "SOL"}]


@pytest.fixture
def database(spark):
    db = SilverDatabase.for_session(spark)
    db.replace(inline_table(spark, ROWS, PURCHASES_SCHEMA), "purchases")
    return db


def test_database_uses_session_config(spark, configure, database):
    configure(f"{SETTING_PREFIX}url", database.url)
    configure(f"{SETTING_PREFIX}connections", 3)
    configure(f"{SETTING_PREFIX}driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver")
    configured_db = SilverDatabase.for_session(spark)
    assert configured_db.connections == 3
    assert_same_rows(
        configured_db.read("purchases").where(col("store") == "SOL"), ROWS[1:]
    )
    assert spark.read.jdbc(database.url, "purchases").columns == [
        "DS_ITEM",
        "STORE",
        "QTDE",
    ]


def test_read_uses_balanced_time_partitions_and_a_null_partition(
    spark, database, small_dir
):
    purchases_df = read_table(spark, small_dir, "purchases")
    database.replace(purchases_df, "purchases")
    by_partition = database.read("purchases").groupBy(
        spark_partition_id().alias("number")
    )
    *range_counts, null_count = (
        row["count"] for row in sorted(by_partition.count().collect())
    )
    assert null_count == purchases_df.where("purchased_at IS NULL").count()
    assert len(range_counts) == 7 and max(range_counts) < 1.2 * purchases_df.count() / 7


def test_rejects_infinity_sentinel_value(spark, database):
    with pytest.raises(PySparkException, match="reserved"):
        database.replace(
            inline_table(spark, [(1.791234e308,)], "qtde double"), "purchases"
        )


def test_rejects_embedded_database_on_cluster(spark, monkeypatch):
    monkeypatch.setattr("tillroll.sources.database.is_local", lambda _: False)
    with pytest.raises(RuntimeError, match="executors can reach"):
        SilverDatabase.for_session(spark)


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError):
        database.read("purchases; DROP TABLE purchases")


def test_externally_created_table_supports_parallel_read_and_append(
    spark, database, small_dir
):
    purchases_df = read_table(spark, small_dir, "purchases").select(
        "ds_item", "purchased_at"
    )
    purchases_df.toDF("DS_ITEM", "PURCHASED_AT").write.jdbc(database.url, "theirs")
    assert database.read("theirs").rdd.getNumPartitions() == database.connections
    database.append(purchases_df, "theirs")
    assert_same_rows(database.read("theirs"), to_tuples(purchases_df) * 2)
    assert_same_rows(
        replace(database, connections=1).read("theirs"), to_tuples(purchases_df) * 2
    )


@pytest.mark.parametrize("load", [SilverDatabase.replace, SilverDatabase.append])
def test_failed_load_leaves_table_unchanged(spark, database, load):
    failing_col = when(col("id") == 7, raise_error("unreadable")).otherwise("A")
    with pytest.raises(PySparkException):
        load(database, spark.range(8).select(failing_col.alias("store")), "purchases")
    assert_same_rows(database.read("purchases"), ROWS)


def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    written_tables = []

    def write_with_simulated_retry(writer, url, table, *args):
        original_jdbc(writer, url, table, *args)
        written_tables.append(table)
        if len(written_tables) == 1:
            committed_df = spark.read.jdbc(url, table)
            duplicate_df = inline_table(
                spark, committed_df.take(1), committed_df.schema
            )
            original_jdbc(duplicate_df.write, url, table, "append")

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_simulated_retry)
    database.append(inline_table(spark, ROWS, PURCHASES_SCHEMA), "purchases")
    assert_same_rows(database.read("purchases"), ROWS * 2)
    assert len(written_tables) == 2 and not database.has_table(written_tables[0])


def test_generates_expected_postgresql_statements(spark, monkeypatch):
    executed_sql = []
    query_results = iter(["90", "2024-01-01 10:00:00", "2024-02-01 00:00:00"])
    monkeypatch.setattr(
        SilverDatabase,
        "_execute",
        lambda _, *statements: executed_sql.append(statements),
    )
    monkeypatch.setattr(
        SilverDatabase,
        "_value",
        lambda _, sql: executed_sql.append(sql) or next(query_results),
    )
    monkeypatch.setattr(SilverDatabase, "_columns", lambda *_: ["PURCHASED_AT"])
    monkeypatch.setattr(SilverDatabase, "has_table", lambda *_: True)
    postgres = SilverDatabase(
        spark, "jdbc:postgresql://db.example.org/silver", connections=4
    )

    postgres._swap_in("prod.new", "prod.purchases")
    time_col = '"PURCHASED_AT"'
    low, high = (
        f"CAST('2024-{date_hour}:00:00' AS TIMESTAMP)"
        for date_hour in ("01-01 10", "02-01 00")
    )
    assert postgres._slices("t") == [
        f"{time_col} < {low}",
        f"{time_col} >= {low} AND {time_col} < {high}",
        f"{time_col} >= {high}",
        f"{time_col} IS NULL",
    ]
    offset_clause = f"ORDER BY {time_col} OFFSET 30 ROWS FETCH FIRST 1 ROW ONLY"
    assert executed_sql == [
        (f"CREATE INDEX new_by_time ON prod.new ({time_col})",),
        ("DROP TABLE prod.purchases", "ALTER TABLE prod.new RENAME TO purchases"),
        "SELECT COUNT(*) FROM t",
        f"SELECT {time_col} FROM t WHERE {time_col} IS NOT NULL {offset_clause}",
        f"SELECT {time_col} FROM t WHERE {time_col} > {low} {offset_clause}",
    ]
    assert_same_rows(
        postgres._to_stored(inline_table(spark, ROWS, PURCHASES_SCHEMA)), ROWS
    )


def test_disjoint_conditions_keep_rows_where_earlier_predicate_is_null(database):
    overlapping_predicates = [
        conditions.contains_like("DS_ITEM", "%tomate%"),
        '"QTDE" > 1',
    ]
    result_df = database.read_each(
        "purchases", conditions.make_disjoint(overlapping_predicates)
    )
    # NaN compares greater than every number, as in Spark and PostgreSQL.
    assert_same_rows(
        result_df, [(*ROWS[0], 0), (*ROWS[1], 0), (*ROWS[2], 1), (*ROWS[3], 1)]
    )
