"""JDBC access to the Silver database.

Tables have exactly the columns of their source DataFrames, with uppercase names in the database
and lowercase names in Spark. They are indexed on the purchase timestamp, and reads are
range-partitioned on it, so that parallel connections together scan a table only once.

Generated SQL uses standard syntax and string literals, as supported by PostgreSQL and Derby, and
relies on their transactional DDL.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error, spark_partition_id, when

from tillroll.session import is_local
from tillroll.sources.conditions import sql_string_literal
from tillroll.sources.embedded import create_embedded_database
from tillroll.sources.folders import scratch_scope
from tillroll.sources.scratch import materialize

SETTING_PREFIX = "spark.tillroll.silver."
_TIMESTAMP_COLUMN = "PURCHASED_AT"
# Derby supports only finite doubles, so NaN and the infinities are stored as sentinel values.
_NON_FINITE_SENTINELS = (
    (math.nan, 1.701234e308),
    (math.inf, 1.791234e308),
    (-math.inf, -1.791234e308),
)
_LOAD_ATTEMPTS = 3


class ControlTotalError(RuntimeError):
    """Raised when a copied table's control totals do not match the source."""


@dataclass(frozen=True)
class SilverDatabase:
    """JDBC client that loads and queries tables over at most ``connections`` connections at once."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def for_session(cls, spark: SparkSession) -> SilverDatabase:
        """Create a client for the database configured in ``spark.tillroll.silver.url``.

        ``connections`` and JDBC properties such as ``user`` and ``password`` are read from settings
        with the same prefix. Without a URL, local mode falls back to a new embedded database. A
        cluster requires a URL, because its executors cannot reach an embedded database.
        """
        settings = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        url = settings.pop("url", None)
        if url is None and not is_local(spark):
            raise RuntimeError(
                f"set {SETTING_PREFIX}url to a database that executors can reach"
            )
        connections = int(settings.pop("connections", cls.connections))
        return cls(spark, url or create_embedded_database(spark), settings, connections)

    def read(self, table: str, where: str | None = None) -> DataFrame:
        """Read the table in parallel, disjoint partitions, with an optional SQL predicate."""
        source = _validate_table_name(table)
        if where is not None:
            source = f"(SELECT * FROM {table} WHERE {where}) AS matching"
        return self._from_stored(self._scan(source, self._slices(table)))

    def read_each(self, table: str, predicates: Sequence[str]) -> DataFrame:
        """Run one query per SQL predicate, tagging rows with its index as ``request_no``.

        A row is returned once for each predicate that it matches.
        """
        results = self._from_stored(
            self._scan(_validate_table_name(table), list(predicates) or ["1 = 0"])
        )
        return results.withColumn("request_no", spark_partition_id()).coalesce(
            self.connections
        )

    def count(self, table: str) -> int:
        """Return the table's row count, computed in the database."""
        return int(self._value(f"SELECT COUNT(*) FROM {_validate_table_name(table)}"))

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        schema, _, name = _validate_table_name(table).rpartition(".")
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            normalize_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            schema = normalize_case(schema) or connection.getSchema()
            result_set = metadata.getTables(None, schema, normalize_case(name), None)
            return (schema, normalize_case(name)) in _rows(
                result_set, "TABLE_SCHEM", "TABLE_NAME"
            )

    def replace(
        self, frame: DataFrame, table: str, *, is_written: bool = False
    ) -> None:
        """Atomically overwrite the table with the DataFrame. A failed load leaves it unchanged.

        The DataFrame is first materialized using the whole cluster, unless ``is_written`` is set.
        """
        with self.side_table(frame, table, is_written=is_written) as staging:
            self._swap_in(staging, table)

    def append(self, frame: DataFrame, table: str) -> None:
        """Atomically append the DataFrame to the table, creating the table if necessary."""
        if not self.has_table(table):
            self.replace(frame, table)
            return
        columns = ", ".join(f'"{name.upper()}"' for name in frame.columns)
        with self.side_table(frame, table) as staging:
            self._execute(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}"
            )

    @contextmanager
    def side_table(
        self, frame: DataFrame, base_table: str, *, is_written: bool = False
    ) -> Iterator[str]:
        """Load the DataFrame into a staging table, yield its name, and drop it on exit."""
        with self._staging(base_table) as staging:
            with scratch_scope(self.spark):
                self._load(frame if is_written else materialize(frame), staging)
            yield staging

    def copy(
        self, source: str, target: str, validate: Callable[[DataFrame], None]
    ) -> None:
        """Replace ``target`` with a copy of ``source``, unless ``validate`` raises on the copy.

        The copy runs inside the database, without moving rows through Spark.
        """
        source_query = f"SELECT * FROM {_validate_table_name(source)}"
        with self._staging(target) as staging:
            create_sql = f"CREATE TABLE {staging} AS {source_query} WITH NO DATA"
            self._execute(create_sql, f"INSERT INTO {staging} {source_query}")
            validate(self.read(staging))
            self._swap_in(staging, target)

    def _scan(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        if self._is_derby:
            # Strings are stored as CLOBs in Derby, and CLOBs do not support comparison.
            options["pushDownPredicate"] = "false"
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=options
        )

    def _slices(self, table: str) -> list[str] | None:
        """Return disjoint partition predicates that cover the table, at most one per connection.

        One selects null timestamps. The others are ranges with similar row counts, found in a
        single pass over the index, regardless of the period the table covers.
        """
        if self.connections == 1 or _TIMESTAMP_COLUMN not in self._columns(table):
            return None
        ts_col, bounds = f'"{_TIMESTAMP_COLUMN}"', []
        rows_per_partition = self.count(table) // (self.connections - 1)
        while len(bounds) < self.connections - 2:
            predicate = (
                f"{ts_col} > {bounds[-1]}" if bounds else f"{ts_col} IS NOT NULL"
            )
            query = f"SELECT {ts_col} FROM {table} WHERE {predicate} ORDER BY {ts_col}"
            bound = self._value(
                f"{query} OFFSET {rows_per_partition} ROWS FETCH FIRST 1 ROW ONLY"
            )
            if bound is None:
                break
            bounds.append(f"CAST({sql_string_literal(bound)} AS TIMESTAMP)")
        if not bounds:
            return None
        ranges = [
            f"{ts_col} >= {low} AND {ts_col} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{ts_col} < {bounds[0]}",
            *ranges,
            f"{ts_col} >= {bounds[-1]}",
            f"{ts_col} IS NULL",
        ]

    def _columns(self, table: str) -> list[str]:
        return self._scan(table).columns

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _to_stored(self, frame: DataFrame) -> DataFrame:
        if self._is_derby:
            frame = frame.withColumns(
                {name: _encode_non_finite(name) for name in _get_double_columns(frame)}
            )
        return frame.toDF(*map(str.upper, frame.columns))

    def _from_stored(self, frame: DataFrame) -> DataFrame:
        if self._is_derby:
            frame = frame.withColumns(
                {name: _decode_non_finite(name) for name in _get_double_columns(frame)}
            )
        return frame.toDF(*map(str.lower, frame.columns))

    def _load(self, frame: DataFrame, staging: str) -> None:
        """Load each row into a staging table exactly once.

        A task that commits and then loses its executor is retried and writes duplicates. A row
        count check detects this and restarts the load.
        """
        options = {"batchsize": "10000", **self.properties}
        expected_count = frame.count()
        output_df = self._to_stored(frame).coalesce(self.connections)
        for _ in range(_LOAD_ATTEMPTS):
            output_df.write.jdbc(self.url, staging, "overwrite", options)
            if self.count(staging) == expected_count:
                return
        raise ControlTotalError(
            f"{staging} does not hold the rows that were sent to it"
        )

    @contextmanager
    def _staging(self, table: str) -> Iterator[str]:
        """Yield a staging table name in ``table``'s schema; drop it on exit if it still exists."""
        schema = _validate_table_name(table).rpartition(".")[0]
        with self._transaction() as connection:
            schemas = _rows(connection.getMetaData().getSchemas(), "TABLE_SCHEM")
        if schema and schema.lower() not in {name.lower() for (name,) in schemas}:
            self._execute(f"CREATE SCHEMA {schema}")
        staging = f"{table}_load_{uuid.uuid4().hex[:12]}"
        try:
            yield staging
        finally:
            if self.has_table(staging):
                self._execute(f"DROP TABLE {staging}")

    def _swap_in(self, staging: str, table: str) -> None:
        if _TIMESTAMP_COLUMN in self._columns(staging):
            index_name = f"{staging.rpartition('.')[2]}_by_time"
            self._execute(
                f'CREATE INDEX {index_name} ON {staging} ("{_TIMESTAMP_COLUMN}")'
            )
        rename_sql = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        drop_statements = [f"DROP TABLE {table}"] if self.has_table(table) else []
        self._execute(
            *drop_statements, rename_sql.format(staging, table.rpartition(".")[2])
        )

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def _value(self, query: str) -> str | None:
        """Return the first value of the query result as a string, or None if there are no rows."""
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(query)
            return result_set.getString(1) if result_set.next() else None

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        if "driver" in self.properties:
            # A driver supplied with ``--jars`` is not visible to JDBC until Spark registers it.
            jdbc = self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(self.properties["driver"])
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _validate_table_name(table: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", table, re.ASCII):
        raise ValueError(f"not a plain table name: {table!r}")
    return table


def _rows(result_set: JavaObject, *columns: str) -> list[tuple[str, ...]]:
    """Fetch the given columns from every row of a JDBC metadata result set."""
    rows = []
    while result_set.next():
        rows.append(tuple(result_set.getString(column) for column in columns))
    return rows


def _get_double_columns(frame: DataFrame) -> list[str]:
    return [name for name, dtype in frame.dtypes if dtype == "double"]


def _encode_non_finite(name: str) -> Column:
    is_reserved = col(name).isin([sentinel for _, sentinel in _NON_FINITE_SENTINELS])
    encoded = when(
        is_reserved, raise_error(f"{name} holds a number reserved as a stand-in")
    )
    for value, sentinel in _NON_FINITE_SENTINELS:
        encoded = encoded.when(col(name) == value, sentinel)
    return encoded.otherwise(col(name))


def _decode_non_finite(name: str) -> Column:
    values = (
        when(col(name) == sentinel, value) for value, sentinel in _NON_FINITE_SENTINELS
    )
    return coalesce(*values, name)
