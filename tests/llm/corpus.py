"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tillroll.sql_forms import get_sql_query

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "source": _TEXT,
        "lang": _TEXT,
        "n_chars": _ID,
    },
    "labels": {"doc_id": _ID, "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
}
# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row found identity draw size origin label features place n digest _salt a.b".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate synthetic sentences in which about a quarter of the words are English stopwords."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sha vo nel di qua fen gor".split()

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "is", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 3)))

    return " ".join(
        generate_word() + "." * (n % 9 == 8 or n == n_words - 1) for n in range(n_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n", "a"),
    (4, "one", ""),
    (5, "Ünï 🛒 İstanbul\u00a0ß \x00 <|endoftext|>", "é"),
    (6, generate_prose(6, 60_000), "b"),
    (7, generate_prose(7, 50), "b"),
    (7, generate_prose(7, 50), "b"),
    (7, generate_prose(7, 50), "a"),
    (8, generate_prose(8, 50), None),
    (8, generate_prose(9, 50), None),
    (None, generate_prose(10, 50), "a"),
    (None, generate_prose(7, 50), "a"),
    (None, None, None),
    (-(2**63), generate_prose(11, 30), "B"),
    (2**63 - 1, "x" * 300_000, "B"),
]
EDGE_CASE_TABLES = {
    "documents": EDGE_CASE_DOCUMENTS,
    "labels": [
        (7, 1, 0),
        (7, 0, 0),
        (8, None, 1),
        (None, 1, 1),
        (1, 0, None),
        (99, 1, 1),
    ],
    "benchmark": [
        (1, None),
        (2, ""),
        (None, generate_prose(11, 30)),
        (3, "one"),
        (3, "one"),
    ],
    "pages": [
        (1, None, None),
        (2, "", ""),
        (3, "no scheme", "é" * 500),
        (3, "no scheme", "é" * 500),
        (None, "HTTP://WWW.Example.ORG/en/1\r\n\r\nx", "é" * 500),
        (-4, "://org/?a://com/de/", "é" * 500),
        (5, "https://İ.example.org#/es/", "x" * 999),
        (6, "ftp://com/de/" + "a/" * 50_000, "x" * 999),
        (7, "https://badexample.org/es/", "WARC/1.1\r\n\r\n" * 100_000),
    ],
}


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow input table from rows, filling omitted trailing columns with nulls."""
    records = [dict(zip(SCHEMAS[name], row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))


def frame(
    spark: SparkSession, rows: Iterable[tuple], name: str = "documents"
) -> DataFrame:
    """Build a DataFrame from rows, with at most three partitions."""
    return spark.createDataFrame(table(name, rows)).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    value = create_map(lit("kept"), lit(1))
    return df.select("*", *(value.alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(data_dir: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write the corpus tables to ``data_dir``; unspecified tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL on DuckDB."""
    with duckdb.connect() as connection:
        for view in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'"
            )
        return connection.sql(get_sql_query(name)).to_arrow_table()


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path to a vocabulary file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
