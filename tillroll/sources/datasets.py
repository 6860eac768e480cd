"""Read and write Parquet and CSV datasets with lossless round trips."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources.folders import exists, get_output_path
from tillroll.sources.tables import inline_table

# Standard CSV, with quotes escaped by doubling. Spark's defaults trim whitespace, treat
# backslashes as escapes and truncate timestamps to milliseconds.
_CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a dataset with exactly the given columns. A missing path gives an empty DataFrame."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not exists(spark, path):
        return inline_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def replace_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet dataset at ``path`` and read it back."""
    frame.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return read_parquet(frame.sparkSession, path, frame.schema)


def replace_partitions(
    frame: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in the DataFrame and return the full dataset.

    Dynamic partition overwrite stages new files until the job commits, so the DataFrame may be
    derived from the partitions that it overwrites.
    """
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)
    return read_parquet(frame.sparkSession, path, frame.schema)


def publish(frame: DataFrame, name: str) -> DataFrame:
    """Overwrite the Parquet dataset ``name`` in the session's output folder and read it back."""
    return replace_parquet(frame, get_output_path(frame.sparkSession, name))


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, header: bool = True
) -> DataFrame:
    """Read CSV in the ``replace_csv`` format: an empty field is null, ``""`` an empty string."""
    # The reader converts any value equal to nullValue to null, even if quoted. A random sentinel
    # ensures that only missing fields become null.
    options = {"header": header, "multiLine": True, "nullValue": uuid.uuid4().hex}
    return spark.read.schema(schema).options(**_CSV_DIALECT, **options).csv(path)


def replace_csv(
    frame: DataFrame, path: str, *, header: bool = True, single_file: bool = False
) -> DataFrame:
    """Overwrite the CSV dataset at ``path`` and read it back.

    ``single_file`` shuffles all rows into one partition, while upstream stages stay parallel.
    It is meant for results small enough to open in a spreadsheet.
    """
    output_df = frame.repartition(1) if single_file else frame
    # The writer quotes a first field that starts with the comment character. Unquoted, a leading
    # U+FEFF would be interpreted as a byte order mark and dropped by readers.
    output_df.write.mode("overwrite").options(
        **_CSV_DIALECT, header=header, comment="\ufeff"
    ).csv(path)
    return read_csv(frame.sparkSession, path, frame.schema, header=header)
