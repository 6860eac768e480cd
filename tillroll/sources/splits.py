"""Tune partition counts to the size of a file scan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.functions.columns import ColumnOrName
from tillroll.session import get_shuffle_partitions, task_slots

_KIB, _MIB = 2**10, 2**20
MIN_BYTES_PER_TASK = 512 * _KIB
SMALL_TABLE_BYTES = 32 * _MIB
SMALL_FILE_BYTES_PER_TASK = 16 * _MIB


def repartition_small_scan(scan: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition a small table across idle cores before compute-heavy processing.

    Spark reads a table of a few megabytes with one or two tasks. A larger table is already read
    in parallel, so it is returned unchanged, without a shuffle.
    """
    n_bytes = _get_scan_bytes(scan)
    n_tasks = min(task_slots(scan.sparkSession), n_bytes // MIN_BYTES_PER_TASK)
    return (
        scan.repartition(n_tasks, *keys)
        if n_tasks > 1 and n_bytes < SMALL_TABLE_BYTES
        else scan
    )


def coalesce_small_files(scan: DataFrame) -> DataFrame:
    """Coalesce the scan so each task reads thousands of tiny files instead of the default 32."""
    n_tasks_by_size = _get_scan_bytes(scan) // SMALL_FILE_BYTES_PER_TASK
    return scan.coalesce(
        min(max(task_slots(scan.sparkSession), n_tasks_by_size), 2**31 - 1)
    )


def limit_partitions(scan: DataFrame) -> DataFrame:
    """Cap the partition count for operations where each task emits a partial result to merge."""
    spark = scan.sparkSession
    return scan.coalesce(max(4 * task_slots(spark), get_shuffle_partitions(spark)))


def estimate_partition_count(scan: DataFrame) -> int:
    """Return the configured number of shuffle partitions, or fewer for a small table."""
    return min(
        get_shuffle_partitions(scan.sparkSession), _get_scan_bytes(scan) // _MIB + 2
    )


def _get_scan_bytes(scan: DataFrame) -> int:
    """Return the total size of the scan's input files, based on Spark's file listing."""
    return int(str(scan._jdf.queryExecution().analyzed().stats().sizeInBytes()))
