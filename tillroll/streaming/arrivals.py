"""Scalable streaming discovery of new files in a directory.

Spark's file source lists and tracks every file name on the driver. Here, executors list the
directory and append new paths to an arrivals table, so the stream only tracks that table's few files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.folders import ensure_folder, require_folder, scratch_scope
from tillroll.sources.landing import list_files
from tillroll.sources.scratch import store
from tillroll.streaming.runner import StreamWorkspace, create_streaming_session

ARRIVALS = "arrivals"
_ARRIVAL_READ_OPTIONS = {
    "format": "parquet",
    "schema": "path string",
    "recursiveFileLookup": True,
}


def foreach_new_file_batch(
    source_dir: str,
    workspace: StreamWorkspace,
    process_batch: Callable[[DataFrame, int], None],
    name: str,
) -> list[StreamingQuery]:
    """Call ``process_batch`` on batches of new file paths under ``source_dir``.

    Each file appears in exactly one batch, as an input row for ``read_files``. If the workspace
    has an ``interval``, a second query polls for new files at that interval.
    """
    require_folder(workspace.spark, source_dir)
    ensure_folder(workspace.spark, workspace.path(ARRIVALS))
    _register_new_files(source_dir, workspace)
    session = create_streaming_session(workspace.spark)
    arrivals_stream = session.readStream.load(
        workspace.path(ARRIVALS), **_ARRIVAL_READ_OPTIONS
    )
    queries = [workspace.each_batch(arrivals_stream, process_batch, name)]
    if workspace.interval:
        rate_stream = session.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        poller = rate_stream.writeStream.foreachBatch(
            lambda *_: _register_new_files(source_dir, workspace)
        )
        queries.append(poller.trigger(processingTime=workspace.interval).start())
    return queries


def _register_new_files(source_dir: str, workspace: StreamWorkspace) -> None:
    """Append unseen file paths to the arrivals table.

    Files missed by a failed call are picked up by the next one.
    """
    spark = workspace.spark
    arrivals_path = workspace.path(ARRIVALS)
    is_ready = (col("size") > 0) & ~col("path").endswith("._COPYING_")
    ready_files = list_files(spark, source_dir).where(is_ready).select("path")
    registered_files = spark.read.load(arrivals_path, **_ARRIVAL_READ_OPTIONS)
    with scratch_scope(spark):
        new_files = store(
            ready_files.join(registered_files.hint("merge"), "path", "left_anti")
        )
        if new_files.n_rows:
            new_files.frame.hint("rebalance").write.parquet(
                f"{arrivals_path}/{uuid.uuid4().hex}"
            )
