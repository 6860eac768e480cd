"""File system helpers for shared storage: folder validation, output paths and scratch space."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tillroll.session import is_local

OUTPUT_SETTING = "spark.tillroll.output.dir"

_created_folders: set[str] = set()
_scoped_folders: ContextVar[list[str]] = ContextVar(
    "scratch folders of the current scope"
)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves identically on every node."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subfolders, or an empty list if the path is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries if entry.isDirectory()]


def require_folder(spark: SparkSession, path: str) -> None:
    """Raise ``OSError`` unless the folder is readable, so a mistyped path is not read as empty."""
    if not exists(spark, path):
        raise FileNotFoundError(f"there is no folder {path}")
    ensure_folder(spark, path, writable=False)


def ensure_folder(spark: SparkSession, path: str, *, writable: bool = True) -> None:
    """Create the folder if missing. Raise ``OSError`` if the path is a file or inaccessible."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        raise NotADirectoryError(f"{path} is a file, not a folder")
    actions = spark._jvm.org.apache.hadoop.fs.permission.FsAction
    try:
        if not fs.exists(hadoop_path):
            fs.mkdirs(hadoop_path)
        fs.access(hadoop_path, actions.READ_WRITE if writable else actions.READ)
    except Py4JJavaError as error:
        raise PermissionError(f"cannot use {path}: {error.java_exception}") from error


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder within the same file system. The target must not exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared folder configured in ``spark.checkpoint.dir``.

    Local mode falls back to a temporary folder. A cluster must configure one explicitly, because
    a node-local folder would not be accessible to the other nodes.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder for intermediate data, deleted when the application exits."""
    path = make_folder(
        spark, f"{get_shared_root(spark)}/tillroll-scratch-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    _scoped_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders created inside a ``with`` block and delete them on exit."""
    scratch_paths: list[str] = []
    token = _scoped_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scratch_paths:
            remove_own_folder(spark, path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if missing. ``remove_own_folder`` deletes only folders created here."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        _created_folders.add(hadoop_path.toString())
    return hadoop_path.toString()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``make_folder`` created in this run. Any other path is ignored."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if hadoop_path.toString() in _created_folders:
        _created_folders.discard(hadoop_path.toString())
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def get_output_root(spark: SparkSession) -> str:
    """Return ``spark.tillroll.output.dir``, or a new path under the shared root if it is unset."""
    output_dir = spark.conf.get(OUTPUT_SETTING, None)
    return output_dir or f"{get_shared_root(spark)}/tillroll-output-{uuid.uuid4().hex}"


def get_output_path(spark: SparkSession, name: str) -> str:
    """Return the output path for the dataset ``name``, such as ``gold/purchases``."""
    return f"{get_output_root(spark)}/{name}"


def new_replay_path(spark: SparkSession, name: str) -> str:
    """Return a unique, unused output path for a job that rebuilds its state from scratch."""
    return get_output_path(spark, f"replays/{name}-{uuid.uuid4().hex}")
