"""Tests for discovering new landing files without holding all file names in one process."""

from __future__ import annotations

import json
import time

import pytest

from tests.compare import to_tuples
from tillroll.operators.classify import build_keyword_table
from tillroll.streaming.ingest import GOLD_LINES_SCHEMA, start_ingest
from tillroll.streaming.runner import StreamWorkspace, await_all


def write_landing_files(landing_dir, *file_names: str) -> None:
    for name in file_names:
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        # Synthetic receipt.
        (landing_dir / name).write_text(
            json.dumps({"purchase": [{"Descrição": "leite"}]})
        )


def loaded(workspace: StreamWorkspace) -> list[int]:
    return sorted(
        row[0] for row in to_tuples(workspace.read("gold", GOLD_LINES_SCHEMA))
    )


def test_checkpoint_does_not_list_individual_files(spark, tmp_path):
    bronze_dir = tmp_path / "bronze"
    workspace = StreamWorkspace(spark, str(tmp_path / "home"))
    for batch in (
        ["1.json", "a b/2.json", "_x/9.json", "8.json._COPYING_"],
        [],
        ["a/b/c/3.json"],
    ):
        write_landing_files(bronze_dir, *batch)
        await_all(start_ingest(str(bronze_dir), build_keyword_table(spark), workspace))
    assert loaded(workspace) == [1, 2, 3]
    logs = [
        log.read_text()
        for log in tmp_path.glob("home/progress/ingest/sources/0/[0-9]*")
    ]
    assert len(logs) == 2 and ".json" not in "".join(logs)


def test_running_stream_discovers_new_files(spark, tmp_path):
    bronze_dir = tmp_path / "bronze"
    workspace = StreamWorkspace(spark, str(tmp_path / "home"), "1 second")
    write_landing_files(bronze_dir, "1.json")
    queries = start_ingest(str(bronze_dir), build_keyword_table(spark), workspace)
    try:
        write_landing_files(bronze_dir, "2.json")
        second_commit = tmp_path / "home/progress/ingest/commits/1"
        deadline = time.time() + 120
        while not second_commit.exists() and time.time() < deadline:
            time.sleep(0.2)
    finally:
        for query in queries:
            query.stop()
    assert loaded(workspace) == [1, 2]


def test_rejects_checkpoint_without_file_manifest(spark, tmp_path):
    write_landing_files(tmp_path / "bronze", "1.json")
    (tmp_path / "home/progress/ingest").mkdir(parents=True)
    workspace = StreamWorkspace(spark, str(tmp_path / "home"))
    with pytest.raises(ValueError, match="no list of its files"):
        await_all(
            start_ingest(
                str(tmp_path / "bronze"), build_keyword_table(spark), workspace
            )
        )
