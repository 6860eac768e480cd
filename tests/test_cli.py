"""Tests for the CLI, run in-process with the test Spark session."""

from __future__ import annotations

import pytest

from tillroll.cli import main
from tillroll.jobs import all_jobs
from tillroll.sources.database import SETTING_PREFIX
from tillroll.sources.embedded import create_embedded_database


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_jobs())


@pytest.mark.parametrize("arguments", [["no_such_job"]])
def test_invalid_arguments_exit_with_usage(capsys, arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "anywhere"])
    assert "usage:" in capsys.readouterr().err


def test_lookup_finds_rows_loaded_by_medallion(spark, configure, capsys, tmp_path):
    configure(f"{SETTING_PREFIX}url", create_embedded_database(spark))
    (tmp_path / "bronze").mkdir()
    body = '{"store": "SOL", "purchase": [{"Descrição": "TOMATE KG"}, {"Descrição": "VELA"}]}'
    (tmp_path / "bronze" / "1.json").write_text(body, encoding="utf-8")
    main(
        [
            "medallion",
            "--bronze",
            str(tmp_path / "bronze"),
            "--gold",
            str(tmp_path / "gold"),
        ]
    )
    assert "|silver_rows  |2  |" in capsys.readouterr().out

    main(["lookup", "--filter", "tomate", "sol"])
    output = capsys.readouterr().out
    assert "TOMATE KG" in output and "VELA" not in output
