"""Test running corpus jobs from the command line."""

from __future__ import annotations

import re

import pytest

from tests.compare import assert_same_table
from tests.llm.corpus import run_reference_sql
from tillroll.llm.__main__ import main


def test_job_saves_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "judged")
    main(["url_verdicts", "--data", small_dir, "--save", output_path])
    assert_same_table(
        spark.read.parquet(output_path), run_reference_sql("url_verdicts", small_dir)
    )


def test_help_lists_all_jobs_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    names = re.findall(r"^ {4}(\w+)", capsys.readouterr().out, re.MULTILINE)
    assert len(names) == 10 and "token_ids" in names and "corpus_table" not in names
