"""Tests for the Bronze folder, CSV and Parquet datasets, and shared folders."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, get_physical_plan, to_tuples
from tests.odd_tables import DESCRIPTIONS
from tillroll.operators import json_audit
from tillroll.operators.lines import GOLD_COLUMN_NAMES, rename_columns
from tillroll.sources import folders, splits
from tillroll.sources.datasets import read_parquet, replace_csv
from tillroll.sources.tables import inline_table, read_table

ITEM = {
    "Código": "001",
    "Descrição": "TOMATE KG",
    "Qtde": "0,5",
    "Un": "KG",
    "Vl Unit": "7,99",
    "Vl Total": "4,00",
}
RECEIPT = {
    "purchase_date": "05/03/2024 10:11:12",
    "purchase": [ITEM],
    "store": "MERCADO SOL",
}


def test_falls_back_to_python_only_for_json_spark_cannot_validate(spark, monkeypatch):
    monkeypatch.setattr(json_audit, "_decode", lambda _: ("decoded", []))
    expected = {
        f"\ufeff {json.dumps([RECEIPT, {}])}\n": "ok",
        "[]": "ok",
        '{"purchase": null}': "ok",
        '{"purchase": "[]"}': "bad_purchase",
        '{"store": 1, "store": 2}': "decoded",
        "{} {}": "decoded",
        '{}, "x"]': "decoded",
        "[{}, 1]": "decoded",
    }
    validated_df = json_audit.with_validation_result(
        inline_table(spark, zip(expected), "body string")
    )
    assert dict(to_tuples(validated_df.select("body", "verdict.status"))) == expected


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trips_edge_case_strings_at_start_of_file(spark, tmp_path, header):
    texts = [
        *DESCRIPTIONS,
        "\0",
        "\0a",
        "\n",
        "\t",
        '"',
        ",",
        "\\N",
        "text",
        "\u2028",
        '\\"',
    ]
    rows = [(text, text) for text in texts]
    df = inline_table(spark, rows, "text string, again string")
    df = df.repartitionByRange(len(rows), "text")
    assert_same_rows(replace_csv(df, str(tmp_path), header=header), rows)


def test_missing_dataset_reads_as_empty(spark, tmp_path):
    assert read_parquet(spark, str(tmp_path / "missing"), "a int").collect() == []


def test_ensure_folder_creates_directories_and_rejects_files(spark, tmp_path):
    folders.ensure_folder(spark, str(tmp_path / "a" / "b"))
    assert (tmp_path / "a" / "b").is_dir()
    (tmp_path / "file").touch()
    with pytest.raises(NotADirectoryError):
        folders.ensure_folder(spark, str(tmp_path / "file"))
    with pytest.raises(PermissionError):
        folders.ensure_folder(spark, str(tmp_path / "file" / "below"))


def test_scratch_folders_are_unique_and_under_shared_root(spark):
    first = folders.create_scratch_folder(spark)
    second = folders.create_scratch_folder(spark)
    assert first != second
    assert Path(first).parent == Path(
        folders.qualify_path(spark, folders.get_shared_root(spark))
    )


def test_cleanup_only_removes_folders_created_by_current_run(spark, tmp_path):
    folders.remove_own_folder(spark, folders.make_folder(spark, str(tmp_path)))
    unscoped_dir = folders.create_scratch_folder(spark)
    with folders.scratch_scope(spark):
        scoped_dir = folders.create_scratch_folder(spark)
    assert tmp_path.exists() and folders.exists(spark, unscoped_dir)
    assert not folders.exists(spark, scoped_dir)


def test_repartitions_only_tables_too_small_to_split(
    spark, monkeypatch, small_dir, large_dir
):
    assert "Exchange" not in get_physical_plan(
        splits.repartition_small_scan(read_table(spark, small_dir, "receipts"))
    )
    assert "Exchange" in get_physical_plan(
        splits.repartition_small_scan(read_table(spark, large_dir, "receipts"))
    )
    monkeypatch.setattr(splits, "SMALL_TABLE_BYTES", 2**20)
    assert "Exchange" not in get_physical_plan(
        splits.repartition_small_scan(read_table(spark, large_dir, "receipts"))
    )


def test_renaming_ignores_case_and_reports_missing_columns(spark):
    df = inline_table(spark, [], "DS_ITEM string, other int")
    assert rename_columns(df, GOLD_COLUMN_NAMES, strict=False).columns == [
        "DESCRIPTION",
        "other",
    ]
    with pytest.raises(ValueError, match="cd_item"):
        rename_columns(df, GOLD_COLUMN_NAMES)
