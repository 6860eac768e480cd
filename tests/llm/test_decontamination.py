"""Test the containment search against a brute-force comparison of all item-document pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_same_rows, get_physical_plan, read_records
from tests.llm.corpus import frame, generate_prose, with_conflicting_columns
from tillroll.llm.decontamination import drop_contaminated, find_benchmark_items
from tillroll.llm.jobs import benchmark_overlap
from tillroll.operators.skew import BROADCAST_SETTING


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_contained_items(text: str | None, items: list[tuple[int, set]]) -> list[tuple]:
    doc_shingles = shingles(text)
    scores = (
        (item_id, len(item & doc_shingles) / len(item))
        for item_id, item in items
        if item
    )
    return [
        (item_id, containment) for item_id, containment in scores if containment >= 0.8
    ]


@pytest.mark.parametrize("broadcast_bytes", [2**20, 20_000])
def test_finds_exactly_the_perturbed_items_that_meet_threshold(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    rng = random.Random(1)
    lengths = [3, 5, 6, 9, 14, 20, 21, 29, 36, 37, 54, 68, 69, 150, 700]
    items = [(n, generate_prose(1000 + n, length)) for n, length in enumerate(lengths)]
    docs = []
    for n in range(450):
        words = items[n % len(items)][1].split()
        for _ in range(rng.randint(0, len(words) // 16 + 1)):
            words[rng.randrange(len(words))] = "other"
        passage = rng.choice([" ", ",\n", " — "]).join(words).upper()
        prefix = generate_prose(n, 20_000 if n % 97 == 0 else n % 40)
        docs.append((n, f"{prefix} “{passage}” {generate_prose(-n, n % 7)}"))

    item_shingles = [(item_id, shingles(text)) for item_id, text in items]
    expected = [
        (doc_id, find_contained_items(text, item_shingles)) for doc_id, text in docs
    ]
    scores = [containment for _, matches in expected for _, containment in matches]
    assert 100 < len(scores) < 400 and min(scores) == 0.8
    actual = find_benchmark_items(frame(spark, docs), frame(spark, items, "benchmark"))
    assert_same_rows(actual.select("doc_id", "matches"), expected)


def test_job_matches_brute_force(spark, any_corpus):
    items = {
        (item["item_id"], item["text"])
        for item in read_records(any_corpus, "benchmark")
    }
    item_shingles = [(item_id, shingles(text)) for item_id, text in items]
    expected = [
        (d["doc_id"], find_contained_items(d["text"], item_shingles))
        for d in read_records(any_corpus, "documents")
    ]
    assert_same_rows(
        benchmark_overlap(spark, any_corpus).drop("items"),
        [
            (n, bool(hits), len(hits), max((s for _, s in hits), default=0.0))
            for n, hits in expected
        ],
    )


def test_drop_contaminated_detects_split_item_without_shuffle(spark):
    words = generate_prose(1, 60).split()
    halves = " ".join(words[:30]), " ".join(words[30:])
    split_item_text = f"{halves[1]} {generate_prose(2, 5000)} {halves[0]}"
    rows = [(1, split_item_text), (2, halves[0]), (2, halves[0]), (3, None)]
    docs = with_conflicting_columns(frame(spark, rows))
    clean_docs = drop_contaminated(
        docs, frame(spark, [(1, generate_prose(1, 60)), (2, "the")], "benchmark")
    )
    assert "Exchange" not in get_physical_plan(clean_docs)
    assert_same_rows(clean_docs, docs.where("doc_id > 1"))
    assert drop_contaminated(docs, frame(spark, [], "benchmark")).count() == 4


@pytest.mark.parametrize("broadcast_bytes", [2_000, 0])
def test_multiple_blocks_match_single_block_without_writing_documents(
    spark, configure, monkeypatch, broadcast_bytes
):
    items = [(n // 2, generate_prose(100 + n, 30)) for n in range(5)] + [
        (None, generate_prose(105, 30))
    ]
    benchmark = frame(spark, items, "benchmark")
    all_items = " ".join(text for _, text in items)
    rows = [(1, all_items)] * 40 + [
        (None, items[0][1]),
        (1, generate_prose(1, 50)),
        (2, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(frame(spark, rows))
    single_block_rows = find_benchmark_items(docs, benchmark).collect()
    assert (
        sorted(len(row.matches) for row in single_block_rows) == [0, 0, 0, 1] + [6] * 40
    )

    written_columns = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        original_write(writer, path)
        written_columns.append(spark.read.parquet(path).columns)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    configure(BROADCAST_SETTING, broadcast_bytes)
    assert_same_rows(find_benchmark_items(docs, benchmark).collect(), single_block_rows)
    assert len(written_columns) > 3 and all(
        columns == ["key", "found"] for columns in written_columns[1:]
    )
    assert drop_contaminated(docs, benchmark).count() == 3
    assert drop_contaminated(frame(spark, []), benchmark).isEmpty()
