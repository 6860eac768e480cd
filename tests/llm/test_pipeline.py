"""Test the corpus pipeline stages individually and end to end."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    frame,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The insult is synthetic.
    toxic = {
        n: f"{generate_prose(n, 97)} zorblat zorblat zorblat" for n in range(200, 260)
    }
    clean = {n: generate_prose(n, 100) for n in range(140)}
    duplicates = {300 + n: clean[n].upper() for n in range(20)}
    contaminated = {
        400 + n: f"{generate_prose(400 + n, 70)} {generate_prose(-1000, 30)}"
        for n in range(10)
    }
    texts = clean | toxic | duplicates | contaminated
    data_dir = write_corpus(
        tmp_path,
        documents=[(n, text, "ab"[n % 2]) for n, text in texts.items()],
        labels=[(n, 1, int(n in toxic)) for n in texts],
        benchmark=[(1, generate_prose(-1000, 30))],
    )
    output_counts = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    )
    assert set(output_counts) <= set(clean)
    assert Counter("ab"[n % 2] for n in output_counts.elements()) == {"a": 100, "b": 40}
    assert {output_counts[n] for n in clean if n % 2 == 0} == {1, 2}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_row_values(spark, odd_corpus, name, stage):
    docs = with_conflicting_columns(frame(spark, EDGE_CASE_DOCUMENTS))
    result = stage(spark, docs, odd_corpus)
    input_rows = docs.collect()
    output_rows = result.collect()
    assert result.dtypes == docs.dtypes
    assert output_rows and all(row in input_rows for row in output_rows)


def test_pipeline_handles_edge_cases_and_empty_tables(spark, odd_corpus, empty_corpus):
    assert corpus_pipeline.run(spark, odd_corpus).count() > 0
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
