"""Test the quality and toxicity classifiers for numerical correctness and held-out accuracy."""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, struct

from tests.compare import assert_same_rows, read_records
from tests.llm.corpus import (
    frame,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tillroll.llm.jobs import quality_scores, toxicity_scores
from tillroll.llm.quality import (
    FactorisationMachine,
    fit_factorisation_machine,
    score_quality,
    train_quality,
)
from tillroll.llm.sparse import FEATURES_TYPE, SparseRows
from tillroll.llm.toxicity import drop_toxic, train_toxicity
from tillroll.llm.training import fit_on_sample, seeded_sample
from tillroll.llm.words import WordHasher, split_words

JOBS = {"quality": (quality_scores, 5, 0), "toxic": (toxicity_scores, 4, 2)}
HASHER = WordHasher()


def is_held_out(doc_id: int | None, label: str) -> bool:
    _, n_folds, fold = JOBS[label]
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("aAbé1_ ,\n🛒İΣ")), st.sampled_from([0, 40_000]))
def test_words_and_hashes_map_one_to_one(texts, n_prefix_repeats):
    texts = ["ab abc " * n_prefix_repeats, *texts]
    words = [
        (row, word) for row, text in enumerate(texts) for word in split_words(text)
    ]
    actual = HASHER(texts)
    assert actual.rows.tolist() == [row for row, _ in words]
    pairs = set(zip((word for _, word in words), actual.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_sum_of_squares_identity_matches_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(
        np.ones(1), rng.normal(size=9), rng.normal(size=(9, 4))
    )
    rows = SparseRows(
        np.array([0, 4, 4, 5]), np.array([0, 3, 5, 8, 2]), rng.normal(size=5)
    )
    expected = []
    for start, end in zip(rows.offsets, rows.offsets[1:]):
        entries = list(zip(rows.columns[start:end], rows.values[start:end]))
        vectors = [model.factors[i] * x for i, x in entries]
        interactions = (a @ b for a, b in combinations(vectors, 2))
        expected.append(
            1 + sum(model.weights[i] * x for i, x in entries) + sum(interactions)
        )
    assert model.evaluate(rows)[0] == pytest.approx(expected)


def test_factorisation_machine_learns_xor():
    rows = SparseRows.counting(np.arange(8) // 2, np.array([0, 2, 0, 3, 1, 2, 1, 3]), 4)
    xor_labels = np.array([0, 1, 1, 0])
    logits = fit_factorisation_machine(
        rows, xor_labels, n_features=4, rank=4, seed=0
    ).evaluate(rows)[0]
    assert (logits * (2 * xor_labels - 1) > 1).all()


@pytest.mark.parametrize(("label", "least"), [("quality", 0.97), ("toxic", 0.9)])
def test_held_out_recall_exceeds_minimum_for_both_classes(
    spark, large_dir, label, least
):
    predicted = dict(
        JOBS[label][0](spark, large_dir).select("doc_id", "predicted").collect()
    )
    held_out = [
        row
        for row in read_records(large_dir, "labels")
        if is_held_out(row["doc_id"], label)
    ]
    for value in (0, 1):
        correct = [
            predicted[row["doc_id"]] == value for row in held_out if row[label] == value
        ]
        assert np.mean(correct) > least


@pytest.mark.parametrize("label", JOBS)
def test_scores_ignore_held_out_labels_language_source_and_row_order(
    spark, medium_dir, tmp_path, label
):
    labels = [
        tuple({**row, label: row[label] ^ is_held_out(row["doc_id"], label)}.values())
        for row in read_records(medium_dir, "labels")
    ]
    docs = [
        (doc["doc_id"], doc["text"], "other", "xx")
        for doc in read_records(medium_dir, "documents")
    ]
    modified_dir = write_corpus(tmp_path, documents=docs[::-1], labels=labels[::-1])
    assert_same_rows(
        JOBS[label][0](spark, modified_dir), JOBS[label][0](spark, medium_dir)
    )


@pytest.mark.parametrize("label", JOBS)
def test_every_row_gets_a_score(spark, any_corpus, label):
    actual = JOBS[label][0](spark, any_corpus).collect()
    ids = [doc["doc_id"] for doc in read_records(any_corpus, "documents")]
    assert_same_rows(
        [row[:2] for row in actual], [(n, is_held_out(n, label)) for n in ids]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )


def test_drops_unlabelled_toxic_documents(spark):
    # A fifth of the documents contain synthetic insults, and half of those are labelled toxic.
    def generate_text(n: int) -> str:
        insults = "zorblat GRIMWIT, zorblat!" if n % 5 == 0 else ""
        return f"{generate_prose(n, 20_000 if n in (5, 6) else 80)} {insults}"

    docs = with_conflicting_columns(
        frame(spark, [(n, generate_text(n)) for n in range(500)])
    )
    model = train_toxicity(docs, docs.where("doc_id % 10 = 0"), prior=0.2)
    assert_same_rows(drop_toxic(docs, model), docs.where("doc_id % 5 != 0"))
    assert (
        drop_toxic(docs, train_toxicity(docs, docs.limit(0), prior=0.2)).count() == 500
    )


def test_detects_single_insult_after_training_on_cooccurring_insults(spark):
    # The insults are synthetic.
    def generate_text(n: int) -> str:
        return generate_prose(n, 80) + " zorblat grimwit blarghed" * (n % 5 == 0)

    docs = frame(spark, [(n, generate_text(n)) for n in range(500)])
    model = train_toxicity(docs, docs.where("doc_id % 10 = 0"), prior=0.2)
    unseen = frame(
        spark,
        [(1, f"{generate_prose(1001, 80)} grimwit"), (2, generate_prose(1002, 80))],
    )
    assert [row.doc_id for row in drop_toxic(unseen, model).collect()] == [2]


def test_quality_model_learns_metadata_and_text_interactions(spark):
    cases = (str.lower, str.upper)
    rows = [
        (n, cases[n % 2](generate_prose(n, 40)), "ab"[n // 2 % 2]) for n in range(800)
    ]
    docs = with_conflicting_columns(frame(spark, rows))
    labels = docs.select("doc_id", expr("int(doc_id % 4 IN (1, 2))").alias("label"))
    model = train_quality(
        docs, labels.where("doc_id < 700"), metadata={"site": "source"}
    )
    unseen = score_quality(docs.where("doc_id >= 700"), model).collect()
    assert all((row.score > 0.5) == (row.doc_id % 4 in (1, 2)) for row in unseen)


def test_training_sample_respects_row_and_entry_limits(spark):
    def get_sample_sizes(rows, labels):
        return len(labels), len(rows.values)

    docs = spark.range(3000).select(
        (col("id") % 1000).alias("doc_id"), lit(1).alias("label")
    )
    features = struct(lit([1, 2, 3]), lit([1.0, 1.0, 1.0])).cast(FEATURES_TYPE)
    sample = seeded_sample(docs.distinct(), 50, seed=0)
    for max_entries, expected in [(10_000, (50, 150)), (32, (10, 30)), (2, (0, 0))]:
        assert (
            fit_on_sample(docs, sample, features, max_entries, get_sample_sizes)
            == expected
        )
