"""Test spot signatures against a Python reference and the matcher against pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import lit, size

from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    frame,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tillroll.llm import spot_signatures as module
from tillroll.llm.jobs import spot_signature_classes
from tillroll.llm.spot_signatures import (
    ANCHORS,
    thresholded_jaccard,
    match_fingerprints,
    spot_signatures,
)
from tillroll.operators import skew
from tillroll.sources.tables import inline_table


def reference_signatures(
    text: str | None, length: int = 3, distance: int = 1
) -> frozenset[tuple]:
    words = ["", *re.findall(r"[^\W_]+", (text or "").lower())]
    content_indices = [
        n for n, word in enumerate(words) if word and word not in ANCHORS
    ]
    signatures = {
        (
            words[index - 1],
            *(words[n] for n in content_indices[k : k + length * distance : distance]),
        )
        for k, index in enumerate(content_indices)
        if index == 1 or words[index - 1] in ANCHORS
    }
    return frozenset(signatures or {tuple(words)})


def jaccard(a: frozenset, b: frozenset) -> float:
    return len(a & b) / len(a | b)


@pytest.mark.parametrize(("length", "distance"), [(3, 1), (2, 2)])
def test_similarity_matches_jaccard_of_reference_signatures(spark, length, distance):
    texts = [text for _, text, _ in EDGE_CASE_DOCUMENTS] + ["the of", "of the", "?!"]
    pairs = list(zip(texts, texts[1:]))
    pairs += [
        (generate_prose(1, 200), generate_prose(1, n).upper())
        for n in range(5, 260, 15)
    ]
    signature_cols = [
        spot_signatures(col, chain_length=length, distance=distance) for col in "ab"
    ]
    input_df = inline_table(spark, pairs, "a string, b string").repartition(2)
    signatures_df = input_df.select(signature_cols).toDF("a", "b")
    actual = signatures_df.select(
        size("a"), size("b"), thresholded_jaccard("a", "b", 0.3)
    )
    sets = [
        [reference_signatures(text, length, distance) for text in pair]
        for pair in pairs
    ]
    expected = [
        (len(a), len(b), jaccard(a, b) * (jaccard(a, b) >= 0.3)) for a, b in sets
    ]
    assert_same_rows(actual, expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(actual))


def test_fingerprint_is_robust_to_navigation_boilerplate(spark):
    menu = " | ".join(f"Link{n}" for n in range(300))
    texts = generate_prose(1, 300), f"{menu} {generate_prose(1, 300)} {menu}"
    plain, with_menu = (spot_signatures(lit(text)) for text in texts)
    assert (
        spark.range(1).select(thresholded_jaccard(plain, with_menu, 0.8)).first()[0]
        > 0.9
    )


@pytest.mark.parametrize(
    ("threshold", "broadcast_bytes"), [(0.8, 2**25), (0.5, 0), (1.0, 2**25)]
)
def test_matcher_agrees_with_brute_force(
    spark, configure, monkeypatch, threshold, broadcast_bytes
):
    configure(skew.BROADCAST_SETTING, broadcast_bytes)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 20)
    rng = random.Random(0)
    rows = [
        (n, f"{generate_prose(99, 12)} {generate_prose(n % 8, rng.randint(5, 300))}")
        for n in range(200)
    ]
    rows += [(n, rows[0][1]) for n in range(200, 300)]
    rows += [(300, None), (301, ""), (301, ""), (None, "x")]
    docs = with_conflicting_columns(frame(spark, rows))
    actual = match_fingerprints(
        docs.withColumn("signatures", spot_signatures("text")), threshold
    )

    groups = {
        reference_signatures(text): {reference_signatures(text)} for _, text in rows
    }
    for a, b in combinations(groups, 2):
        if jaccard(a, b) >= threshold:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    ids = {
        signatures: [
            n
            for n, text in rows
            if n is not None and reference_signatures(text) == signatures
        ]
        for signatures in groups
    }
    components = (
        (n, sum((ids[other] for other in groups[reference_signatures(text)]), []))
        for n, text in rows
    )
    assert_same_rows(
        actual, [(n, min(member_ids, default=None)) for n, member_ids in components]
    )


def test_finds_matches_not_involving_bucket_representative(spark):
    rng = random.Random(1)
    sets = [frozenset(rng.sample(range(16), rng.randint(5, 10))) for _ in range(300)]
    rows = [(n, sorted(signatures)) for n, signatures in enumerate(sets)]
    component_ids = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if jaccard(sets[a], sets[b]) >= 0.8:
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    actual = match_fingerprints(
        inline_table(spark, rows, "doc_id long, signatures array<long>")
    )
    assert 100 < len(set(component_ids)) < 280
    assert_same_rows(actual, enumerate(component_ids))


def test_large_near_duplicate_cluster_avoids_quadratic_candidate_pairs(
    spark, monkeypatch
):
    pair_counts, original_links = [], module._links

    def record_pair_count(pairs, *args):
        pair_counts.append(pairs.select("a.set", "b.set").distinct().count())
        return original_links(pairs, *args)

    monkeypatch.setattr(module, "_links", record_pair_count)
    words = generate_prose(1, 300).split()
    rows = [
        (n, " ".join([*words[: n % 300], f"x{n}", *words[n % 300 :]]))
        for n in range(1500)
    ]
    actual = match_fingerprints(
        frame(spark, rows).withColumn("signatures", spot_signatures("text"))
    )
    assert_same_rows(actual, [(n, 0) for n in range(1500)])
    assert sum(pair_counts) < 20 * len(rows)


def test_job_groups_documents_with_same_body_text(spark, tmp_path):
    texts = [
        generate_prose(1, 300),
        generate_prose(2, 300),
        f"Home | Shop {generate_prose(1, 300).upper()}",
        None,
        "",
    ]
    actual = spot_signature_classes(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert_same_rows(actual, enumerate([0, 1, 0, 3, 3]))


def test_empty_input_returns_no_matches(spark):
    actual = match_fingerprints(
        frame(spark, []).withColumn("signatures", spot_signatures("text"))
    )
    assert actual.isEmpty()
