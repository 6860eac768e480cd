"""Test SimHash grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tests.compare import assert_same_rows, read_records
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    frame,
    generate_prose,
    with_conflicting_columns,
)
from tillroll.llm import simhash
from tillroll.llm.jobs import simhash_groups
from tillroll.operators import graph
from tillroll.operators.skew import BROADCAST_SETTING
from tillroll.sources.tables import inline_table


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints: list[int], radius: int) -> list[set[int]]:
    """Return each fingerprint's connected component as a set of indices."""
    groups = [{n} for n in range(len(fingerprints))]
    for a, left in enumerate(fingerprints):
        for b, right in enumerate(fingerprints[:a]):
            if (left ^ right).bit_count() <= radius and groups[a] is not groups[b]:
                merged = groups[a] | groups[b]
                for member in merged:
                    groups[member] = merged
    return groups


def test_job_matches_brute_force(spark, any_corpus):
    docs = read_records(any_corpus, "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    components = (
        {ids[n] for n in group} - {None} for group in reference_groups(fingerprints, 3)
    )
    min_ids = [min(group, default=None) for group in components]
    expected = zip(
        ids, (f"{fingerprint:016x}" for fingerprint in fingerprints), min_ids
    )
    assert_same_rows(simhash_groups(spark, any_corpus), expected)


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_groups_chains_and_dense_clusters_across_tiles_and_shards(
    spark, monkeypatch, radius
):
    monkeypatch.setattr(simhash, "TILE_ROWS", 8)
    monkeypatch.setattr(simhash, "SHARD_ROWS", 60)
    monkeypatch.setattr(graph, "EDGES_PER_BLOCK", 3000)
    rng = random.Random(radius)

    def flip_bits(fingerprint: int, n_bits: int) -> int:
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [flip_bits(2**64 - 1, rng.randint(0, 5)) for _ in range(400)]
    for n in range(800):
        fingerprints.append(
            flip_bits(fingerprints[-1], radius + (n % 7 == 0) if n % 40 else 32)
        )

    rows = [
        ((n, 0), int(np.uint64(value).view(np.int64)))
        for n, value in enumerate(fingerprints)
    ]
    input_df = inline_table(
        spark, rows, "identity struct<doc_id:long,digest:long>, fingerprint long"
    )
    actual = input_df.join(
        simhash.group_fingerprints(input_df, radius).frame, "fingerprint"
    )
    groups = reference_groups(fingerprints, radius)
    expected = [(n, min(group)) for n, group in enumerate(groups) if len(group) > 1]
    assert_same_rows(actual.select("identity.doc_id", "first.doc_id"), expected)


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(10**6, 4), (10**11, 10), (10**14, 20)]
)
def test_near_duplicates_share_a_blocking_key_at_any_corpus_size(
    n_fingerprints, n_masks
):
    masks = simhash._build_blocking_masks(n_fingerprints, 3)
    assert len(masks) == n_masks
    differences = (
        1 << a | 1 << b | 1 << c for a in range(64) for b in range(a) for c in range(b)
    )
    assert all(any(not mask & bits for mask in masks) for bits in differences)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_deduplication_keeps_one_row_per_group(spark, configure, broadcast_bytes):
    configure(BROADCAST_SETTING, broadcast_bytes)
    near_duplicate = (20, generate_prose(6, 60_000).upper() + " and more", "c")
    docs = with_conflicting_columns(
        frame(spark, [*EDGE_CASE_DOCUMENTS, near_duplicate])
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [1, 4, 5, 6, 7, 8, 8, None, -(2**63), 2**63 - 1]
    assert_same_rows([(row.doc_id,) for row in deduplicated.collect()], zip(expected))
