"""Test graph operators and least-squares effects against plain Python and NumPy references."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import assert_same_rows, to_tuples
from tillroll.operators import graph, skew
from tillroll.operators.effects import fit_member_effects
from tillroll.sources.folders import list_subfolders, get_shared_root
from tillroll.sources.tables import inline_table


def build_skewed_graph() -> list[tuple[str, str]]:
    """Build a long chain, a hub shared by a third of all members, and a sparse random subgraph."""
    rng = random.Random(1)
    chain_members = [f"chain {n}" for n in rng.sample(range(40), 40)]
    chain_edges = [
        (chain_members[n + offset], f"step {n:02}")
        for n in range(39)
        for offset in (0, 1)
    ]
    hub_edges = [(f"crowd {n}", "hub") for n in range(70)]
    sparse_edges = [
        (str(rng.randrange(100)), str(rng.randrange(100))) for _ in range(90)
    ]
    return sorted({*chain_edges, *hub_edges, *sparse_edges})


def reference_distances(
    memberships: list[tuple[str, str]], source: str
) -> dict[str, int]:
    distances, frontier = {source: 0}, {source}
    while frontier:
        hops = max(distances.values()) + 1
        links = {link for member, link in memberships if member in frontier}
        frontier = {
            member for member, link in memberships if link in links
        } - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


@pytest.mark.parametrize("edges_per_block", [1000, 10])
def test_connected_components(spark, monkeypatch, edges_per_block):
    monkeypatch.setattr(graph, "EDGES_PER_BLOCK", edges_per_block)
    memberships = build_skewed_graph()
    result = graph.find_connected_components(
        inline_table(spark, memberships, "member string, link string")
    )
    components = defaultdict(set)
    for member, component_id in to_tuples(result.frame):
        components[component_id].add(member)
    expected = {
        frozenset(reference_distances(memberships, member)) for member, _ in memberships
    }
    assert set(map(frozenset, components.values())) == expected


def test_graph_iterations_clean_up_intermediate_tables(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_BLOCK", 100)
    memberships_df = inline_table(
        spark, build_skewed_graph(), "member string, link string"
    )
    dirs_before = set(list_subfolders(spark, get_shared_root(spark)))
    graph.find_connected_components(memberships_df)
    graph.find_nearest_sources(
        memberships_df, inline_table(spark, [("3", 1)], "member string, rank long")
    )
    assert len(set(list_subfolders(spark, get_shared_root(spark))) - dirs_before) == 2


@pytest.mark.parametrize("edges_per_block", [1000, 30])
def test_nearest_sources(spark, monkeypatch, edges_per_block):
    monkeypatch.setattr(graph, "EDGES_PER_BLOCK", edges_per_block)
    memberships = build_skewed_graph()
    ranks = {
        "chain 0": 5,
        "crowd 1": 9,
        "crowd 2": -3,
        "alone": 1,
        "3": 2**40,
        "4": 0,
        "5": 0,
    }
    candidates_by_member = defaultdict(list)
    for source, rank in ranks.items():
        for member, hops in reference_distances(memberships, source).items():
            candidates_by_member[member].append((hops, rank))
    result_df = graph.find_nearest_sources(
        inline_table(spark, memberships, "member string, link string"),
        inline_table(spark, ranks.items(), "member string, rank bigint"),
    )
    assert_same_rows(
        result_df,
        [
            (member, *min(candidates))
            for member, candidates in candidates_by_member.items()
        ],
    )


def reference_effects(observations: list[tuple[str, str, float]]) -> dict[str, float]:
    """Return the minimum-norm solution of the normal equations (zero mean in each component)."""
    members = sorted({member for member, _, _ in observations})
    values_by_link = defaultdict(dict)
    for member, link, value in observations:
        values_by_link[link][members.index(member)] = value
    normal_matrix = np.zeros((len(members), len(members)))
    rhs = np.zeros(len(members))
    for values in values_by_link.values():
        indices = list(values)
        centering_matrix = np.eye(len(values)) - 1 / len(values)
        normal_matrix[np.ix_(indices, indices)] += centering_matrix
        rhs[indices] += centering_matrix @ list(values.values())
    return dict(zip(members, np.linalg.pinv(normal_matrix, rcond=1e-10) @ rhs))


@pytest.mark.parametrize("min_hot_rows", [1000, 0])
def test_member_effects_on_chain_and_disconnected_components(
    spark, monkeypatch, min_hot_rows
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", min_hot_rows)
    chain = [
        (f"m{n + offset}", f"l{n}", 0.3 * offset + n)
        for n in range(7)
        for offset in (0, 1)
    ]
    observations = [
        *chain,
        *((f"x{n}", "hub", n / 4) for n in range(8)),
        ("alone", "own", 9.0),
    ]
    df = inline_table(spark, observations, "member string, link string, value double")
    actual = dict(to_tuples(fit_member_effects(df).select("member", "effect")))
    assert actual == pytest.approx(reference_effects(observations), abs=1e-6)
