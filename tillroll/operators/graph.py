"""Graph algorithms over shared values, such as descriptions that share a product code.

Both operators take *memberships*: ``(member, link)`` rows of strings. Members that share a link are
neighbours. The graph is bipartite, with links as nodes too, so a link's edge count is linear rather
than quadratic in its number of members.

Each iteration partitions the edges into blocks of bounded size, solves each block locally, and
merges the results with an aggregation. Edges need not be grouped by node, so hot nodes cause no
skew. The graph shrinks with each iteration and is solved directly once it fits in a single block.
Intermediate tables are discarded as soon as the next iteration's are written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    struct,
    substr,
    xxhash64,
)

from tillroll.operators.blocks import coalesce_batches
from tillroll.operators.skew import lookup_join
from tillroll.session import get_shuffle_partitions
from tillroll.sources.scratch import MaterializedTable, store

EDGES_PER_BLOCK = 500_000
_MEMBER, _LINK = "m", "l"


def find_connected_components(memberships: DataFrame) -> MaterializedTable:
    """Return ``(member, group)``, where the ``group`` string identifies the connected component.

    Each iteration rehashes the nodes with a new seed and maps each to the lowest-hash node that any
    block found connected to it. That shrinks the graph by a constant factor, so the iteration count
    is logarithmic (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    edges = store(_build_edges(memberships))
    mappings: list[MaterializedTable] = []
    for seed in count():
        hashed = _repartition_edges(edges).select(
            "a", "b", _node_hash("a", seed), _node_hash("b", seed)
        )
        components = store(
            hashed.mapInArrow(_find_local_components, "node string, group string")
        )
        edges.discard()
        if edges.n_rows <= EDGES_PER_BLOCK:
            break
        representative = F.min(struct(_node_hash("group", seed), "group"))[
            "group"
        ].alias("group")
        mappings.append(store(components.frame.groupBy("node").agg(representative)))
        contracted = _remap_nodes(
            _remap_nodes(components.frame, mappings[-1], "node"), mappings[-1], "group"
        )
        endpoints = least("node", "group").alias("a"), greatest("node", "group").alias(
            "b"
        )
        edges = store(
            contracted.where(col("node") != col("group")).select(*endpoints).distinct()
        )
        components.discard()

    for mapping in reversed(mappings):
        prev_components = components
        components = store(_remap_nodes(mapping.frame, components, "group"))
        prev_components.discard()
        mapping.discard()
    return components.where(_is_member()).select(_member_name(), "group")


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(member, hops, rank)`` for every member reachable from a source.

    ``sources`` has one ``(member, rank)`` row per source. ``hops`` is the shortest distance in links
    to any source (0 for a source itself), and ``rank`` is the lowest among sources at that distance.

    Nodes at or below the smallest distance updated in an iteration are settled, so the edges between
    them are pruned before the next iteration.
    """
    edges = _build_edges(memberships)
    settled_steps = 0
    initial_label = struct(lit(0), "rank").cast("struct<steps:bigint,rank:bigint>")
    best_labels = store(
        sources.select(
            _node_id(_MEMBER, "member").alias("node"), initial_label.alias("best")
        )
    )
    stale_tables: list[MaterializedTable] = []
    while True:
        active_edges = store(_active_edges(edges, best_labels, settled_steps))
        for table in stale_tables:
            table.discard()
        stale_tables = [best_labels, active_edges]
        updates = _repartition_edges(active_edges).mapInArrow(
            _find_local_label_updates, "node string, steps bigint, rank bigint"
        )
        new_labels = updates.select(
            "node", struct("steps", "rank").alias("best"), "steps"
        )
        merged = best_labels.frame.select(
            "node", "best", lit(None).alias("new_steps")
        ).union(new_labels)
        best_labels = store(
            merged.groupBy("node").agg(
                F.min("best").alias("best"), F.min("new_steps").alias("new_steps")
            ),
            nearest_change=F.min("new_steps"),
        )
        edges = active_edges.frame.select("a", "b")
        settled_steps = best_labels.metrics["nearest_change"]
        if settled_steps is None or active_edges.n_rows <= EDGES_PER_BLOCK:
            break

    for table in stale_tables:
        table.discard()
    hops = (col("best.steps") / 2).cast("int").alias("hops")
    return best_labels.frame.where(_is_member()).select(
        _member_name(), hops, "best.rank"
    )


def label_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest zero-based ID in its component."""
    parent = np.arange(n_nodes)
    while (parent[a] != parent[b]).any():
        low = np.minimum(parent[a], parent[b])
        high = np.maximum(parent[a], parent[b])
        np.minimum.at(parent, high, low)
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _node_id(kind: str, name: str) -> Column:
    return concat(lit(kind), name)


def _is_member() -> Column:
    return col("node").startswith(_MEMBER)


def _member_name() -> Column:
    return substr("node", lit(len(_MEMBER) + 1)).alias("member")


def _build_edges(memberships: DataFrame) -> DataFrame:
    return memberships.select(
        _node_id(_MEMBER, "member").alias("a"), _node_id(_LINK, "link").alias("b")
    )


def _repartition_edges(edges: MaterializedTable) -> DataFrame:
    """Repartition to suit the edge count. Range partitioning keeps all but hot links together."""
    n_blocks = math.ceil(edges.n_rows / EDGES_PER_BLOCK)
    n_partitions = min(n_blocks, get_shuffle_partitions(edges.frame.sparkSession))
    if n_partitions <= 1:
        return edges.frame.coalesce(1)
    return edges.frame.repartitionByRange(n_partitions, "b", "a")


def _node_hash(node: str, seed: int) -> Column:
    return xxhash64(lit(seed), node).alias(f"draw_{node}")


def _remap_nodes(
    frame: DataFrame, mapping: MaterializedTable, column: str
) -> DataFrame:
    """Replace each node in ``column`` with its representative in ``mapping``, if it has one."""
    targets = mapping.select(col("node").alias(column), col("group").alias("_target"))
    joined = lookup_join(frame, targets, [column], "left")
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")


def _active_edges(
    edges: DataFrame, best_labels: MaterializedTable, settled_steps: int
) -> DataFrame:
    """Return edges with an unsettled endpoint, along with the best label of both endpoints."""
    is_active = lit(False)
    for endpoint in ("a", "b"):
        labels = best_labels.select(
            col("node").alias(endpoint), col("best").alias(f"best_{endpoint}")
        )
        edges = lookup_join(edges, labels, [endpoint], "left")
        is_active |= coalesce(col(f"best_{endpoint}.steps") > settled_steps, lit(True))
    return edges.where(is_active)


def _concat_endpoints(block: pa.Table, prefix: str = "") -> pa.Array:
    """Concatenate the ``{prefix}a`` and ``{prefix}b`` endpoint columns, in that order."""
    return pa.concat_arrays(block[f"{prefix}a"].chunks + block[f"{prefix}b"].chunks)


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node connected to it within its block."""
    for block in coalesce_batches(batches, EDGES_PER_BLOCK):
        endpoints = _concat_endpoints(block).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[node_indices] = _concat_endpoints(block, "draw_").to_numpy()
        hash_order = np.argsort(hashes)
        roots = label_components(
            len(hashes), *np.split(np.argsort(hash_order)[node_indices], 2)
        )
        nodes = endpoints.dictionary.take(hash_order)
        yield pa.record_batch({"node": nodes, "group": nodes.take(roots)})


def _find_local_label_updates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Relax each block's edges and yield the nodes whose ``(steps, rank)`` label improved."""
    unreached = np.iinfo(np.int64).max // 2
    for block in coalesce_batches(batches, EDGES_PER_BLOCK):
        endpoints = _concat_endpoints(block).dictionary_encode()
        labels = _concat_endpoints(block, "best_")
        reached = labels.drop_null()
        if len(reached) == 0:
            continue
        # Encode each label as a single integer that sorts by steps, then rank.
        ranks, rank_codes = np.unique(
            reached.field("rank").to_numpy(), return_inverse=True
        )
        initial_labels = np.full(len(endpoints.dictionary), unreached)
        node_indices = endpoints.indices.filter(labels.is_valid()).to_numpy()
        initial_labels[node_indices] = (
            reached.field("steps").to_numpy() * len(ranks) + rank_codes
        )

        best_labels = _relax_edges(
            initial_labels, endpoints.indices.to_numpy(), step=len(ranks)
        )
        improved = np.flatnonzero(best_labels < initial_labels)
        steps, rank_code = np.divmod(best_labels[improved], len(ranks))
        nodes = endpoints.dictionary.take(improved)
        yield pa.record_batch({"node": nodes, "steps": steps, "rank": ranks[rank_code]})


def _relax_edges(labels: np.ndarray, endpoints: np.ndarray, step: int) -> np.ndarray:
    """Relax edges until no label exceeds a neighbour's by more than ``step``.

    Each iteration visits only edges leaving the frontier: the nodes updated by the previous one.
    """
    node_order = np.argsort(endpoints)
    src = endpoints[node_order]
    dst = np.roll(endpoints, len(endpoints) // 2)[node_order]
    edge_offsets = np.searchsorted(src, np.arange(len(labels) + 1))
    best_labels = labels.copy()
    edges = np.arange(len(endpoints))
    while len(edges):
        edges = edges[best_labels[src[edges]] + step < best_labels[dst[edges]]]
        np.minimum.at(best_labels, dst[edges], best_labels[src[edges]] + step)
        frontier = np.unique(dst[edges])
        degree = edge_offsets[frontier + 1] - edge_offsets[frontier]
        starts = edge_offsets[frontier] - (np.cumsum(degree) - degree)
        edges = np.repeat(starts, degree) + np.arange(degree.sum())
    return best_labels
