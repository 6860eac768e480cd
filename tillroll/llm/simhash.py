"""Detect near duplicates with SimHash, matching 64-bit fingerprints within a Hamming radius.

Distinct fingerprints are grouped into tiles by population count (popcount), and pairs of tiles are
compared exactly using XOR and bit count. Tiles whose popcounts differ by more than the radius cannot
contain a match and are never paired.

That alone would be quadratic in the corpus size, so tiles are built within shards. Fingerprints are
assigned to shards such that any two within the radius share at least one (Manku, Jain and
Das Sarma, 2007). No matches are missed, and a skewed shard is split into more tiles and more tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillroll.llm.side_tables import lookup_join_wide_rows
from tillroll.llm.texts import (
    pack_row,
    document_key,
    make_text_udf,
    text_or_empty,
    unpack_row,
)
from tillroll.operators.graph import find_connected_components, label_components
from tillroll.operators.skew import lookup_join
from tillroll.sources.scratch import MaterializedTable, materialize, store

SHINGLE_WORDS, RADIUS, HASH_SEED = 3, 3, 42
TILE_ROWS, SHARD_ROWS = 512, 8192
_SHINGLE_BATCH_SIZE = 2**15


def simhash(
    spark: SparkSession, text: Column, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a bigint fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. Repeated shingles count
    each time. Text shorter than ``shingle_words`` forms a single shingle, and text that is null or
    has no words returns zero.
    """

    def make_hasher() -> Callable[[pa.Array], list[int]]:
        return lambda texts: [
            _fingerprint_text(text, shingle_words) for text in texts.to_pylist()
        ]

    return make_text_udf(spark, make_hasher, "bigint")(
        text_or_empty(text).cast("binary")
    )


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row.

    ``component_id`` is the smallest id in the row's connected component, including its own. It is
    null only if all those ids are null. Texts without words are duplicates of each other.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    joined = lookup_join(
        fingerprints, group_fingerprints(fingerprints, radius), ["fingerprint"], "left"
    )
    component = coalesce("first", "identity")["doc_id"].alias("component_id")
    return joined.select("identity.doc_id", "fingerprint", component)


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the smallest id in each group unchanged, breaking ties by hash."""
    fingerprints = _fingerprint_documents(docs, shingle_words)
    grouped = lookup_join(
        fingerprints, group_fingerprints(fingerprints, radius), ["fingerprint"]
    )
    is_canonical = (col("identity") == col("first")).alias("stays")
    key_counts = grouped.groupBy("identity", is_canonical).count()
    duplicate_keys = key_counts.where(~col("stays") | (col("count") > 1)).drop("count")
    duplicate_keys = store(duplicate_keys, n_repeated=count_if("stays"))

    rows = pack_row(docs, identity=document_key())
    deduplicated = lookup_join_wide_rows(
        rows, duplicate_keys, ["identity"], "left_anti"
    )
    if duplicate_keys.metrics["n_repeated"]:
        ties = lookup_join_wide_rows(
            rows, duplicate_keys.where(col("stays")), ["identity"], "left_semi"
        )
        canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
        deduplicated = deduplicated.unionByName(
            ties.groupBy("identity").agg(canonical_row)
        )
    return unpack_row(deduplicated)


def group_fingerprints(fingerprints: DataFrame, radius: int) -> MaterializedTable:
    """Return ``(fingerprint, first)`` for the ``(identity, fingerprint)`` rows with near duplicates.

    ``first`` is the smallest identity in the group, with null ``doc_id`` values sorted last.
    """
    if not 0 <= radius < 32:
        raise ValueError(f"the radius must be from 0 to 31 bits, not {radius}")
    sort_key = struct(isnull("identity.doc_id").alias("unnamed"), "identity")
    counts = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("rank"), count("*").alias("n")
    )
    distinct = store(counts)

    tile_counts, tiles = _build_tiles(distinct, radius)
    edges = _build_tile_pairs(tile_counts, tiles.frame, radius).mapInArrow(
        partial(_compare_tiles, radius), "member bigint, link bigint"
    )
    components = find_connected_components(
        edges.distinct().selectExpr("string(member)", "string(link)")
    )
    members = components.select(
        col("member").cast("bigint").alias("fingerprint"), "group"
    )

    labelled = lookup_join(distinct.frame, members, ["fingerprint"], "left")
    matched = labelled.where(col("group").isNotNull())
    min_ranks = matched.groupBy("group").agg(F.min("rank").alias("rank"))
    near_matches = lookup_join(
        matched.select("fingerprint", "group"), min_ranks, ["group"]
    )
    exact_matches = labelled.where(col("group").isNull() & (col("n") > 1)).drop("n")
    all_matches = near_matches.unionByName(exact_matches)
    result = store(
        all_matches.select("fingerprint", col("rank.identity").alias("first"))
    )
    for table in (distinct, tile_counts, tiles, components):
        table.discard()
    return result


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(docs.sparkSession, col("text"), shingle_words)
    return materialize(
        docs.select(document_key(), fingerprint).toDF("identity", "fingerprint")
    )


def _fingerprint_text(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def _build_blocking_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Build bit masks such that any two fingerprints within the radius agree under at least one.

    The bits are split into ``radius + k`` blocks, and each mask covers ``k`` of them. A larger ``k``
    replicates each fingerprint more but is more selective, which pays off beyond a few billion
    fingerprints.
    """

    def estimate_comparisons(k: int) -> float:
        rows_per_key = n_fingerprints / 2 ** (64 * k / (radius + k))
        return math.comb(radius + k, k) * max(SHARD_ROWS, rows_per_key)

    k = min((1, 2, 3), key=estimate_comparisons)
    bits = np.int64(1) << np.arange(64)
    block_masks = [int(block.sum()) for block in np.array_split(bits, radius + k)]
    return [sum(subset) for subset in combinations(block_masks, k)]


def _build_tiles(
    distinct: MaterializedTable, radius: int
) -> tuple[MaterializedTable, MaterializedTable]:
    """Return the tile counts per shard and popcount, and the tiles themselves."""
    masks = _build_blocking_masks(distinct.n_rows, radius)
    n_shards = lit(distinct.n_rows * len(masks) // SHARD_ROWS + 1)
    fingerprint = col("fingerprint")
    keys = (xxhash64(lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks)
    shard = explode(array_distinct(array(*(pmod(key, n_shards) for key in keys))))
    sharded = distinct.frame.select(shard, bit_count(fingerprint), fingerprint)
    sharded = sharded.toDF("shard", "ones", "fingerprint")

    n_tiles = ceil(count("*") / TILE_ROWS).alias("n_tiles")
    tile_counts = store(sharded.groupBy("shard", "ones").agg(n_tiles))
    tile = pmod(xxhash64(fingerprint), col("n_tiles")).alias("tile")
    tiles = lookup_join(sharded, tile_counts, ["shard", "ones"]).groupBy(
        "shard", "ones", tile
    )
    return tile_counts, store(tiles.agg(collect_list(fingerprint).alias("right")))


def _build_tile_pairs(
    tile_counts: MaterializedTable, tiles: DataFrame, radius: int
) -> DataFrame:
    """Return ``(left, right)`` once per tile pair in a shard with popcounts within the radius."""
    left = tiles.toDF("shard", "own_ones", "own_tile", "left")
    expanded = left.withColumn(
        "ones", explode(sequence("own_ones", col("own_ones") + radius))
    )
    first_tile = when(col("ones") == col("own_ones"), col("own_tile")).otherwise(0)
    candidates = lookup_join(expanded, tile_counts, ["shard", "ones"]).withColumn(
        "tile", explode(sequence(first_tile, col("n_tiles") - 1))
    )
    return candidates.join(tiles.hint("merge"), ["shard", "ones", "tile"]).select(
        "left", "right"
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each matched fingerprint to the smallest in its connected component.

    Components are computed within each tile pair, which avoids emitting every matching pair.
    """
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for left_tile, right_tile in zip(batch["left"], batch["right"]):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            distances = np.bitwise_count(
                (left[:, None] ^ right).view(np.uint64)
            ).ravel()
            within_radius = np.flatnonzero(distances <= radius)
            i, j = np.divmod(within_radius[distances[within_radius] > 0], len(right))
            if len(i):
                nodes, endpoints = np.unique(
                    np.concatenate([left[i], right[j]]), return_inverse=True
                )
                edges.append(
                    [
                        nodes,
                        nodes[label_components(len(nodes), *np.split(endpoints, 2))],
                    ]
                )
        yield pa.record_batch(list(np.hstack(edges)), names=["member", "link"])
