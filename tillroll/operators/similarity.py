"""String similarity self-join on character trigrams, using MinHash LSH to avoid a cross join."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillroll.operators.bitmaps import may_be_similar, with_bitmaps
from tillroll.operators.pairs import MEMBERS_PER_BLOCK, generate_tiled_pairs
from tillroll.operators.skew import lookup_join
from tillroll.session import get_shuffle_partitions
from tillroll.sources.scratch import MaterializedTable, materialize, store

HASHES_PER_BAND = 7
# Probability of missing a pair exactly at the threshold; it drops quickly as similarity increases.
FALSE_NEGATIVE_RATE = 0.003


def find_similar_pairs(names: DataFrame, threshold: float) -> DataFrame:
    """Return ``(name_a, name_b, similarity)`` for pairs of distinct names that meet ``threshold``.

    The ``name`` column must not contain nulls. Similarity is the exact Jaccard index of the trigram
    sets. Candidates are names that match on a full MinHash band (Broder, 1997). Names shorter than
    three characters never match. A bitmap filter drops chance collisions in the task that generates
    them, so only pairs near or above the threshold are shuffled.
    """
    n_partitions = get_shuffle_partitions(names.sparkSession)
    distinct = names.distinct().repartition(n_partitions, "name")
    tokenized = materialize(distinct.select("name", _trigrams("name"))).where(
        size("grams") > 0
    )
    features = with_bitmaps(tokenized, "grams", threshold)
    indexed = store(features.withColumn("id", monotonically_increasing_id()))
    banded = indexed.frame.withColumn(
        "band", explode(_lsh_band_hashes("grams", threshold))
    )
    buckets = materialize(banded.select("id", xxhash64("band", "level").alias("group")))
    members = materialize(_build_candidate_groups(buckets, indexed, threshold))
    pairs = generate_tiled_pairs(
        lookup_join(members, indexed.frame.select("id", "bitmap"), ["id"])
    )
    candidates = materialize(
        pairs.where(may_be_similar(col("a.bitmap"), col("b.bitmap"), threshold))
        .select(col("a.id").alias("id_a"), col("b.id").alias("id_b"))
        .distinct()
    )
    for side in "ab":
        renamed = (
            col(name).alias(f"{name}_{side}") for name in ("id", "name", "grams")
        )
        candidates = lookup_join(candidates, indexed.select(*renamed), [f"id_{side}"])

    n_shared = col("shared")
    similarity = n_shared / (size("grams_a") + size("grams_b") - n_shared)
    return (
        candidates.withColumn("shared", size(array_intersect("grams_a", "grams_b")))
        .select(
            least("name_a", "name_b").alias("name_a"),
            greatest("name_a", "name_b").alias("name_b"),
            similarity.alias("similarity"),
        )
        .where(col("similarity") >= threshold)
    )


def _build_candidate_groups(
    buckets: DataFrame, indexed: MaterializedTable, threshold: float
) -> DataFrame:
    """Return buckets with at least two names, splitting oversized ones without losing matches.

    Buckets become oversized when many names share a long substring. Two similar names must also
    share one of their rarest trigrams (the prefix filter; Chaudhuri, Ganti and Kaushik, 2006), so
    oversized buckets are regrouped by those trigrams. A bucket is left unsplit if that would not
    reduce the pair count, as happens with long strings that share many of their rarest trigrams.
    """
    sizes = _compute_group_sizes(buckets)
    sized_buckets = lookup_join(buckets, sizes, ["group"])
    if (sizes.metrics["largest"] or 0) <= MEMBERS_PER_BLOCK:
        return sized_buckets

    is_oversized = col("group_size") > MEMBERS_PER_BLOCK
    oversized = materialize(sized_buckets.where(is_oversized))
    grams = indexed.frame.join(oversized, "id", "left_semi").select(
        "id", explode("grams").alias("gram")
    )
    gram_counts = grams.groupBy("gram").agg(count("*").alias("frequency"))
    rarest_first = sort_array(collect_list(struct("frequency", "gram")))["gram"]
    prefix_length = (count("*") - floor(count("*") * threshold) + 1).cast("int")
    prefixes = (
        lookup_join(grams, gram_counts, ["gram"])
        .groupBy("id")
        .agg(F.slice(rarest_first, 1, prefix_length).alias("rarest"))
    )
    with_prefixes = lookup_join(oversized, prefixes, ["id"])
    gram = explode("rarest").alias("gram")
    subgroups = with_prefixes.select("group", "group_size", gram).groupBy(
        "group", "gram"
    )
    size_ratios = subgroups.agg((count("*") / F.max("group_size")).alias("share"))
    costs = size_ratios.groupBy("group").agg(
        F.sum(col("share") ** 2).alias("share_of_pairs")
    )
    to_split = store(costs.where(col("share_of_pairs") < 1).select("group"))
    by_gram = lookup_join(with_prefixes, to_split, ["group"], "left_semi").select(
        "id", "group", gram
    )
    split = materialize(by_gram.select("id", xxhash64("group", "gram").alias("group")))
    unsplit = sized_buckets.where(~is_oversized).unionByName(
        lookup_join(oversized, to_split, ["group"], "left_anti")
    )
    return unsplit.unionByName(
        lookup_join(split, _compute_group_sizes(split), ["group"])
    )


def _compute_group_sizes(buckets: DataFrame) -> MaterializedTable:
    sizes = buckets.groupBy("group").agg(count("*").alias("group_size"))
    return store(sizes.where(col("group_size") > 1), largest=F.max("group_size"))


def _trigrams(text: str) -> Column:
    """Return the distinct code point trigrams, each packed losslessly into a 64-bit integer."""

    @arrow_udf("array<bigint>")
    def trigrams(texts: pa.Array) -> pa.Array:
        def encode_trigrams(text: str) -> np.ndarray:
            code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(
                np.int64
            )
            return np.unique(
                code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
            )

        return pa.array(
            [encode_trigrams(text) for text in texts.to_pylist()], pa.list_(pa.int64())
        )

    return trigrams(text).alias("grams")


def _lsh_band_hashes(grams_col: str, threshold: float) -> Column:
    """Return one bucket hash per LSH band, with enough bands to meet ``FALSE_NEGATIVE_RATE``."""
    band_match_prob = min(threshold**HASHES_PER_BAND, 1 - FALSE_NEGATIVE_RATE)
    n_bands = math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log(1 - band_match_prob))
    shape = (n_bands, HASHES_PER_BAND)
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=shape, dtype=np.uint64) | 1
    )

    @arrow_udf("array<bigint>")
    def hash_bands(gram_hashes: pa.Array) -> pa.Array:
        values = gram_hashes.flatten().to_numpy().view(np.uint64)
        offsets = gram_hashes.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        band_hashes = np.zeros((len(gram_hashes), n_bands), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            band_hashes[:, band] += (
                np.minimum.reduceat(values * multiplier, starts) * multiplier
            )
        output_offsets = np.arange(0, band_hashes.size + 1, n_bands, dtype=np.int32)
        return pa.ListArray.from_arrays(
            output_offsets, band_hashes.view(np.int64).ravel()
        )

    return hash_bands(transform(grams_col, lambda gram: xxhash64(gram)))
