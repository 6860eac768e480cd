"""Match store-specific product codes to barcodes by the similarity of their descriptions."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    bit_count,
    col,
    element_at,
    explode,
    getbit,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    when,
)

from tillroll.functions.text import all_non_empty, fold_accents, is_barcode
from tillroll.operators.bitmaps import may_be_similar, with_bitmaps
from tillroll.operators.lines import STORE_PRODUCT_KEYS
from tillroll.operators.skew import lookup_join
from tillroll.session import get_shuffle_partitions
from tillroll.sources.scratch import materialize, store
from tillroll.sources.tables import read_table

# A word set is short if it is within both limits. Only subsets large enough to match are counted.
MAX_SHORT_WORDS = 16
MAX_SUBSETS = 200


def assign_barcodes(purchases: DataFrame, min_percent: int = 70) -> DataFrame:
    """Return each store-specific code with its best-matching ``barcode``, or null if none matches.

    ``similarity`` is the Jaccard index of the descriptions' word sets, ignoring case and accents.
    Ties are broken by the most purchase lines with the matched word set, then the smallest barcode.
    """
    is_store_code = all_non_empty(*STORE_PRODUCT_KEYS) & ~is_barcode("cd_item")
    coded_lines = purchases.where(is_store_code | is_barcode("cd_item"))
    by_description = coded_lines.groupBy(
        when(is_store_code, col("store")).alias("store"), "cd_item", "ds_item"
    )
    words = regexp_extract_all(fold_accents("ds_item"), lit(r"[\p{L}\p{N}]+"), 0)
    tokenized = materialize(
        by_description.count()
        .withColumn("words", sort_array(array_distinct(words)))
        .drop("ds_item")
    )
    store_codes = tokenized.where(isnotnull("store"))
    entries = tokenized.where(isnull("store")).groupBy(
        "words", col("cd_item").alias("barcode")
    )
    entries = entries.agg((-F.sum("count")).alias("rarity"))
    reference_sets = entries.groupBy("words").agg(
        F.min(struct("rarity", "barcode")).alias("entry")
    )

    matches = _find_best_matches(
        store_codes.select("words").distinct(), reference_sets, min_percent
    )
    code_matches = lookup_join(store_codes, matches, ["words"], "left")
    best_matches = code_matches.groupBy(*STORE_PRODUCT_KEYS).agg(
        F.min("match").alias("match")
    )
    similarity = (-col("match.negated_similarity")).alias("similarity")
    return best_matches.select(*STORE_PRODUCT_KEYS, "match.entry.barcode", similarity)


def store_code_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the purchases table and map its store-specific product codes to barcodes."""
    return assign_barcodes(read_table(spark, data_dir, "purchases"))


def _find_best_matches(
    query_sets: DataFrame, reference_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the best ``match`` among the reference word sets for each query set that has one.

    Pairs of short sets are joined on their subsets, and pairs involving a long set are found by
    prefix filtering. Neither strategy produces false negatives.
    """
    combined = reference_sets.unionByName(query_sets, allowMissingColumns=True)
    size = col("size")
    word_sets = materialize(
        combined.withColumn("size", array_size("words")).where(size > 0)
    )
    # A small input fans out into many rows, so partitioning must not depend on input size.
    word_sets = word_sets.repartition(get_shuffle_partitions(word_sets.sparkSession))
    masks = _subset_masks(min_percent)
    may_match_long_set = 100 * size >= min_percent * (len(masks) + 1)
    subset_matches = _match_by_subset(
        word_sets.where(size <= len(masks)), masks, min_percent
    )
    prefix_matches = _match_by_prefix_filter(
        word_sets.where(may_match_long_set), min_percent
    )
    return (
        subset_matches.union(prefix_matches)
        .groupBy("words")
        .agg(F.min("match").alias("match"))
    )


def _subset_masks(min_percent: int) -> list[list[int]]:
    """Return bitmasks of the subsets large enough to match, for each short set size from 1."""
    masks = []
    for size in range(1, MAX_SHORT_WORDS + 1):
        subset_sizes = range(max(math.ceil(size * min_percent / 100), 1), size + 1)
        bits = [1 << position for position in range(size)]
        masks_for_size = [
            sum(subset) for n in subset_sizes for subset in combinations(bits, n)
        ]
        if len(masks_for_size) > MAX_SUBSETS:
            break
        masks.append(masks_for_size)
    return masks


def _match_by_subset(
    word_sets: DataFrame, masks: list[list[int]], min_percent: int
) -> DataFrame:
    """Return at most one match per subset of each query set, including the set's best match.

    A query set's intersection with its best match is one of its subsets, and the smallest reference
    set containing that subset is the most similar. Only the smallest is therefore kept per subset.
    """
    masks_for_size = element_at(array(*map(lit, masks)), col("size"))
    subset_words = F.filter("words", lambda _, position: getbit("mask", position) == 1)
    subsets = word_sets.withColumn("mask", explode(masks_for_size)).withColumns(
        {"subset": array_join(subset_words, " "), "shared": bit_count("mask")}
    )
    references_by_subset = subsets.where(isnotnull("entry")).groupBy("subset")
    candidates = references_by_subset.agg(F.min(struct("size", "entry")).alias("other"))
    query_subsets = subsets.where(isnull("entry")).select("subset", "shared", "words")
    return _filter_by_similarity(
        lookup_join(query_subsets, candidates, ["subset"]), col("shared"), min_percent
    )


def _match_by_prefix_filter(word_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return all matches between query and reference sets of any size.

    Sets that meet the threshold share a word among the rarest of each, so only those are join keys
    (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). False positives are pruned within the
    join by a positional filter on the remaining word counts and by a bitmap filter.
    """
    threshold, size = min_percent / 100, col("size")
    sets_with_bitmaps = with_bitmaps(word_sets, "words", threshold)
    sets_with_ids = store(
        sets_with_bitmaps.withColumn("set", monotonically_increasing_id())
    )
    postings = sets_with_ids.frame.select("set", "size", explode("words").alias("word"))
    position = row_number().over(Window.partitionBy("set").orderBy("count", "word"))
    ranked = lookup_join(postings, postings.groupBy("word").count(), ["word"])
    ranked = ranked.withColumn("n_left", size - position + 1)
    prefixes = materialize(ranked.where(100 * col("n_left") >= min_percent * size))
    bitmaps = sets_with_ids.select(
        "set", "level", "bitmap", isnull("entry").alias("is_asked")
    )

    def build_join_side(alias: str, condition: Column) -> DataFrame:
        side = lookup_join(prefixes, bitmaps.where(condition), ["set"])
        side = side.select(
            "word", "level", struct("set", "n_left", "bitmap").alias(alias)
        )
        return side.repartition(get_shuffle_partitions(word_sets.sparkSession))

    is_query = col("is_asked")
    joined = lookup_join(
        build_join_side("a", is_query),
        build_join_side("b", ~is_query),
        ["word", "level"],
    )
    max_overlap = least("a.n_left", "b.n_left")
    total_size = col("a.bitmap.size") + col("b.bitmap.size")
    can_reach_threshold = 100 * max_overlap >= min_percent * (total_size - max_overlap)
    candidates = joined.where(
        can_reach_threshold
        & may_be_similar(col("a.bitmap"), col("b.bitmap"), threshold)
    )
    pairs = materialize(
        candidates.select("a.set", col("b.set").alias("other_set")).distinct()
    )
    reference_struct = struct("size", "entry", "words").alias("other")
    reference_lookup = sets_with_ids.select(
        col("set").alias("other_set"), reference_struct
    )
    pairs = lookup_join(pairs, sets_with_ids.select("set", "words"), ["set"])
    overlap = array_size(array_intersect("words", "other.words"))
    return _filter_by_similarity(
        lookup_join(pairs, reference_lookup, ["other_set"]), overlap, min_percent
    )


def _filter_by_similarity(
    pairs: DataFrame, shared: Column, min_percent: int
) -> DataFrame:
    """Return ``(words, match)`` where ``words`` and ``other`` meet the Jaccard threshold."""
    union_size = array_size("words") + col("other.size") - shared
    match = struct((-shared / union_size).alias("negated_similarity"), "other.entry")
    return pairs.where(100 * shared >= min_percent * union_size).select(
        "words", match.alias("match")
    )
