"""Multi-pattern substring matching without a cross join."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    explode_outer,
    greatest,
    length,
    lit,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from tillroll.operators.skew import lookup_join, collect_if_small
from tillroll.sources.scratch import materialize, store

_ANCHOR_WIDTHS = (32, 16, 8, 4, 2, 1, 0)


def build_substring_matcher(patterns: Sequence[str]) -> Callable[[str], set[int]]:
    """Build a function that returns the indices of the patterns found in a text.

    Each text is scanned once, regardless of the number of patterns (Aho and Corasick, 1975).
    Duplicate patterns resolve to their first index, and the empty pattern matches every text.
    """
    pattern_indices = {
        pattern: index for index, pattern in reversed(list(enumerate(patterns)))
    }
    empty_matches = {pattern_indices.pop("")} if "" in pattern_indices else set()
    if not pattern_indices:
        return lambda text: empty_matches
    automaton = ahocorasick.Automaton()
    for pattern, index in pattern_indices.items():
        automaton.add_word(pattern, index)
    automaton.make_automaton()
    return lambda text: {index for _, index in automaton.iter(text)} | empty_matches


def match_substrings(
    df: DataFrame, text: Column, patterns: DataFrame, *, keep_unmatched: bool = False
) -> DataFrame:
    """Return one row per input row and distinct pattern that occurs literally in its ``text``.

    ``patterns`` must have a single column, which is added to the result. With ``keep_unmatched``,
    unmatched rows are kept with a null in that column. A small pattern list is shipped to the tasks
    to avoid a shuffle; a larger one is joined to the texts on hashed n-grams.
    """
    (pattern_col,) = patterns.columns
    distinct_patterns = patterns.dropna().distinct()
    collected_patterns = collect_if_small(distinct_patterns)
    if collected_patterns is None:
        how = "left" if keep_unmatched else "inner"
        keyed = df.withColumn("_text", text)
        pairs = find_substring_pairs(keyed.select("_text"), distinct_patterns)
        return lookup_join(keyed, pairs, ["_text"], how).drop("_text")

    pattern_list = collected_patterns[pattern_col].to_pylist()
    matcher = build_substring_matcher(pattern_list)

    @arrow_udf("array<string>")
    def find_patterns(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        matches = [
            [pattern_list[i] for i in matcher(text)]
            for text in encoded.dictionary.to_pylist()
        ]
        return pa.array(matches, pa.list_(pa.string())).take(encoded.indices)

    explode = explode_outer if keep_unmatched else F.explode
    return df.withColumn(pattern_col, explode(find_patterns(text)))


def find_substring_pairs(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the distinct ``(text, pattern)`` pairs where the text contains the pattern.

    Both inputs have a single column and can be any size. A pattern's anchor is its longest prefix
    of 1, 2, 4, ... or 32 bytes. A text can only contain the pattern if one of its byte n-grams
    equals the anchor, so an equi-join finds candidates, which are verified against the full pattern.
    N-grams reference their text by hash, so long texts are not copied once per n-gram.
    """
    (text_col,), (pattern_col,) = texts.columns, patterns.columns
    pattern_bytes = col(pattern_col).cast("binary")
    text_bytes = col("_bytes")

    width = coalesce(*(when(length(pattern_bytes) >= w, w) for w in _ANCHOR_WIDTHS))
    anchor = xxhash64(substring(pattern_bytes, 1, width))
    anchors = store(
        patterns.dropna()
        .distinct()
        .select(pattern_col, anchor.alias("_window"), width.alias("_width")),
        widths=collect_set("_width"),
    )

    def hash_ngrams(size: int) -> Column:
        last_start = greatest(length(text_bytes) - size + 1, lit(1)) if size else lit(1)
        starts = sequence(lit(1), last_start)
        return transform(
            starts, lambda start: xxhash64(substring(text_bytes, start, size))
        )

    hashed_texts = materialize(
        texts.dropna().distinct().withColumn("_hash", xxhash64(text_col))
    )
    ngram_hashes = concat(*map(hash_ngrams, anchors.metrics["widths"] or [0]))
    ngrams = hashed_texts.withColumn("_bytes", col(text_col).cast("binary")).select(
        "_hash", F.explode(array_distinct(ngram_hashes)).alias("_window")
    )
    candidates = lookup_join(ngrams, anchors, ["_window"]).join(hashed_texts, "_hash")
    return candidates.where(contains(text_col, pattern_col)).select(
        text_col, pattern_col
    )
