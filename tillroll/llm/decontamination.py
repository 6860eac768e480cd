"""Benchmark decontamination: detect items in documents that may be a thousand times longer.

Jaccard similarity misses a short item in a long text, so the metric is containment: the fraction of
the item's word shingles present in the document. Each item is indexed by its bottom-k MinHash
sketch, i.e. its smallest shingle hashes. These are an unbiased sample of the item, so the fraction
found among a document's hashes estimates containment regardless of document length.

Items are partitioned by size, in powers of two. A partition's sketch length slightly exceeds the
number of shingles its largest item may be missing, so a contained item always has a sketch hit.
Documents skip partitions they are too short to match. Candidates are verified against the actual
word shingles, so the result is identical to comparing every item with every document.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    isnull,
    sha2,
    sort_array,
    unhex,
)

from tillroll.llm.side_tables import search_in_blocks
from tillroll.llm.texts import pack_row, make_text_udf, text_or_empty, unpack_row
from tillroll.llm.words import WordHasher, mix_hash64, split_words

SHINGLE_WORDS, MIN_CONTAINMENT = 5, 0.8
_EXTRA_HASHES = 3
_MATCHES_TYPE = "array<struct<item_id:bigint,containment:double>>"


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Add a ``matches`` column with ``(item_id, containment)`` for each item found in a document.

    ``benchmark`` has columns ``(item_id, text)``. Case, punctuation and whitespace are ignored. A
    text with fewer than ``shingle_words`` words is a single shingle, so such an item only matches a
    document with exactly those words. Null text or text with no words never matches, on either
    side, and duplicate benchmark rows count once.
    """
    results_df = _find_matches(docs, benchmark, shingle_words, min_containment)
    matches = coalesce(sort_array("found"), array().cast(_MATCHES_TYPE))
    return unpack_row(results_df, matches=matches)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Drop documents with a ``find_benchmark_items`` match and return the rest unchanged."""
    results_df = _find_matches(docs, benchmark, shingle_words, min_containment)
    return unpack_row(results_df.where(isnull("found")))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the containment must be above 0 and at most 1"
        )
    spark = docs.sparkSession
    text = text_or_empty("row.text")

    def search_block(block: pa.Table) -> Column:
        ids = block["item_id"].to_pylist()
        texts = block["text"].to_pylist()
        partitions = [
            tuple(partition) for partition in _partitions(texts, width, threshold)
        ]
        broadcast_index = spark.sparkContext.broadcast((ids, texts, partitions))

        def create_matcher() -> Callable[[pa.Array], list]:
            return _BenchmarkMatcher(*broadcast_index.value, width, threshold)

        return make_text_udf(spark, create_matcher, _MATCHES_TYPE)(text)

    def merge_matches(matches_col: str) -> Column:
        return flatten(collect_list(matches_col))

    items_df = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    digest = unhex(sha2(text, 256))
    return search_in_blocks(
        pack_row(docs), items_df, search_block, key=digest, merge=merge_matches
    )


class _SketchPartition(NamedTuple):
    """Inverted index of sorted sketch hashes, each with its item and that item's required hits."""

    fewest_shingles: int
    hashes: np.ndarray
    items: np.ndarray
    needed: np.ndarray

    def candidates(self, doc_hashes: np.ndarray) -> np.ndarray:
        """Return the items with enough sketch hits among a document's distinct hashes."""
        starts = np.searchsorted(self.hashes, doc_hashes)
        counts = np.searchsorted(self.hashes, doc_hashes, side="right") - starts
        entries = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
            counts.sum()
        )
        items, first_indices, hit_counts = np.unique(
            self.items[entries], return_index=True, return_counts=True
        )
        return items[hit_counts >= self.needed[entries[first_indices]]]


def _partitions(
    texts: Sequence[str], width: int, threshold: float
) -> Iterator[_SketchPartition]:
    rows, hashes = _hash_shingles(WordHasher(), texts, width)
    items_by_size = defaultdict(list)
    for item, item_hashes in _group_hashes_by_row(rows, hashes):
        items_by_size[2 ** (len(item_hashes) - 1).bit_length()].append(
            (item, item_hashes)
        )

    for max_size, members in items_by_size.items():
        sketch_length = (
            max_size - _min_required_shingles(max_size, threshold) + _EXTRA_HASHES
        )
        sketches = [item_hashes[:sketch_length] for _, item_hashes in members]
        lengths = np.array([len(sketch) for sketch in sketches])
        max_missing = [
            len(item_hashes) - _min_required_shingles(len(item_hashes), threshold)
            for _, item_hashes in members
        ]
        sketch_hashes = np.concatenate(sketches)
        order = np.argsort(sketch_hashes)
        yield _SketchPartition(
            _min_required_shingles(max_size // 2 + 1, threshold),
            sketch_hashes[order],
            np.repeat([item for item, _ in members], lengths)[order],
            np.repeat(lengths - max_missing, lengths)[order],
        )


class _BenchmarkMatcher:
    """Matches texts against one block of benchmark items, returning None for unmatched texts."""

    def __init__(
        self,
        ids: list,
        texts: list[str],
        partitions: list[tuple],
        width: int,
        threshold: float,
    ) -> None:
        self._ids = ids
        self._texts = texts
        self._width = width
        self._threshold = threshold
        self._hasher = WordHasher()
        self._partitions = [_SketchPartition(*partition) for partition in partitions]
        sketches = [np.empty(0, np.uint64), *(part.hashes for part in self._partitions)]
        self._indexed = np.unique(np.concatenate(sketches))
        # Single-hash Bloom filter: one lookup rejects nearly every shingle of uncontaminated text.
        self._mask = np.uint64(2 ** max(18, (32 * len(self._indexed)).bit_length()) - 1)
        self._may_be_indexed = np.zeros(self._mask + 1, bool)
        self._may_be_indexed[self._indexed & self._mask] = True

    def __call__(self, batch: pa.Array) -> list[list[tuple] | None]:
        texts = batch.to_pylist()
        rows, hashes = _hash_shingles(self._hasher, texts, self._width)
        n_shingles = np.bincount(rows, minlength=len(texts))
        hits = np.flatnonzero(
            self._may_be_indexed.take((hashes & self._mask).view(np.int64))
        )
        positions = np.searchsorted(self._indexed[:-1], hashes[hits])
        hits = hits[self._indexed[positions] == hashes[hits]]

        matches = [None] * len(texts)
        for row, doc_hashes in _group_hashes_by_row(rows[hits], hashes[hits]):
            eligible_partitions = (
                part
                for part in self._partitions
                if part.fewest_shingles <= n_shingles[row]
            )
            if candidates := [
                item
                for part in eligible_partitions
                for item in part.candidates(doc_hashes)
            ]:
                matches[row] = list(self._verified(texts[row], candidates)) or None
        return matches

    def _verified(self, text: str, candidates: list[int]) -> Iterator[tuple]:
        doc_shingles = _extract_shingles(text, self._width)
        for item in candidates:
            item_shingles = _extract_shingles(self._texts[item], self._width)
            if (
                n_shared := len(item_shingles & doc_shingles)
            ) >= _min_required_shingles(len(item_shingles), self._threshold):
                yield self._ids[item], n_shared / len(item_shingles)


def _min_required_shingles(n_shingles: int, threshold: float) -> int:
    return math.ceil(round(n_shingles * threshold, 9))


def _extract_shingles(text: str, width: int) -> set[tuple[str, ...]]:
    words = split_words(text)
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def _hash_shingles(
    hasher: WordHasher, texts: Sequence[str], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every shingle, in input order."""
    rows, word_hashes, _ = hasher(texts)
    # Zero padding keeps shingles from crossing text boundaries and pads short texts to full width.
    positions = np.arange(len(rows)) + width * rows
    padded = np.zeros(len(rows) + width * (len(texts) + 1), np.uint64)
    padded[positions] = word_hashes
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset, multiplier in enumerate(
        mix_hash64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    ):
        hashes += padded[offset : offset - width] * multiplier
    is_shingle_start = (padded[positions + width - 1] != 0) | (
        np.diff(rows, prepend=-1) != 0
    )
    return rows[is_shingle_start], hashes[positions[is_shingle_start]]


def _group_hashes_by_row(
    rows: np.ndarray, hashes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Return (row index, sorted distinct hashes) pairs for rows with at least one hash."""
    unique_rows, starts = np.unique(rows, return_index=True)
    return zip(unique_rows.tolist(), map(np.unique, np.split(hashes, starts[1:])))
