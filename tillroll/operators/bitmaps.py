"""A bitmap filter that prunes most dissimilar pairs of sets without shuffling the sets themselves.

Each element sets the bit it hashes to. The Hamming distance between two bitmaps is a lower bound on
the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020), so the filter has no
false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrow_udf,
    bit_count,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    struct,
    transform,
    xxhash64,
    zip_with,
)

BITS_PER_ELEMENT = 4


def with_bitmaps(df: DataFrame, elements_col: str, threshold: float) -> DataFrame:
    """Add a ``bitmap`` of ``2 ** level`` 64-bit words for an array column of distinct elements.

    Larger sets get wider bitmaps, and only bitmaps of the same ``level`` are comparable. A set
    therefore gets an extra row for each lower level that could hold a match at ``threshold``.
    """

    @arrow_udf("array<bigint>")
    def set_bits(hashes: pa.Array, levels: pa.Array) -> pa.Array:
        n_words = 1 << levels.to_numpy()
        offsets = np.append(0, np.cumsum(n_words))
        row_indices = np.repeat(
            np.arange(len(hashes)), hashes.value_lengths().to_numpy()
        )
        bit_indices = hashes.flatten().to_numpy() % (64 * n_words[row_indices])
        words = np.zeros(offsets[-1], np.int64)
        np.bitwise_or.at(
            words, offsets[row_indices] + bit_indices // 64, 1 << bit_indices % 64
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), words)

    size = array_size(elements_col)
    levels = sequence(_bitmap_level(floor(size * threshold)), _bitmap_level(size))
    bitmap = struct(
        size.alias("size"),
        (col("level") == _bitmap_level(size)).alias("is_widest"),
        set_bits(transform(elements_col, lambda value: xxhash64(value)), "level").alias(
            "bits"
        ),
    )
    return df.withColumn("level", explode(levels)).withColumn("bitmap", bitmap)


def may_be_similar(a: Column, b: Column, threshold: float) -> Column:
    """Check whether two same-level bitmaps allow a Jaccard similarity of at least ``threshold``.

    Sets that share several levels pass only at the highest, which avoids duplicate pairs.
    """
    size_ratio = least(a["size"], b["size"]) / greatest(a["size"], b["size"])
    xor_counts = zip_with(a["bits"], b["bits"], lambda x, y: bit_count(x.bitwiseXOR(y)))
    distance = aggregate(xor_counts, lit(0), lambda acc, x: acc + x)
    total_size = a["size"] + b["size"]
    # One element of slack is enough to absorb floating-point rounding error.
    within_bound = distance <= total_size * ((1 - threshold) / (1 + threshold)) + 1
    return (a["is_widest"] | b["is_widest"]) & (size_ratio >= threshold) & within_bound


def _bitmap_level(size: Column) -> Column:
    return greatest(ceil(log2(size * BITS_PER_ELEMENT / 64)), lit(2))
