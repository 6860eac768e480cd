"""Classify descriptions using a prioritized keyword table.

A keyword table has the columns ``priority, keyword, food_type, is_food``. Keywords match as
case-insensitive substrings, even inside longer words, and the match with the lowest ``priority``
value wins. Matching is accent-sensitive: ``LINGUICA`` does not contain ``linguiça``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, lower, min_by, struct

from tillroll.functions.columns import ColumnOrName
from tillroll.functions.vocabulary import (
    NON_FOOD,
    VOCABULARY,
    classify_description,
    get_food_flag,
)
from tillroll.operators.skew import lookup_join, collect_if_small
from tillroll.operators.substrings import (
    find_substring_pairs,
    match_substrings,
    build_substring_matcher,
)
from tillroll.sources.tables import SCHEMAS, inline_table


def build_keyword_table(
    spark: SparkSession, vocabulary: Mapping[str, Sequence[str]] = VOCABULARY
) -> DataFrame:
    """Build a keyword table from keyword lists per food type, by default the built-in ones."""
    entries = [
        (word, food_type) for food_type, words in vocabulary.items() for word in words
    ]
    rows = [
        (priority, word, food_type, get_food_flag(food_type))
        for priority, (word, food_type) in enumerate(entries, start=1)
    ]
    return inline_table(spark, rows, SCHEMAS["food_keywords"])


def classify(
    df: DataFrame, keywords: DataFrame | None = None, text_col: ColumnOrName = "ds_item"
) -> DataFrame:
    """Add ``is_food`` and ``food_type``. Null and unmatched descriptions are non-food.

    ``keywords`` defaults to the built-in vocabulary.
    """
    keywords = build_keyword_table(df.sparkSession) if keywords is None else keywords
    classified = with_best_keyword(df, keywords, ["is_food", "food_type"], text_col)
    return classified.fillna(
        {"is_food": get_food_flag(NON_FOOD), "food_type": NON_FOOD}
    )


def classify_natively(
    df: DataFrame,
    vocabulary: Mapping[str, Sequence[str]] = VOCABULARY,
    text_col: ColumnOrName = "ds_item",
) -> DataFrame:
    """Like ``classify``, but without Python UDFs. Keywords must be non-empty and lowercase.

    The text is scanned once per keyword, so ``classify`` is several times faster on large inputs.
    """
    # Without null checks the generated code is small enough for the JVM to compile.
    lowercased = df.withColumn("_lowered", coalesce(lower(text_col), lit("")))
    classified = lowercased.withColumn(
        "_class", classify_description("_lowered", vocabulary)
    )
    return classified.select(*df.columns, "_class.*")


def with_food_type(
    df: DataFrame,
    keywords: DataFrame,
    text_col: ColumnOrName = "ds_item",
    name: str = "food_type",
) -> DataFrame:
    """Add only the food type, as column ``name``."""
    renamed = keywords.withColumnRenamed("food_type", name)
    return with_best_keyword(df, renamed, [name], text_col).fillna({name: NON_FOOD})


def with_best_keyword(
    df: DataFrame,
    keywords: DataFrame,
    columns: Sequence[str],
    text_col: ColumnOrName = "ds_item",
) -> DataFrame:
    """Add the given ``columns`` from each row's best-matching keyword, or null if none matches.

    A small keyword table is sent to the executors and applied map-side, with no shuffle.
    Descriptions are deduplicated within each Arrow batch, and each is scanned once for all
    keywords. A table too large to collect falls back to a join.
    """
    local_keywords = collect_if_small(keywords)
    if local_keywords is None:
        return _best_keyword_by_join(df, keywords, columns, text_col)

    by_priority = local_keywords.sort_by("priority")
    matcher = build_substring_matcher(
        [keyword.lower() for keyword in by_priority["keyword"].to_pylist()]
    )
    fields = [by_priority[name].combine_chunks() for name in columns]
    keyword_structs = pa.StructArray.from_arrays(fields, names=list(columns))

    @arrow_udf(keywords.select(*columns).schema.toNullable())
    def find_best_keyword(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        best_indices = [
            min(matcher(text.lower()), default=None)
            for text in encoded.dictionary.to_pylist()
        ]
        return keyword_structs.take(
            pa.array(best_indices, pa.int32()).take(encoded.indices)
        )

    # Marked nondeterministic only to stop the optimizer re-evaluating the UDF for a later filter.
    classified = df.withColumn(
        "_decision", find_best_keyword.asNondeterministic()(text_col)
    )
    return classified.select(*df.columns, "_decision.*")


def join_matching_keywords(
    df: DataFrame, keywords: DataFrame, *, keep_unmatched: bool = False
) -> DataFrame:
    """Join each row of ``df`` to every keyword in its ``ds_item``, adding the keyword's columns."""
    lowercased = keywords.withColumn("_needle", lower("keyword"))
    matches = match_substrings(
        df,
        lower("ds_item"),
        lowercased.select("_needle"),
        keep_unmatched=keep_unmatched,
    )
    return lookup_join(matches, lowercased, ["_needle"], "left").drop("_needle")


def _best_keyword_by_join(
    df: DataFrame, keywords: DataFrame, columns: Sequence[str], text_col: ColumnOrName
) -> DataFrame:
    keyed = df.withColumn("_text", lower(text_col))
    lowercased = keywords.withColumn("_needle", lower("keyword"))
    pairs = find_substring_pairs(keyed.select("_text"), lowercased.select("_needle"))
    best_keyword = min_by(struct(*columns), "priority").alias("_decision")
    best_matches = (
        lookup_join(pairs, lowercased, ["_needle"]).groupBy("_text").agg(best_keyword)
    )
    return lookup_join(keyed, best_matches, ["_text"], "left").select(
        *df.columns, "_decision.*"
    )
