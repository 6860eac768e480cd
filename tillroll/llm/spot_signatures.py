"""Document fingerprints by SpotSigs (Theobald, Siddharth and Paepcke, 2008), in built-in functions.

Running prose is full of common words, and menus, lists and advertisements are not. A signature is
such an anchor with the chain of content words after it, so the set of them describes a document's
prose and ignores its surroundings. Sets are compared by their Jaccard similarity, which cannot
exceed the ratio of their lengths: most pairs are pruned before any signature is compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    desc,
    explode,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    ln,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.operators.skew import lookup_join
from tillroll.sources.scratch import MaterializedTable, materialize, store

# Articles, forms of "to be" and "to have", and the commonest prepositions and conjunctions.
COMMON_WORDS = {
    "English": "a an the this that it is are was were be has have and or as at by for from in of "
    "on to with",
    "German": "der die das den dem des ein eine ist sind hat und nicht sich auf für mit von zu",
    "French": "le la les un une du est sont et que qui au avec dans de en par pour sur",
    "Spanish": "el los las lo una es son y no se con del para por",
    "Portuguese": "o os um uma é são e não com da do em na",
}
ANCHORS = frozenset(" ".join(COMMON_WORDS.values()).split())
_EPSILON = 1e-9


def spot_signatures(
    text: ColumnOrName,
    *,
    anchors: Collection[str] = ANCHORS,
    chain_length: int = 3,
    distance: int = 1,
) -> Column:
    """A text's fingerprint: the ascending, distinct 64-bit hashes of its signatures.

    Case and punctuation are ignored. A chain starts at the content word after an anchor, takes
    every ``distance``-th one, and is cut short by the end of the text. The start of a text is an
    anchor too. A text without content words, null included, has its words as its one signature, so
    a fingerprint is never empty.
    """
    padded = concat(lit(" "), lower(coalesce(as_column(text).cast("string"), lit(""))))

    def signatures(words: Column, content: Column) -> Column:
        def at(place: Column, number: Column) -> Column:
            chain = (
                words[get(content, number + n * distance)] for n in range(chain_length)
            )
            follows_anchor = ~get(content, number - 1).eqNullSafe(place - 1)
            return when(follows_anchor, xxhash64(words[place - 1], *chain))

        found = sort_array(array_distinct(array_compact(transform(content, at))))
        whole = array(xxhash64(trim(array_join(words, " "))))
        return when(array_size(content) > 0, found).otherwise(whole)

    def of_words(words: Column) -> Column:
        places = sequence(lit(0), array_size(words) - 1)
        content = F.filter(
            places, lambda place: ~words[place].isin("", *sorted(anchors))
        )
        return _evaluate_once(content, lambda content: signatures(words, content))

    return _evaluate_once(split(padded, r"[^\p{L}\p{N}]+"), of_words)


def thresholded_jaccard(
    left: ColumnOrName, right: ColumnOrName, threshold: float
) -> Column:
    """The Jaccard similarity of two fingerprints if it reaches the threshold, and else 0.

    Sets whose lengths rule that out are not intersected.
    """
    left, right = as_column(left), as_column(right)
    a, b = array_size(left), array_size(right)

    def jaccard(shared: Column) -> Column:
        return when(
            shared >= _min_required_overlap(a, b, threshold), shared / (a + b - shared)
        )

    exact = _evaluate_once(array_size(array_intersect(left, right)), jaccard)
    return coalesce(when(_passes_length_filter(a, b, threshold), exact), lit(0.0))


def match_fingerprints(fingerprints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, class_id)`` for each row of ``(doc_id, signatures)``.

    Two documents are linked if their likeness reaches the threshold. ``class_id`` is the smallest
    id that a chain of links reaches, the row's own included, and null only if all those ids are.

    Sets meet in buckets, by length partition and by a signature rare enough to leave them the
    overlap they need. Each is first compared with its bucket's most typical set, and after that
    only with sets that it is not yet connected to. So no link is lost, and a crowd of near copies
    costs its size and not its square. Only unconnected sets of one bucket still meet pair by pair.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    digest = unhex(md5(col("signatures").cast("string"))).alias("digest")
    rows = materialize(fingerprints.select("doc_id", "signatures", digest))
    one_each = F.min("doc_id").alias("doc_id"), first("signatures").alias("signatures")
    different = rows.groupBy("digest").agg(*one_each)
    sets = store(different.withColumn("set", monotonically_increasing_id()))

    buckets = _build_prefix_buckets(sets.frame, threshold)
    labels = store(buckets.select("set", col("set").alias("label")).distinct())
    for candidates in (_pair_with_representative, _pair_across_classes):
        pairs = candidates(lookup_join(buckets, labels, ["set"]))
        labels = _merge_linked_labels(labels, _links(pairs, sets, threshold))

    labelled = lookup_join(sets.frame, labels, ["set"], "left")
    labelled = labelled.select(
        "digest", "doc_id", coalesce("label", "set").alias("label")
    )
    firsts = labelled.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    classes = lookup_join(labelled, firsts, ["label"]).select("digest", "class_id")
    return lookup_join(rows.drop("signatures"), classes, ["digest"], "left").drop(
        "digest"
    )


def _build_prefix_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Each set under its rarest shared signatures, with how many of its own remain from there on.

    A passage that many documents share comes last, so it brings together only those that hold
    little else. A set goes into its own length partition and the next.
    """
    length = array_size("signatures")
    signature = explode("signatures")
    postings = sets.select("set", length.alias("length"), signature.alias("signature"))
    shared = postings.groupBy("signature").count().where(col("count") > 1)
    commonest_first = Window.partitionBy("set").orderBy(
        desc("count"), desc("signature")
    )
    ranked = lookup_join(postings, shared, ["signature"])
    ranked = ranked.withColumn("remaining", row_number().over(commonest_first))
    rarest = ranked.where(col("remaining") >= col("length") * threshold - _EPSILON)

    partition = _length_partition(col("length"), threshold)
    bucket = explode(array(*(xxhash64("signature", partition + n) for n in (0, 1))))
    return materialize(
        rarest.select(bucket.alias("bucket"), "set", "length", "remaining")
    )


def _bucket_entry() -> Column:
    return struct("set", "label", "length", "remaining")


def _pair_with_representative(entries: DataFrame) -> DataFrame:
    """``(a, b)``: each entry with the one of its bucket that has the least of its own."""
    typical = max_by(_bucket_entry(), struct(col("remaining") / col("length"), "set"))
    leaders = entries.groupBy("bucket").agg(typical.alias("b"))
    return lookup_join(
        entries.select("bucket", _bucket_entry().alias("a")), leaders, ["bucket"]
    )


def _pair_across_classes(entries: DataFrame) -> DataFrame:
    """``(a, b)``: each entry with those of its bucket that are outside the largest class there."""
    sizes = entries.groupBy("bucket", "label").count()
    largest = sizes.groupBy("bucket").agg(max_by("label", "count").alias("label"))
    others = lookup_join(entries, largest, ["bucket", "label"], "left_anti")
    left, right = (side.select("bucket", _bucket_entry()) for side in (entries, others))
    return lookup_join(left.toDF("bucket", "a"), right.toDF("bucket", "b"), ["bucket"])


def _links(pairs: DataFrame, sets: MaterializedTable, threshold: float) -> DataFrame:
    """The labels ``(a, b)`` of the pairs that survive pruning and then prove alike."""
    a, b = col("a"), col("b")
    possible = (a.label != b.label) & _passes_length_filter(
        a.length, b.length, threshold
    )
    possible &= least(a.remaining, b.remaining) >= _min_required_overlap(
        a.length, b.length, threshold
    )
    distinct = pairs.where(possible).select(a.label, b.label, a.set, b.set)
    pairs = materialize(distinct.toDF("a", "b", "left_set", "right_set").distinct())
    for side in ("left", "right"):
        own = sets.select(
            col("set").alias(f"{side}_set"), col("signatures").alias(side)
        )
        pairs = lookup_join(pairs, own, [f"{side}_set"])
    return pairs.where(thresholded_jaccard("left", "right", threshold) > 0).select(
        "a", "b"
    )


def _merge_linked_labels(
    labels: MaterializedTable, links: DataFrame
) -> MaterializedTable:
    """Give linked labels one name, by moving each onto its first neighbour in a random order."""
    edges, seed = store(links.distinct()), 0
    while edges.n_rows:
        drawn = (struct(xxhash64(lit(seed), end), col(end).alias("to")) for end in "ab")
        ends = edges.frame.withColumn("node", explode(array("a", "b")))
        moves = store(ends.groupBy("node").agg(F.min(least(*drawn))["to"].alias("to")))
        replaced = labels, edges, moves
        labels = store(_remap_labels(labels.frame, moves, "label"))
        moved = _remap_labels(_remap_labels(edges.frame, moves, "a"), moves, "b")
        edges, seed = store(moved.where(col("a") != col("b")).distinct()), seed + 1
        for table in replaced:
            table.discard()
    return labels


def _remap_labels(frame: DataFrame, moves: MaterializedTable, column: str) -> DataFrame:
    joined = lookup_join(
        frame, moves.select(col("node").alias(column), "to"), [column], "left"
    )
    return joined.withColumn(column, coalesce("to", column)).drop("to")


def _length_partition(length: Column, threshold: float) -> Column:
    """Partitions grow by the factor that lengths may differ by, so a match spans at most two."""
    return floor(ln(length) / (1e-6 - math.log(max(threshold, _EPSILON))))


def _passes_length_filter(a: Column, b: Column, threshold: float) -> Column:
    return least(a, b) >= greatest(a, b) * threshold - _EPSILON


def _min_required_overlap(a: Column, b: Column, threshold: float) -> Column:
    return (a + b) * (threshold / (1 + threshold)) - _EPSILON


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``. Written plainly, a value inside a lambda is computed for each element."""
    return transform(array(value), lambda bound: use(bound))[0]
