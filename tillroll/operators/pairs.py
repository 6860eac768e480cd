"""Generate and count co-occurring pairs with bounded work per task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    signum,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillroll.functions.columns import array_length, sum_or_zero
from tillroll.operators.ordered import top_per_group
from tillroll.operators.skew import repartition_by_keys, lookup_join
from tillroll.session import get_shuffle_partitions
from tillroll.sources.scratch import materialize, store

MEMBERS_PER_BLOCK = 256
MEMBERS_PER_ROW = 1024
# Items in more baskets than this are hot, and their pairs are counted across multiple tasks.
MAX_BASKETS_PER_TASK = 100_000
# Aggregating this many ID pairs uses about as much memory as one typical row.
PAIRS_PER_ROW = 4


def generate_tiled_pairs(members: DataFrame) -> DataFrame:
    """Self-join ``(group, group_size, id, ...)`` rows by group into structs ``a`` and ``b``.

    Each pair appears once, with ``a.id < b.id``. Callers should first prune groups to viable
    candidates. Groups that are still large are split into blocks, and each pair of blocks is
    joined in its own tile to distribute the work across the cluster.
    """
    n_blocks = ceil(col("group_size") / MEMBERS_PER_BLOCK)
    payload_columns = [
        name for name in members.columns if name not in ("group", "group_size")
    ]
    blocks = members.select(
        "group",
        struct(*payload_columns).alias("member"),
        pmod(xxhash64("id"), n_blocks).alias("block"),
        explode(sequence(lit(0).cast("bigint"), n_blocks - 1)).alias("partner"),
    )
    tile = shiftleft(least("block", "partner"), 32) + greatest("block", "partner")
    side = signum(col("block") - col("partner")).cast("int")
    tiles = blocks.select("group", tile.alias("tile"), "member", side)
    # The join has a high fan-out, so partitions must not be coalesced based on input size.
    tiles = tiles.repartition(
        get_shuffle_partitions(members.sparkSession), "group", "tile"
    )
    left, right = (tiles.toDF("group", "tile", name, f"side_{name}") for name in "ab")
    joined = left.join(right.hint("merge"), ["group", "tile"])
    # A tile's two blocks have sides -1 and 1. A block paired with itself has side 0.
    is_opposite_side = col("side_a") + col("side_b") == 0
    return joined.where(is_opposite_side & (col("a.id") < col("b.id"))).select("a", "b")


def find_frequent_pairs(
    df: DataFrame, basket_keys: Sequence[str], min_baskets: int
) -> DataFrame:
    """Return the exact set of item pairs that co-occur in at least ``min_baskets`` baskets.

    ``df`` must have one row per basket and ``item``, and is scanned several times. The result is
    ``(item_a, item_b, n_both, n_a, n_b, n_baskets)`` with ``item_a < item_b``.

    Infrequent items are dropped before pairing. Baskets with up to ``MEMBERS_PER_ROW`` items are
    collected into a single row to generate pairs. Larger baskets are pruned without losing any
    frequent pair, so a basket covering much of the table has linear rather than quadratic cost.
    """
    item_counts = df.groupBy("item").agg(count("*").alias("n"))
    frequent_items = item_counts.where(col("n") >= min_baskets).orderBy(
        desc("n"), "item"
    )
    items = store(
        frequent_items.withColumn("id", monotonically_increasing_id()),
        last_hot=F.max(when(col("n") > MAX_BASKETS_PER_TASK, col("id"))),
    )
    size = col("size")
    is_large = size > MEMBERS_PER_ROW
    baskets = store(
        df.groupBy(*basket_keys).agg(count("*").alias("size")),
        n_large=count_if(is_large),
        n_members=sum_or_zero(size),
        n_pairs=sum_or_zero(size * (least(size, lit(MEMBERS_PER_ROW)) - 1)) / 2,
    )
    group = struct(*basket_keys).alias("group")
    basket_items = df.select(group, "item")

    def encode_items(rows: DataFrame) -> DataFrame:
        return lookup_join(rows, items.select("item", "id"), ["item"]).drop("item")

    def build_partner_lists(rows: DataFrame) -> DataFrame:
        return _collect_preceding_ids(
            repartition_by_keys(
                encode_items(rows), ["group"], baskets.metrics["n_members"]
            )
        )

    count_pairs = partial(
        _count_pairs, int(baskets.metrics["n_pairs"]), items.metrics["last_hot"]
    )
    if baskets.metrics["n_large"]:
        large_baskets = store(baskets.frame.where(is_large).select(group, "size"))
        partner_lists = build_partner_lists(
            lookup_join(basket_items, large_baskets, ["group"], "left_anti")
        )
        members = encode_items(lookup_join(basket_items, large_baskets, ["group"]))
        counts = _count_pairs_with_large_baskets(
            partner_lists, members, count_pairs, min_baskets
        )
    else:
        counts = count_pairs(build_partner_lists(basket_items))
    pairs = materialize(counts.where(col("n_both") >= min_baskets))
    for side in "ab":
        lookup = items.select(
            col("id").alias(f"id_{side}"), struct("item", "n").alias(side)
        )
        pairs = lookup_join(pairs, lookup, [f"id_{side}"])
    first = least("a", "b")
    second = greatest("a", "b")
    return pairs.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        "n_both",
        first["n"].alias("n_a"),
        second["n"].alias("n_b"),
        lit(baskets.n_rows).cast("bigint").alias("n_baskets"),
    )


def _collect_preceding_ids(members: DataFrame) -> DataFrame:
    """Return ``(partners, id_b)``: each ID with the smaller IDs in its group, if it has any."""
    id_lists = members.groupBy("group").agg(sort_array(collect_list("id")).alias("ids"))
    exploded = id_lists.select("ids", posexplode("ids").alias("n_before", "id_b"))
    partners = F.slice("ids", 1, col("n_before")).alias("partners")
    return exploded.where(col("n_before") > 0).select(partners, "id_b")


def _count_pairs(n_pairs: int, last_hot: int | None, lists: DataFrame) -> DataFrame:
    """Aggregate ``(partners, id_b)`` into ``(id_a, id_b, n_both)``; rarer items have higher IDs.

    Most pairs occur once, so map-side aggregation saves little. Instead, the lists are partitioned
    by the rarer item and exploded into pairs after the shuffle. Hot items (IDs up to ``last_hot``)
    have only other hot items as partners, so those few pairs are aggregated map-side.
    """

    def explode_and_count(df: DataFrame) -> DataFrame:
        return _tally(df.select(explode("partners").alias("id_a"), "id_b"))

    n_rows = n_pairs // PAIRS_PER_ROW
    if last_hot is None:
        return explode_and_count(repartition_by_keys(lists, ["id_b"], n_rows))
    is_hot = col("id_b") <= last_hot
    return explode_and_count(
        repartition_by_keys(lists.where(~is_hot), ["id_b"], n_rows)
    ).union(explode_and_count(lists.where(is_hot)))


def _tally(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("id_a", "id_b").agg(count("*").alias("n_both"))


def _count_pairs_with_large_baskets(
    partner_lists: DataFrame,
    members: DataFrame,
    count_pairs: Callable[[DataFrame], DataFrame],
    min_baskets: int,
) -> DataFrame:
    """Return ``(id_a, id_b, n_both)``, with exact counts for pairs that reach ``min_baskets``.

    ``partner_lists`` covers the small baskets, and ``members`` holds the items of the large ones.

    Each item skips the ``min_baskets - 1`` largest of the large baskets that contain it. Neither
    item of a frequent pair skips their smallest shared basket, so the pair is still generated as a
    candidate. The skipped baskets are then probed only for those candidates.
    """
    stored = store(members)
    largest = top_per_group(
        stored.frame, ["id"], [desc("size"), "group"], min_baskets - 1
    )
    skipped_by_item = store(
        largest.groupBy("id").agg(collect_list("group").alias("skipped"))
    )
    is_skipped = array_contains("skipped", col("group")).eqNullSafe(True)
    pruned = materialize(
        lookup_join(stored.frame, skipped_by_item, ["id"], "left").where(~is_skipped)
    )
    sizes = pruned.groupBy("group").agg(count("*").alias("group_size"))
    tiled_pairs = generate_tiled_pairs(
        lookup_join(pruned.select("group", "id"), sizes, ["group"])
    )

    candidates = count_pairs(
        partner_lists.union(tiled_pairs.select(array("a.id"), "b.id"))
    )
    for side in "ab":
        lookup = skipped_by_item.select(
            col("id").alias(f"id_{side}"), col("skipped").alias(side)
        )
        candidates = lookup_join(candidates, lookup, [f"id_{side}"], "left")
    # An item with no skipped baskets is not in any large basket, which makes the union null.
    skipped = array_union("a", "b")
    candidates = materialize(
        candidates.where(col("n_both") + array_length(skipped) >= min_baskets)
    )

    probe_id = when(array_contains("a", col("group")), col("id_b")).otherwise(
        col("id_a")
    )
    probes = candidates.withColumn("group", explode(skipped)).withColumn("id", probe_id)
    matches = lookup_join(probes, stored, ["group", "id"], "left_semi")
    pair_keys = ["id_a", "id_b"]
    counts = candidates.select(*pair_keys, "n_both").union(
        matches.select(*pair_keys, lit(1))
    )
    return counts.groupBy(pair_keys).agg(F.sum("n_both").alias("n_both"))
