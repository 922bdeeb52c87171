"""Overlaps between sets, found without pairing up everything that has one item in common."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.operators.joins import lookup, salted_lookup
from forgelake.scratch import materialize
from forgelake.session import shuffle_partitions

# A task pairs about this many members of a group with as many others at a time.
TILE_SIZE = 1024


def _tiled_pairs(
    members: DataFrame, group: Sequence[str], name: str, tile: int
) -> DataFrame:
    """Each two members of a group, as the structs `a` and `b` ordered by `name`.

    `members` has the size of its group in `group_size`. A large group is cut into blocks, and each
    combination of two blocks is a join key of its own, so its pairs are spread over the cluster.
    """
    blocks = F.ceil(F.col("group_size") / tile)
    own = F.pmod(F.xxhash64(name), blocks)
    every = F.explode(F.sequence(F.lit(0), blocks - 1))
    member = F.struct(*members.drop(*group, "group_size").columns)
    shared = members.filter(F.col("group_size") > 1)
    cell = [*group, "_row", "_column"]
    first = shared.select(
        *group, own.alias("_row"), every.alias("_column"), member.alias("a")
    )
    second = shared.select(
        *group, every.alias("_row"), own.alias("_column"), member.alias("b")
    )
    # Partitions are otherwise sized by what goes in, and far more comes out.
    first = first.repartition(shuffle_partitions(members.sparkSession), *cell)
    return (
        first.join(second, cell)
        .filter(F.col("a")[name] < F.col("b")[name])
        .select("a", "b")
    )


def count_shared_items(
    holdings: DataFrame, holder: str, item: str, flag: str, tile: int = TILE_SIZE
) -> DataFrame:
    """For each two holders `a < b` with items in common: `shared`, and how many have `flag` on either side.

    `holdings` has one row per holder and item and is read twice. Items that have the same holders are merged
    first, by a 128-bit signature of those, so a history of a million items that ten holders share is paired
    once and not a million times.
    """
    signature = ("_low", "_high")
    signatures = holdings.groupBy(item).agg(
        F.count("*").alias("group_size"),
        *(F.bit_xor(F.xxhash64(F.lit(half), holder)).alias(half) for half in signature),
    )
    classes = (
        lookup(holdings, signatures.filter(F.col("group_size") > 1), item, how="inner")
        .groupBy(*signature, "group_size", holder)
        .agg(F.count("*").alias("items"), F.count_if(flag).alias("flagged"))
    )
    return (
        _tiled_pairs(materialize(classes), signature, holder, tile)
        .select(
            F.col("a")[holder].alias("first"),
            F.col("b")[holder].alias("second"),
            "a",
            "b",
        )
        .groupBy("first", "second")
        .agg(F.sum("a.items"), F.sum("a.flagged"), F.sum("b.flagged"))
        .toDF("a", "b", "shared", "flagged_a", "flagged_b")
    )


def _generate_candidate_pairs(holdings: DataFrame, tile: int) -> DataFrame:
    """Pairs `a`, `b` of rows `(holder, item, size)` of one item, among them all whose holders share another item.

    Two such items close a four-cycle, which is sought from the cheaper end of each holding (Chiba and Nishizeki,
    1985). A holder with more items than the item has holders is paired with all of those. Any other lists its
    further items, and is paired only with those that list the same one, unless the item's holders overlap so much
    that pairing them all is less work. So neither an item that is everywhere nor a holder of everything is squared.
    """
    sizes = (
        holdings.groupBy("holder")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    sized = materialize(
        salted_lookup(holdings, sizes, "holder", F.col("item"), "inner", sizes)
    )
    spreads = (
        sized.groupBy("item")
        .agg(F.count("*").alias("spread"))
        .filter(F.col("spread") > 1)
    )
    held = materialize(
        salted_lookup(sized, spreads, "item", F.col("holder"), "inner", spreads)
    )
    member = F.struct("holder", "item", "size")
    is_small = F.col("size") < F.col("spread")

    large = held.filter(~is_small).select("item", member.alias("b"))
    with_large = salted_lookup(
        held.select("item", member.alias("a")),
        large,
        "item",
        F.col("a"),
        "inner",
        spreads,
    )

    listed = lookup(
        held.filter(is_small),
        held.select("holder", F.col("item").alias("partner")),
        "holder",
        how="inner",
    )
    listed = materialize(listed)
    groups = (
        listed.groupBy("item", "partner")
        .agg(F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    # The group in which an item is its own partner holds all its small holders.
    is_whole = F.col("item") == F.col("partner")
    work = F.pow("group_size", 2)
    choices = groups.groupBy("item").agg(
        (F.sum(F.when(is_whole, -work).otherwise(work)) > 0).alias("take_whole")
    )
    chosen = lookup(groups, choices, "item").filter(is_whole == F.col("take_whole"))
    members = lookup(listed, chosen, "item", "partner", how="inner").select(
        "holder",
        "item",
        "size",
        F.struct("item", "partner").alias("group"),
        "group_size",
    )
    with_small = _tiled_pairs(materialize(members), ["group"], "holder", tile)
    return with_small.union(
        with_large.filter(F.col("a") != F.col("b")).select(
            F.least("a", "b"), F.greatest("a", "b")
        )
    )


def find_multi_item_overlaps(
    holdings: DataFrame, holder: str, item: str, tile: int = TILE_SIZE
) -> DataFrame:
    """For each two holders `a < b` with at least two items in common: `shared`, `size_a` and `size_b`.

    `holdings` has one row per holder and item and is read several times.
    """
    witnesses = _generate_candidate_pairs(
        holdings.select(holder, item).toDF("holder", "item"), tile
    )
    flat = witnesses.selectExpr(
        "a.holder AS a",
        "b.holder AS b",
        "a.size AS size_a",
        "b.size AS size_b",
        "a.item",
    )
    pairs = flat.groupBy("a", "b", "size_a", "size_b").agg(
        F.count_distinct("item").alias("shared")
    )
    return pairs.select("a", "b", "shared", "size_a", "size_b").filter(
        F.col("shared") >= 2
    )
