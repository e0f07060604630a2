"""Sharding a corpus by a tree of weighted hash draws.

Storage has a shape: regions hold racks, racks hold shards.  A document walks
down that tree.  On each level every child draws a number from a hash of the
document's id and the child's name, stretched by the child's weight, and the
smallest draw wins, so a child is chosen in proportion to its weight.  A draw
depends on that child alone: when weights change, documents only move into
subtrees that gained weight, or out of those that lost some, and all others
stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordered import running

# A tree is {region: {rack: {shard number: weight}}}.
Tree = dict[str, dict[str, dict[int, float]]]

# Shards a rack holds, and racks a region holds, in ``shard_tree``.
RACK_SHARDS, REGION_RACKS = 2, 2
DRAW_BITS = 52


def shard_tree(shards: int, planned: int = 8) -> Tree:
    """Equal shards 0 to ``shards`` - 1.

    The first ``planned`` fill regions of two racks with two shards each.  Every
    later shard opens a region of its own: it is the only subtree to gain
    weight, so each further shard takes documents only into itself.
    """
    tree: Tree = {}
    for shard in range(shards):
        if shard < planned:
            rack = shard // RACK_SHARDS
            region, rack_name = f"region{rack // REGION_RACKS}", f"rack{rack}"
        else:
            region, rack_name = f"added{shard}", f"rack-of-{shard}"
        tree.setdefault(region, {}).setdefault(rack_name, {})[shard] = 1.0
    return tree


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _draw(key: Column, name: str, weight: float) -> Column:
    """Exponential draw with rate ``weight``: the smallest of several wins in proportion to its weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 64 - DRAW_BITS) + 0.5) / float(1 << DRAW_BITS)
    return -F.log(uniform) / weight


def choose_shard(key: Column, tree: Tree) -> Column:
    """Shard number of ``key``.  Subtrees without weight are never chosen; a null key draws like any other."""
    def descend(node: dict | float, path: str, number: int | None) -> Column:
        if not isinstance(node, dict):
            return F.lit(number)
        children = [(f"{path}/{name}", name, child) for name, child in node.items() if _weight(child) > 0]
        if len(children) == 1:
            name_path, name, child = children[0]
            return descend(child, name_path, name)
        winner = F.array_min(F.array(*[F.struct(_draw(key, name_path, _weight(child)).alias("draw"), F.lit(i).alias("child"))
                                       for i, (name_path, _, child) in enumerate(children)]))["child"]
        chosen = F.lit(None)
        for i, (name_path, name, child) in enumerate(children):
            chosen = F.when(winner == i, descend(child, name_path, name)).otherwise(chosen)
        return chosen

    if _weight(tree) <= 0:
        raise ValueError("the tree holds no shard with a weight")
    return descend(tree, "", None).cast("int")


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Shard and slot of every document by its ``doc_id``.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, shard,
    slot and, if ``grown`` is given, grown_shard: where that tree puts the
    document.  Slots number a shard's documents from 0 without gaps, by doc_id.
    Shards are large, so they are numbered in blocks of ids.

    Null and empty texts have size 1.  Rows that share an id, and rows without
    one, share a shard and get slots of their own.  Other columns are left out.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        choose_shard(F.col("doc_id"), tree).alias("shard"),
        *([choose_shard(F.col("doc_id"), grown).alias("grown_shard")] if grown else []))
    numbered = running(placed, ["shard"], ["doc_id", "text_crc32", "size"], {"slot": ("count", F.lit(1))})
    return numbered.withColumn("slot", F.col("slot") - 1)
