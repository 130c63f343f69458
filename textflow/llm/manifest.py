"""A manifest of a dataset: one digest for all rows, and a proof for each row that it is among them.

Rows are the leaves of hash trees, one tree for each group, in the order of a key. Every
``FANOUT`` neighbours are hashed together until one digest is left, the group's; the groups'
digests are hashed in the same way up to the root. A row's proof is the digests that were
hashed together with its own on the way up.

Trees are cut into superblocks of ``SUPERBLOCK`` leaves. On the way up, each superblock is
reduced to one digest, and those digests are the leaves of the next, much smaller round. On
the way down, the leaves of a superblock meet the digests that lie outside of it, which are
the same for all of them; there the block's own levels are built, the two halves of each
proof joined, and the row's digest folded up to the root, all in one go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textflow.session import stored

FANOUT = 8
#: Leaves that are reduced together: a power of FANOUT.
SUPERBLOCK_LEVELS = 3
SUPERBLOCK = FANOUT**SUPERBLOCK_LEVELS

_OUTSIDE = "tree long, place long, subroot string, root string, path array<string>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value; null as a dash."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.when(text.isNull(), F.lit("-")).otherwise(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat(*parts), 256)


def _block_levels(leaves: list[str], tree_size: int) -> list[list[str]]:
    """The levels of a superblock from its leaves to its one digest.

    In a tree of several superblocks, each is hashed the same number of times, even a last
    one that holds a single leaf. A lone superblock is hashed until one digest is left.
    """
    levels = [leaves]
    while len(levels) <= SUPERBLOCK_LEVELS if tree_size > SUPERBLOCK else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def _neighbours(levels: list[list[str]]) -> list[list[str]]:
    """For each leaf, what stands before and after it in its run, level by level."""
    around = []
    for level in levels[:-1]:
        runs = [level[i:i + FANOUT] for i in range(0, len(level), FANOUT)]
        around.append([["".join(run[:k]), "".join(run[k + 1:])] for run in runs for k in range(len(run))])
    return [[text for depth, pairs in enumerate(around) for text in pairs[i // FANOUT**depth]] for i in range(len(levels[0]))]


def fold(leaf: str, path: Sequence[str]) -> str:
    """The root that follows from a leaf's digest and its path: what stood before and after, by level."""
    for before, after in zip(path[::2], path[1::2]):
        leaf = digest(before + leaf + after)
    return leaf


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Rows with ``tree`` (a number that rises with ``group``), their ``place`` in it and its ``size``.

    Rows are sorted over many partitions; only the sizes of each partition's part of a tree are
    added up, so no tree is ever in one task.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = stored(rows.repartitionByRange(partitions, group, *order).sortWithinPartitions(group, *order).withColumn(
        "row", F.monotonically_increasing_id()), "manifest-order").withColumn("part", F.shiftright("row", 33))
    own = Window.partitionBy("same_group")
    earlier = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = ordered.groupBy(F.col("part").alias("same_part"), F.col(group).alias("same_group")).agg(
        F.count(F.lit(1)).alias("n"), F.min("row").alias("first")).withColumnRenamed("same_part", "part").select(
        F.col("part").alias("same_part"), "same_group", F.min("first").over(own).alias("tree"),
        F.sum("n").over(own).alias("size"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ordered.join(
        runs, (F.col("part") == F.col("same_part")) & F.col(group).eqNullSafe(F.col("same_group"))
    ).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "same_part", "same_group", "shift")


def _reduce(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place")
    top = _block_levels(rows["leaf"].tolist(), int(rows["size"].iloc[0]))[-1][0]
    return pd.DataFrame({
        "tree": rows["tree"].iloc[:1], "place": rows["block"].iloc[:1],
        "size": -(-rows["size"].iloc[:1] // SUPERBLOCK), "leaf": [top]})


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / SUPERBLOCK).cast("long"))


def _paths(nodes: DataFrame, one_tree: bool = False) -> DataFrame:
    """What leads from each node to the root: rows of ``_OUTSIDE``. ``nodes``: tree, place, size, leaf."""
    largest = nodes.agg(F.max("size")).first()[0]
    if largest is not None and largest > 1:
        blocks = _blocks(nodes)
        above = stored(blocks.groupBy("tree", "block").applyInPandas(
            _reduce, "tree long, place long, size long, leaf string"), "manifest-level")
        return stored(_joined(blocks, _paths(above, one_tree), _node_paths, _OUTSIDE), "manifest-paths")
    top = nodes.select("tree", "place", F.col("leaf").alias("subroot"))
    if one_tree:
        return top.select("*", F.col("subroot").alias("root"), F.array().cast("array<string>").alias("path"))
    # The groups' digests are the leaves of the last tree.
    roots = _numbered(top.select(F.lit(0).alias("all"), F.col("tree").alias("group"), F.col("subroot").alias("leaf")),
                      "all", ["group"])
    roots = stored(roots.select("group", "tree", "place", "size", "leaf"), "manifest-roots")
    found = _paths(roots.drop("group"), one_tree=True).select("place", "root", "path")
    return roots.join(found, "place").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("leaf").alias("subroot"), "root", "path")


def _joined(blocks: DataFrame, outside: DataFrame, finish, schema: str) -> DataFrame:
    """Leaves and the digests outside of their superblock, brought together by superblock."""
    return blocks.groupBy("tree", "block").cogroup(outside.groupBy("tree", "place")).applyInPandas(finish, schema)


def _node_paths(rows: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
    rows, above = rows.sort_values("place"), outside.iloc[0]
    own = _neighbours(_block_levels(rows["leaf"].tolist(), int(rows["size"].iloc[0])))
    return pd.DataFrame({
        "tree": rows["tree"].to_numpy(), "place": rows["place"].to_numpy(), "subroot": above["subroot"],
        "root": above["root"], "path": [[*path, *above["path"]] for path in own]})


def _prove_rows(rows: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
    rows, above = rows.sort_values("place"), outside.iloc[0]
    leaves, beyond = rows["leaf"].tolist(), list(above["path"])
    rest, folded, proofs, known = "".join(beyond), [], [], {}
    own = _neighbours(_block_levels(leaves, int(rows["size"].iloc[0])))
    for leaf, claim, path in zip(leaves, rows["claim"], own):
        top = fold(claim or leaf, path)
        if top not in known:  # the same for all unchanged rows of the block
            known[top] = fold(top, beyond)
        folded.append(known[top])
        proofs.append(digest("".join(path) + rest))
    return pd.DataFrame({
        "id": rows["id"].to_numpy(), "leaf": leaves, "subroot": above["subroot"], "root": above["root"],
        "proof_sha256": proofs, "folded_root": folded})


def prove(rows: DataFrame) -> DataFrame:
    """Root, proof and check of every row.

    Takes ``id``, ``group``, ``leaf`` (the digest in the manifest) and ``claim`` (the digest
    to check in its place, or null for ``leaf`` itself). In a group, rows go by ``id``, then
    ``leaf``, so rows that repeat an id have their own places; nulls come first. Returns
    ``id``, ``leaf``, ``subroot`` (the group's digest), ``root``, ``proof_sha256`` (SHA-256 of
    the proof's digests from the leaf up), ``folded_root`` (what follows from the claim) and
    ``verified``. A table without rows gives none.
    """
    numbered = _numbered(rows.select("id", "group", "leaf", "claim"), "group", ["id", "leaf"])
    nodes = stored(_blocks(numbered).drop("group"), "manifest-leaves")
    kind = rows.schema["id"].dataType.simpleString()
    above = stored(nodes.groupBy("tree", "block").applyInPandas(
        _reduce, "tree long, place long, size long, leaf string"), "manifest-level")
    proved = _joined(nodes, _paths(above), _prove_rows,
                     f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
