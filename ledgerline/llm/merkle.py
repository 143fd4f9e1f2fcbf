"""A manifest of a dataset as a Merkle tree, against which every row can be checked alone.

Each row is hashed to a leaf.  The leaves of a group, in order, are hashed in pairs up
to the group's root, and the groups' roots up to the root of the dataset.  The tree is
persistent: a changed leaf makes a new version that copies the leaf's ancestors and
shares all other nodes, so a row is checked by the few nodes beside its path.

Aligned blocks of leaves are hashed in tasks of their own, and so are blocks of their
roots, level after level, until one node is left.  A version that leaves its block
continues in the path from that block's root, which was worked out once for the block.
No task holds more than a block, however large a group is.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import keep

#: A block has 4096 nodes, and 12 levels above them.
BLOCK_LEVELS = 12


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields, each written with its length in bytes; null differs from every value."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def parent(left: str, right: str) -> str:
    """The node above two nodes, or above one if ``right`` is empty."""
    return sha256((left + right).encode()).hexdigest()


def levels_above(nodes: list[str], count: int) -> list[list[str]]:
    """``nodes`` and ``count`` levels above them; the last node of a level may have no sibling."""
    levels = [nodes]
    for _ in range(count):
        below = [*levels[-1], ""]
        levels.append([parent(below[k], below[k + 1]) for k in range(0, len(below) - 1, 2)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[str]:
    """The node beside each node on the way up from ``place``; empty where there is none."""
    path = []
    for level in levels[:-1]:
        path.append(level[place ^ 1] if place ^ 1 < len(level) else "")
        place >>= 1
    return path


def new_version(node: str, place: int, path: list[str]) -> str:
    """The root after ``node`` was put at ``place``: its ancestors are copied, the nodes of ``path`` shared."""
    for sibling in path:
        node = parent(sibling, node) if place & 1 else parent(node, sibling)
        place >>= 1
    return node


def _height(size: int, most: int) -> int:
    """Levels of a block above ``size`` nodes in the whole tree."""
    return min(most, (size - 1).bit_length())


def _block_root(levels: int) -> Callable[[pa.Table], pa.Table]:
    def root(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        top = levels_above(block["node"].to_pylist(), _height(block["size"][0].as_py(), levels))[-1]
        return pa.table({"tree": block["tree"][:1], "at": block["block"][:1], "node": pa.array(top)})

    return root


def _block_paths(levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def paths(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        first, rest = block["at"][0].as_py(), above["path"][0].as_py()
        tree = levels_above(block["node"].to_pylist(), _height(block["size"][0].as_py(), levels))
        found = [siblings(tree, place) + rest for place in range(block.num_rows)]
        top = pa.repeat(above["top"][0], block.num_rows)
        at = pa.array(range(first, first + block.num_rows), pa.int64())
        return pa.table({"tree": block["tree"], "at": at, "path": pa.array(found, pa.list_(pa.string())), "top": top})

    return paths


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("at", levels))


def _roots(nodes: DataFrame, levels: int) -> DataFrame:
    """(tree, at, size, node) of the blocks of ``nodes``, which has the same columns."""
    roots = _blocks(nodes, levels).groupBy("tree", "block").applyInArrow(_block_root(levels), "tree long, at long, node string")
    sizes = nodes.groupBy("tree").agg(F.shiftright(F.max("size") - 1, levels).alias("last"))
    return keep(roots.join(sizes, "tree").select("tree", "at", (F.col("last") + 1).alias("size"), "node"), "merkle-nodes")


def paths_to_top(nodes: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """(tree, at, path, top): the siblings from every node to the root of its tree, and that root.

    ``nodes`` has tree, at (0, 1, ... in each tree), size (nodes in that tree) and node.
    """
    if nodes.where("size > 1").take(1):
        above = paths_to_top(_roots(nodes, levels), levels)
        above = above.withColumnRenamed("at", "block").groupBy("tree", "block")
        found = _blocks(nodes, levels).groupBy("tree", "block").cogroup(above)
        return keep(found.applyInArrow(_block_paths(levels), "tree long, at long, path array<string>, top string"), "merkle-paths")
    return nodes.select("tree", "at", F.array().cast("array<string>").alias("path"), F.col("node").alias("top"))


def _check(levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def check(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        size, inner, number, outer = (above[c][0].as_py() for c in ("size", "path", "tree", "outer"))
        leaves = block["node"].to_pylist()
        tree = levels_above(leaves, _height(size, levels))
        proofs, folded = [], []
        for at, changed in zip(block["at"].to_pylist(), block["changed"].to_pylist()):
            path = siblings(tree, at & ((1 << levels) - 1)) + inner
            proofs.append(sha256("".join(path + outer).encode()).hexdigest())
            folded.append(new_version(new_version(changed, at, path), number, outer))
        columns = {"key": block["key"], "leaf": block["node"]}
        columns |= {name: pa.repeat(above[name][0], block.num_rows) for name in ("subroot", "root")}
        return pa.table(columns | {"proof_sha256": pa.array(proofs), "folded_root": pa.array(folded)})

    return check


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add tree, the number of the row's group, at, its place in the group, and size, the group's rows.

    Rows are sorted in ranges, so a group may span any number of tasks.  Only one
    small row for each range and group comes together to count what stands before.
    """
    order = [F.col(c).asc_nulls_first() for c in ("group", "key", "node", "changed")]
    ranged = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = keep(ranged.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "merkle-leaves")
    runs = ranged.groupBy("part", "group").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    within = Window.partitionBy("group")
    earlier = F.coalesce(F.sum("rows").over(within.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(
        F.col("part").alias("_part"),
        F.col("group").alias("_group"),
        (F.dense_rank().over(Window.orderBy(F.col("group").asc_nulls_first())) - 1).cast("long").alias("tree"),
        (earlier - F.col("first")).alias("shift"),
        F.sum("rows").over(within).alias("size"),
    )
    same = (F.col("part") == F.col("_part")) & F.col("group").eqNullSafe(F.col("_group"))
    return keep(ranged.join(runs, same).select("tree", (F.col("row") + F.col("shift")).alias("at"), "size", "key", "node", "changed"), "merkle-leaves")


def check_rows(docs: DataFrame, key: str, group: str, fields: list[Column], changed: list[Column], levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the tree of ``docs`` and check every row, as it is now, against the root.

    ``fields`` are hashed into the tree; ``changed`` are the same fields as they are
    found later.  Groups stand in order of the column ``group`` and rows in order of
    ``key``, both null first, texts by their UTF-8 bytes; rows that repeat a key
    stand in order of their digests.  Returns, for each row, key, leaf, subroot (of
    its group), root, proof_sha256 (of the nodes beside its path, from the leaf up),
    folded_root (what the changed row and these nodes give) and verified.  A single
    row is its own root.  An empty table gives no rows.
    """
    leaves = docs.select(
        F.col(group).alias("group"), F.col(key).alias("key"), leaf_digest(fields).alias("node"), leaf_digest(changed).alias("changed")
    )
    leaves = _numbered(keep(leaves, "merkle-digests"))
    blocks = _roots(leaves.select("tree", "at", "size", "node"), levels)
    inner = paths_to_top(blocks, levels)
    trees = inner.where("at = 0").select("tree", F.col("top").alias("node"))
    groups = trees.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(trees.count()).cast("long").alias("size"), "node")
    outer = paths_to_top(groups, levels).select(F.col("at").alias("tree"), F.col("path").alias("outer"), F.col("top").alias("root"))
    sizes = leaves.groupBy("tree").agg(F.max("size").alias("size"))
    above = inner.join(outer, "tree").join(sizes, "tree").select(
        "tree", F.col("at").alias("block"), "size", "path", "outer", F.col("top").alias("subroot"), "root"
    )
    found = _blocks(leaves, levels).groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
    kind = leaves.schema["key"].dataType.simpleString()
    columns = f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    checked = found.applyInArrow(_check(levels), columns).withColumn("verified", F.col("folded_root") == F.col("root"))
    return checked.withColumnRenamed("key", key)
