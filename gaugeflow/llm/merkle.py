"""A hash tree over a dataset: proof that a row belongs to it, and detection of changed rows.

Every group of rows (such as a language) has its own binary tree over the
rows' digests; the roots of the groups are the leaves of a last tree.  A tree
is cut into aligned blocks of 4,096 nodes, so no task holds more than that:
the blocks' roots are the nodes of the next layer of blocks, up to the root.
On the way back each block gets the steps from its root to the top, and
works out those of its own nodes.

A changed row makes a new version of its tree.  A version copies only the
nodes above the row and shares all others; beyond its block it goes on along
the block's steps, so versions are worked out wherever their blocks are.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.work import settle

#: Levels of nodes in one block.
LEVELS = 12
#: How a step of a proof begins: the sibling's digest follows, which stands left or right of the node; ALONE has none.
LEFT, RIGHT, ALONE = "<", ">", "-"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row in hexadecimal: of each value its length in bytes, a colon and the value as text; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


class Block:
    """A tree over the digests of one block, ``height`` levels high, and versions of it."""

    def __init__(self, digests: list[str], height: int):
        self.levels = [digests]
        for _ in range(height):
            below = self.levels[-1]
            self.levels.append([_joined(*below[i:i + 2]) for i in range(0, len(below), 2)])

    def steps(self, place: int) -> list[str]:
        """The siblings from a leaf up to the root."""
        found = []
        for level in self.levels[:-1]:
            beside = place ^ 1
            found.append((RIGHT if beside > place else LEFT) + level[beside] if beside < len(level) else ALONE)
            place >>= 1
        return found


def version(digest: str, steps: list[str]) -> list[str]:
    """The nodes that a tree's version copies if the leaf under ``steps`` gets this digest, from the leaf up to the root."""
    copied = [digest]
    for step in steps:
        side, beside = step[0], step[1:]
        copied.append(_joined(beside, copied[-1]) if side == LEFT else _joined(copied[-1], beside))
    return copied


def _height(size: int) -> int:
    """Levels above the nodes of a block in a layer of ``size`` nodes."""
    return min(LEVELS, (size - 1).bit_length())


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0, by ``order``) and ``size`` in each ``tree``, without gathering a tree in one task."""
    nodes = settle(nodes, "tree")  # finding the ranges reads the nodes once more
    ranged = settle(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "tree")
    runs = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    runs = runs.select(F.col("tree").alias("of"), F.col("part").alias("in"), (before - F.col("first")).alias("shift"),
                       F.sum("n").over(tree).alias("size"))
    return ranged.join(runs, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in"))).select(
        *nodes.columns, (F.col("at") + F.col("shift")).alias("place"), "size")


def _block_root(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    size, place = rows["size"][0].as_py(), rows["place"][0].as_py()
    root = Block(rows["digest"].to_pylist(), _height(size)).levels[-1][0]
    return pa.table({"tree": rows["tree"].slice(0, 1), "digest": [root], "place": [place >> LEVELS], "size": [-(-size >> LEVELS)]})


def _with_steps(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The nodes of a block with their steps to the top and the columns of the block's root; a changed leaf's version gives ``claimed_root``."""
    nodes = nodes.sort_by("place")
    digests = nodes["digest"].to_pylist()
    block = Block(digests, _height(nodes["size"][0].as_py()))
    upper = above["steps"][0].as_py()
    steps = [block.steps(i) + upper for i in range(len(digests))]
    result = nodes.drop_columns(["block", "size"]).append_column("steps", pa.array(steps, pa.list_(pa.string())))
    for name in ("subroot", "root"):
        result = result.append_column(name, pa.array(above[name].to_pylist() * len(digests), pa.string()))
    if "claimed" in nodes.column_names:
        roots = [version(claimed, path)[-1] for claimed, path in zip(nodes["claimed"].to_pylist(), steps)]
        result = result.append_column("claimed_root", pa.array(roots, pa.string()))
    return result


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the layers of block roots above, up to one node for each tree."""
    layers, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        below = layers[-1].select("tree", "digest", "place", "size").withColumn("block", F.shiftright("place", LEVELS))
        layers.append(settle(below.groupBy("tree", "block").applyInArrow(
            _block_root, "tree string, digest string, place long, size long"), "tree"))
        size = -(-size >> LEVELS)
    return layers


def _descend(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest layer with steps to the top, from ``tree, place, steps, subroot, root`` of the highest one's nodes."""
    tops = settle(tops, "tree")
    for nodes in reversed(layers[:-1] or layers):
        blocks = nodes.withColumn("block", F.shiftright("place", LEVELS))
        kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema if f.name != "size")
        claimed = ", claimed_root string" if "claimed" in nodes.columns else ""
        tops = blocks.groupBy("tree", "block").cogroup(tops.groupBy("tree", "place")).applyInArrow(
            _with_steps, f"{kept}, steps array<string>, subroot string, root string{claimed}")
    return tops


def manifest(rows: DataFrame) -> DataFrame:
    """Proof for every row of a dataset that it belongs to the dataset's hash tree.

    ``rows`` has ``tree`` (string: the row's group), ``doc_id``, ``digest`` (see
    ``row_digest``) and ``claimed``, the digest of the row as it is met now.
    Rows are ordered by ``doc_id`` in their group, groups by name, nulls first;
    rows that share an id are ordered by digest and are leaves of their own.
    While a level has several nodes, each two in a row are hashed to one, the
    last one alone if their number is odd.

    Returns ``tree, doc_id, digest, claimed, subroot`` (of the group), ``root,
    steps`` and ``claimed_root``, the root of the version in which the row is as
    claimed: it equals ``root`` if the row is unchanged.  A step is a sibling's
    digest after ``<`` or ``>`` for its side, or ``-`` where a node is alone.  No
    rows give no rows.
    """
    groups = _layers(numbered(rows.select("tree", "doc_id", "digest", "claimed"), ["doc_id", "digest"]))
    subroots = settle(groups[-1].select("tree", "digest"), "tree")
    whole = _layers(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]))
    root = whole[-1].select("tree", "place", F.array().cast("array<string>").alias("steps"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    tops = _descend(whole, root).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "steps",
                                        F.col("digest").alias("subroot"), "root")
    return _descend(groups, tops).select("tree", "doc_id", "digest", "claimed", "subroot", "root", "steps", "claimed_root")
