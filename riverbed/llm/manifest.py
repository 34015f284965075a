"""A Merkle manifest of a dataset: one root digest, and for each document a witness that it belongs to it.

The documents of a source are the leaves of a tree, in order of their ids. Three consecutive nodes at
a time, or what is left at the end, become one node, their digest, until one is left, the source's.
The sources' digests are the leaves of one more tree, whose last node is the root.

A witness lists the digests that stand before and after a node among its siblings, level by level up
to the root. Anyone who holds the root can check one document with it and needs no other document.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverbed.llm.order import numbered
from riverbed.llm.storage import saved

SIBLINGS = 3
LEVELS = 8  # that one task builds at once, from up to 3^8 = 6,561 nodes
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WITNESS = "array<struct<before:string,after:string>>"


def leaf_digest(*fields: Column | str) -> Column:
    """Digest of a row's fields. Each stands with its length in bytes, so no two rows run together; null is '-'."""
    def written(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(written, fields)), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to: the manifest's root, if the leaf is unchanged."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def witness_digest(witness: Column | str) -> Column:
    """One digest of all siblings in a witness, from the leaf's to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)


class GrowingTree:
    """A tree that takes nodes one by one and keeps every node's witness as complete as it can be.

    `open` holds, for each level, the digests of the last run of siblings that isn't full. `steps` holds
    a witness's part for each node of a level. A new node's part begins with the siblings before it;
    those siblings' parts grow by the new node. All leaves below a node share its part.
    """

    def __init__(self, levels: int):
        self.open: list[list[str]] = [[] for _ in range(levels + 1)]
        self.steps: list[list[list[str]]] = [[] for _ in range(levels)]

    def append(self, digest: str, level: int = 0) -> None:
        run = self.open[level]
        if level < len(self.steps):
            steps = self.steps[level]
            for step in steps[len(steps) - len(run):]:
                step[1] += digest
            steps.append(["".join(run), ""])
        run.append(digest)
        if len(run) == SIBLINGS and level < len(self.steps):
            self.complete(level)

    def complete(self, level: int) -> None:
        """Turn the open run of a level into a node of the next."""
        run, self.open[level] = self.open[level], []
        self.append(sha256("".join(run).encode()).hexdigest(), level + 1)

    def finish(self) -> str:
        """Complete what is open, from the leaves up, and return the digest on top."""
        for level in range(len(self.steps)):
            if self.open[level]:
                self.complete(level)
        return self.open[-1][0]


def levels_of(nodes: int) -> int:
    """Levels from `nodes` nodes up to a single one."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // SIBLINGS), levels + 1
    return levels


def grow_block(table: pa.Table, levels: int) -> pa.Table:
    """Add the top digest and each node's witness to a block of consecutive nodes of one tree.

    A block that is the whole tree ends at its single last node; any other one grows `levels` high.
    """
    table = table.sort_by("place")
    whole = table["group_rows"][0].as_py() <= SIBLINGS ** levels
    tree = GrowingTree(levels_of(len(table)) if whole else levels)
    for digest in table["node"].to_pylist():
        tree.append(digest)
    top = tree.finish()
    path = [tree.steps[level][place // SIBLINGS ** level] for place in range(len(table)) for level in range(len(tree.steps))]
    steps = pa.StructArray.from_arrays([pa.array([step[side] for step in path], pa.string()) for side in (0, 1)],
                                       ["before", "after"])
    ends = pa.array(range(0, len(path) + 1, len(tree.steps)) if path else [0] * (len(table) + 1), pa.int32())
    return (table.append_column("top", pa.array([top] * len(table), pa.string()))
            .append_column("witness", pa.ListArray.from_arrays(ends, steps)))


def tops(blocks: DataFrame, levels: int) -> DataFrame:
    """The last nodes of blocks, as nodes of their tree's higher part."""
    block = SIBLINGS ** levels
    return (blocks.where(F.col("place") % block == 0)
            .select("tree", "block", F.col("top").alias("node"), F.ceil(F.col("group_rows") / block).alias("group_rows"))
            .withColumnRenamed("block", "place"))


def grown(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The written blocks of trees, from those of `nodes` (tree, place, group_rows, node) to one for each tree.

    Blocks grow in parallel; their last nodes are then appended to the higher part of their tree.
    """
    written = []
    while not written or not nodes.where("group_rows > 1").isEmpty():
        nodes = nodes.withColumn("block", F.floor(F.col("place") / SIBLINGS ** levels))
        schema = StructType([*nodes.schema.fields, *StructType.fromDDL(f"top string, witness {WITNESS}").fields])
        blocks = nodes.groupBy("tree", "block").applyInArrow(lambda table: grow_block(table, levels), schema)
        written.append(saved(blocks))
        nodes = tops(written[-1], levels)
    return written


def continued(written: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks' nodes with whole witnesses: each block's continue with that of its last node.

    `above` has the witness of each tree's last node (tree, place, witness) and `roots`, which all its nodes get.
    """
    for blocks in reversed(written):
        higher = above.select("tree", F.col("place").alias("block"), F.col("witness").alias("_higher"), "roots")
        above = (blocks.join(higher, ["tree", "block"])
                 .withColumn("witness", F.concat("witness", "_higher")).drop("block", "top", "_higher"))
    return above


def manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, id_col: str = "doc_id", group_col: str = "source",
             keep: tuple[str, ...] = (), levels: int = LEVELS) -> DataFrame:
    """One row per document: its id, leaf, subroot (its source's digest), root, witness, and the columns in `keep`.

    Leaves stand in order of id, null first, and those with equal ids in order of their digests. Repeated rows are
    leaves of their own. Documents without a source form a source that stands first. Any value may be
    null, and an empty table gives no rows. A source of any size is spread over tasks, in blocks of 3^levels.
    """
    # The name of a tree sorts like its source; the empty one belongs to null.
    leaves = docs.select(F.coalesce(F.concat(F.lit("+"), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
                         F.col(id_col).alias("id"), leaf_digest(*fields).alias("node"),
                         F.struct(F.lit(None).alias("_"), *keep).alias("kept"))
    lower = grown(numbered(leaves, "tree", "id", "node"), levels)
    sources = tops(lower[-1], levels).select(F.lit("").alias("tree"), F.col("tree").alias("id"), "node")
    higher = grown(numbered(sources, "tree", "id"), levels)
    root = tops(higher[-1], levels).select("tree", "place", F.col("node").alias("roots"), F.array().cast(WITNESS).alias("witness"))
    subroots = continued(higher, root).select(
        F.col("id").alias("tree"), F.lit(0).alias("place"), "witness",
        F.struct(F.col("node").alias("subroot"), F.col("roots").alias("root")).alias("roots"))
    return continued(lower, subroots).select(F.col("id").alias(id_col), F.col("node").alias("leaf"), "roots.*", "witness",
                                              *[F.col("kept").getField(name).alias(name) for name in keep])
