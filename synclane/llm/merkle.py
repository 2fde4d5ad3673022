"""Merkle trees over the rows of a dataset, stored in blocks.

A dataset falls into groups, each with a binary hash tree over its rows; the
groups' roots are the leaves of one more tree, whose root stands for the whole.
Trees are stored as aligned subtrees of ``LEVELS`` levels, one row a block. A
block keeps its digests in van Emde Boas order: the upper half of its levels
first, then every subtree below one after the other, each laid out the same
way. A path from a leaf to the root so touches few stretches of memory at any
cache size. The roots of the blocks are the leaves of the next blocks above,
which are built and searched in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synclane.operators.dedupe import hot_key_join
from synclane.plans.sequence import with_sequence
from synclane.sources.sinks import stage

# A block has up to 2^LEVELS leaves.
LEVELS = 12
# A digest as lower-case hexadecimal text.
DIGEST = 64


def leaf(columns: Iterable[Column | str]) -> Column:
    """Digest of a row: of each value its UTF-8 length, a colon and the value; '-' for null."""
    def field(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of the nodes ``index`` of one depth in a tree of so many levels of nodes."""
    if levels == 1:
        return np.zeros_like(index)
    top = levels // 2
    if depth < top:
        return address(top, depth, index)
    below, under = levels - top, depth - top
    return (1 << top) - 1 + (index >> under) * ((1 << below) - 1) + address(below, under, index & (1 << under) - 1)


@cache
def places(height: int) -> list[np.ndarray]:
    """By depth, the places of all nodes in a block of that height."""
    return [address(height + 1, depth, np.arange(1 << depth)) for depth in range(height + 1)]


def joined(*digests: str) -> str:
    """Digest of a run of digests."""
    return sha256("".join(digests).encode()).hexdigest()


def build_block(leaves: list[str], height: int) -> list[str]:
    """All digests of a block, in their places; empty where the tree has no node."""
    nodes, level = [""] * ((2 << height) - 1), leaves
    for depth in range(height, -1, -1):
        for at, digest in zip(places(height)[depth].tolist(), level):
            nodes[at] = digest
        level = [joined(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return nodes


def siblings(nodes: list[str], height: int, index: int) -> list[str]:
    """From a leaf up to below the block's root: 'L' or 'R' and the digest beside the path, or '' where there is none."""
    steps = []
    for depth in range(height, 0, -1):
        beside = nodes[places(height)[depth][index ^ 1]]
        steps.append(("L" if index & 1 else "R") + beside if beside else "")
        index >>= 1
    return steps


def fold(digest: str, steps: Iterable[str]) -> str:
    """The root that follows from a leaf and the siblings on its path."""
    for step in steps:
        beside = step[1:]
        digest = joined(beside, digest) if step[:1] == "L" else joined(digest, beside)
    return digest


def proof_digest(steps: Iterable[str]) -> str:
    """Digest of a path's siblings from the leaf to the root."""
    return joined(*[step[1:] for step in steps])


BLOCKS = "tree string, place bigint, height int, nodes string, root string"
PATHS = "tree string, place bigint, steps array<string>"


def _blocks(leaves: DataFrame) -> DataFrame:
    """Stored blocks over ``leaves`` (tree, place, size, digest); ``size`` counts the tree's leaves."""
    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        tree, place, size = [k.as_py() for k in key]
        digests = rows.sort_by("place").column("digest").to_pylist()
        # A tree in several blocks needs whole ones; a single block ends where one node is left.
        height = LEVELS if size > 1 << LEVELS else (size - 1).bit_length()
        nodes = build_block(digests, height)
        packed = "".join(n or " " * DIGEST for n in nodes)
        return pa.table({"tree": [tree], "place": pa.array([place], pa.int64()), "height": pa.array([height], pa.int32()),
                         "nodes": [packed], "root": [nodes[0]], "size": pa.array([-(-size >> LEVELS)], pa.int64())})

    grouped = leaves.groupBy("tree", F.shiftright("place", LEVELS).alias("block"), "size")
    return stage(grouped.applyInArrow(build, f"{BLOCKS}, size bigint"))


def unpack(nodes: str) -> list[str]:
    return [nodes[i:i + DIGEST].strip() for i in range(0, len(nodes), DIGEST)]


@dataclass(frozen=True)
class Forest:
    """Trees over numbered leaves: the stored blocks from the leaves up, and (tree, root)."""

    levels: list[DataFrame]
    roots: DataFrame


def build_forest(leaves: DataFrame) -> Forest:
    """Trees over ``leaves`` (tree, place, size, digest), places from 0 without gaps."""
    levels, roots = [], []
    for _ in count():
        blocks = _blocks(leaves)
        levels.append(blocks)
        roots.append(blocks.where("size = 1").select("tree", "root"))
        leaves = blocks.where("size > 1").select("tree", "place", "size", F.col("root").alias("digest"))
        if leaves.isEmpty():
            break
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return Forest(levels, found)


def _below(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Paths of all leaves of ``blocks``, given those of the blocks' roots."""
    def expand(batches):
        for batch in batches:
            for block in batch.to_pylist():
                nodes, height = unpack(block["nodes"]), block["height"]
                leaves = [i for i in range(1 << height) if nodes[places(height)[height][i]]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([block["tree"]] * len(leaves)), pa.array([(block["place"] << LEVELS) + i for i in leaves], pa.int64()),
                    pa.array([siblings(nodes, height, i) + block["steps"] for i in leaves], pa.list_(pa.string()))],
                    ["tree", "place", "steps"])

    return stage(blocks.join(above, ["tree", "place"]).mapInArrow(expand, PATHS))


def _block_paths(forest: Forest, above: DataFrame) -> DataFrame:
    """Paths of the roots of the lowest blocks; ``above`` (tree, steps) leads on from each tree's root."""
    top = above.select("tree", F.lit(0).cast("bigint").alias("place"), "steps")
    paths = None
    for blocks in reversed(forest.levels):
        # Trees that end with this level go on in the tree above them.
        ending = top.join(blocks.where("size = 1").select("tree"), "tree", "left_semi")
        paths = ending if paths is None else ending.unionByName(paths)
        if blocks is not forest.levels[0]:
            paths = _below(blocks, paths)
    return paths


@dataclass(frozen=True)
class Manifest:
    """The trees of a dataset: its numbered rows, the groups' trees and the one over them."""

    rows: DataFrame
    groups: Forest
    top: Forest | None
    root: str | None


def build(rows: DataFrame, group: str, order: str) -> Manifest:
    """Trees over ``rows``, which hold a ``digest`` each.

    Rows with the same ``group`` make one tree, by ascending ``order`` and then
    digest; null groups make a tree of their own, the first, and a null order
    comes first. The groups' roots follow in the byte order of their names.
    An empty table has no root. Other columns of ``rows`` stay.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    placed = with_sequence(stage(rows.withColumn("tree", tree)), ["tree", order, "digest"], "_n")
    spans = placed.groupBy(F.col("tree").alias("_tree")).agg(F.min("_n").alias("_first"), F.count(F.lit(1)).alias("size"))
    placed = stage(
        placed.join(spans, hot_key_join([F.col("tree")], [F.col("_tree")]))
        .withColumn("place", F.col("_n") - F.col("_first")).drop("_n", "_first", "_tree"))
    if placed.isEmpty():
        return Manifest(placed, Forest([], placed.select("tree", F.col("digest").alias("root"))), None, None)
    groups = build_forest(placed.select("tree", "place", "size", "digest"))
    named = with_sequence(groups.roots, ["tree"], "_n")
    top = build_forest(named.select(
        F.lit("").alias("tree"), (F.col("_n") - 1).alias("place"), F.lit(named.count()).cast("bigint").alias("size"),
        F.col("root").alias("digest")))
    return Manifest(placed, groups, top, top.roots.first()["root"])


PROOFS = "proof string, folded_root string, subroot string"


def prove(manifest: Manifest, carried: list[str], claimed: str = "digest") -> DataFrame:
    """Check every row of a manifest against its root.

    Adds to the ``carried`` columns the digest of the siblings on the row's path
    (``proof``), the root that follows from them and the row's ``claimed``
    digest (``folded_root``), and the root of its group (``subroot``).
    """
    rows = manifest.rows
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*carried).schema)
    if manifest.root is None:
        return rows.select(*carried, *[F.lit("").alias(c) for c in ("proof", "folded_root", "subroot")])
    start = manifest.top.roots.select("tree", F.array().cast("array<string>").alias("steps"))
    over = _block_paths(manifest.top, start)
    named = with_sequence(manifest.groups.roots, ["tree"], "_n").select("tree", "root", (F.col("_n") - 1).alias("place"))
    over = _below(manifest.top.levels[0], over).drop("tree")
    above = stage(named.join(over, "place").select("tree", "root", "steps"))
    paths = _block_paths(manifest.groups, above.select("tree", "steps"))
    blocks = (
        manifest.groups.levels[0].select("tree", "place", "height", "nodes").join(paths, ["tree", "place"])
        .join(above.select("tree", F.col("root").alias("subroot")), "tree").withColumnRenamed("place", "block"))

    def check(batch: pa.Table, block: pa.Table) -> pa.Table:
        held = block.to_pylist()[0]
        nodes, height = unpack(held["nodes"]), held["height"]
        paths = [siblings(nodes, height, i & (1 << LEVELS) - 1) + held["steps"] for i in batch.column("_place").to_pylist()]
        folded = [fold(d, p) for d, p in zip(batch.column("_claimed").to_pylist(), paths)]
        out = batch.select(carried)
        for name, values in (("proof", [proof_digest(p) for p in paths]), ("folded_root", folded),
                             ("subroot", [held["subroot"]] * len(paths))):
            out = out.append_column(name, pa.array(values, pa.string()))
        return out

    told = rows.select(*carried, F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col(claimed).alias("_claimed"),
                       F.shiftright("place", LEVELS).alias("_block"))
    return told.groupBy("_tree", "_block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(check, f"{fields}, {PROOFS}")
