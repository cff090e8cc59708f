"""A Merkle manifest of a table: one digest that stands for all rows, and short proofs that a row is among them.

Rows are leaves of one hash tree per group, in the order of their key; the groups' roots are the leaves of a last tree.  Each
two consecutive nodes make the one above them, a last single node makes one alone, until one is left.

Trees are written by builders of ``1 << LEVELS`` aligned leaves each, whose roots are the next builders' leaves.  A builder appends every
node to its log as soon as the node is complete, so a node follows all nodes below it.  Its position in the log then follows from the sizes
of the subtrees before it: ``position`` computes it, and proofs read siblings there without searching.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starloom.llm.text import stored
from starloom.operators.joins import broadcast_if_small
from starloom.operators.keys import dense_sequence

LEVELS = 12


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 (lower-case hex) of a row's values: each as its length in bytes, a colon and the value, or ``-`` for null."""
    parts = []
    for field in fields:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def height(leaves: int, levels: int = LEVELS) -> int:
    """Levels above the leaves in a builder of the tree with this many leaves."""
    return min(levels, (leaves - 1).bit_length())


def position(leaves: int, level: int, index: np.ndarray) -> np.ndarray:
    """Places in a builder's log of the nodes ``index`` at a level, of ``leaves`` leaves in all."""
    last = ((index + 1) << level) - 1
    complete = 2 * last - np.bitwise_count(last) + level  # the last leaf comes after all complete subtrees before it
    # Nodes that lack leaves are closed last, the lowest first; those below the lowest are complete.
    lowest = (leaves & -leaves).bit_length()
    closed = 2 * leaves - leaves.bit_count() + level - lowest
    return np.where(last < leaves, complete, closed)


def write_log(leaves: list[bytes], levels: int) -> bytes:
    """A builder's log: the leaves and all nodes above them, each 32 bytes, in the order in which they are complete."""
    log, waiting = [], [[] for _ in range(levels + 1)]

    def add(level: int, node: bytes) -> None:
        log.append(node)
        if level < levels:
            waiting[level].append(node)
            if len(waiting[level]) == 2:
                close(level)

    def close(level: int) -> None:
        children, waiting[level] = waiting[level], []
        add(level + 1, sha256("".join(c.hex() for c in children).encode()).digest())

    for leaf in leaves:
        add(0, leaf)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return b"".join(log)


def _build(levels: int):
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        leaves = [bytes.fromhex(d) for d in table["digest"].to_pylist()]
        size = table["size"][0].as_py()
        log = write_log(leaves, height(size, levels))
        return pa.table({"tree": table["tree"][:1], "block": pa.array([table["position"][0].as_py() >> levels]),
                         "size": pa.array([-(-size >> levels)]), "leaves": pa.array([len(leaves)]),
                         "levels": pa.array([height(size, levels)], pa.int32()), "log": pa.array([log], pa.binary()),
                         "digest": pa.array([log[-32:].hex()])})

    return build


class Trees(NamedTuple):
    """Hash trees: ``rows`` with their ``tree`` and ``position``, and the builders' logs from the leaves up."""

    rows: DataFrame
    logs: list[DataFrame]

    @property
    def roots(self) -> DataFrame:
        """``tree`` and ``digest``, the root, of each tree."""
        return self.logs[-1].select("tree", "digest")


def _grow(rows: DataFrame, levels: int) -> Trees:
    """Trees over rows with ``tree``, ``position``, ``size`` (leaves of the whole tree) and ``digest``."""
    left = rows.agg(F.max("size")).first()[0] or 1
    logs, leaves = [], rows
    while True:
        built = leaves.select("tree", "position", "size", "digest").groupBy("tree", F.shiftright("position", levels)).applyInArrow(
            _build(levels), "tree long, block long, size long, leaves long, levels int, log binary, digest string")
        logs.append(stored(built))
        left = -(-left >> levels)
        if left == 1:
            return Trees(rows, logs)
        leaves = logs[-1].withColumnRenamed("block", "position")


def _siblings(levels: int):
    """For the leaves of one builder, the way to the builder's root and on along that root's own."""
    def siblings(rows: pa.Table, log: pa.Table) -> pa.Table:
        leaves, steps, sides_above, path_above = (log[c][0].as_py() for c in ("leaves", "levels", "sides", "path"))
        nodes = np.frombuffer(log["log"][0].as_py(), np.uint8).reshape(-1, 32)
        index = rows["position"].to_numpy() & (1 << levels) - 1
        sides, path = [sides_above] * len(rows), [path_above] * len(rows)
        for level in reversed(range(steps)):
            node = index >> level
            beside = node ^ 1
            paired = beside < -(-leaves >> level)
            found = nodes[position(leaves, level, np.where(paired, beside, node))]
            for i in range(len(rows)):
                sides[i] = (("R", "L")[node[i] & 1] if paired[i] else "-") + sides[i]
                path[i] = found[i].tobytes() + path[i] if paired[i] else path[i]
        return rows.append_column("sides", pa.array(sides, pa.string())).append_column("path", pa.array(path, pa.binary()))

    return siblings


def _paths(trees: Trees, above: DataFrame, levels: int) -> DataFrame:
    """The trees' rows with ``sides`` and ``path``; ``above`` has these for each tree's root."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for tier in reversed(range(len(trees.logs))):
        log = trees.logs[tier].select("tree", "block", "leaves", "levels", "log").join(above, ["tree", "block"])
        below = trees.logs[tier - 1].select("tree", F.col("block").alias("position")) if tier else trees.rows
        above = below.groupBy("tree", F.shiftright("position", levels)).cogroup(log.groupBy("tree", "block")).applyInArrow(
            _siblings(levels), StructType([*below.schema.fields]).add("sides", "string").add("path", "binary"))
        if tier:
            above = above.withColumnRenamed("position", "block")
    return above


def prove(rows: DataFrame, group: str, key: str, digest: str = "leaf", levels: int = LEVELS) -> DataFrame:
    """Every row with ``subroot`` (its group's root), ``root`` and the proof that leads to it from the row's ``digest``.

    Groups and keys go in ascending order, null first, and rows with equal keys in the order of their digests.  A proof is
    ``path``, the digests beside the way up (32 bytes each), and ``sides``, a letter for each step: L or R for the side on which
    the next of these stands, ``-`` for a step without one.  All columns are kept.  A table without rows gives none.
    """
    kept = rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"))
    ranked = stored(dense_sequence(kept, ["group", "key", "digest"], "rank", start=0))
    groups = ranked.groupBy("group").agg(F.min("rank").alias("tree"), F.count("*").alias("size"))
    placed = ranked.alias("r").join(broadcast_if_small(groups).alias("g"), F.col("r.group").eqNullSafe(F.col("g.group"))).select(
        "row", "tree", (F.col("rank") - F.col("tree")).alias("position"), "size", "digest")
    trees = _grow(placed, levels)
    # Trees are numbered by their first row, so their numbers go in the order of the groups.
    numbered = dense_sequence(trees.roots.withColumnRenamed("tree", "group"), ["group"], "position", start=0)
    forest = _grow(numbered.select("*", F.lit(0).cast("long").alias("tree"), F.lit(numbered.count()).cast("long").alias("size")), levels)
    root = forest.roots.first()
    top = forest.roots.select("tree", F.lit("").alias("sides"), F.lit(b"").alias("path"))
    way = _paths(forest, top, levels).select(F.col("group").alias("tree"), "sides", "path")
    subroots = broadcast_if_small(trees.roots.select("tree", F.col("digest").alias("subroot")))
    return _paths(trees, way, levels).join(subroots, "tree").select(
        "row.*", "subroot", F.lit(root and root["digest"]).alias("root"), "sides", "path")


@F.pandas_udf(StringType())
def folded_root(digest: pd.Series, sides: pd.Series, path: pd.Series) -> pd.Series:
    """The root that a row's digest and proof lead to; it is the manifest's only if the row is unchanged."""
    roots = []
    for node, steps, beside in zip(digest, sides, path, strict=True):
        at = 0
        for side in steps:
            other = b"" if side == "-" else beside[at:at + 32]
            at += len(other)
            pair = other.hex() + node if side == "L" else node + other.hex()
            node = sha256(pair.encode()).hexdigest()
        roots.append(node)
    return pd.Series(roots, dtype=object)


def path_digest(path: str | Column = "path") -> Column:
    """SHA-256 of a proof's digests, written one after the other as lower-case hex."""
    return F.sha2(F.lower(F.hex(path)), 256)
