"""The Merkle manifest against a plain tree built level by level, on rows made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import manifest, queries


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the digests beside its way up."""
    beside, level, where = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for i, at in enumerate(where):
            if at ^ 1 < len(level):
                beside[i].append(level[at ^ 1])
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
        where = [at // 2 for at in where]
    return level[0], beside


def rows_of_groups(sizes: dict) -> list[tuple]:
    return [(1000 * g + i, group, f"text {i}" if i % 3 else None) for g, (group, n) in enumerate(sizes.items()) for i in range(n)]


@pytest.mark.parametrize("levels", [2, 12])
@pytest.mark.parametrize("sizes", [{"de": 37, None: 5, "en": 1, "é": 64}, {"en": 1}, {"en": 6}, {None: 17, "a": 16}])
def test_roots_and_proofs(spark, sizes, levels):
    rows = rows_of_groups(sizes)
    groups = defaultdict(list)
    for key, group, text in sorted(rows, key=lambda r: r[0]):
        groups[group].append((key, leaf(key, group, text)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([d for _, d in groups[g]]) for g in order}
    root, beside_roots = plain_tree([trees[g][0] for g in order])
    expected = {
        key: (d, trees[g][0], root, digest(*trees[g][1][i], *beside_roots[n]))
        for n, g in enumerate(order) for i, (key, d) in enumerate(groups[g])}

    docs = spark.createDataFrame(rows, "id long, lang string, text string").repartition(5)
    leaves = docs.select("id", "lang", manifest.leaf_digest("id", "lang", "text").alias("leaf"))
    proofs = manifest.prove(leaves, "lang", "id", levels=levels).withColumn("folded", manifest.folded_root("leaf", "sides", "path"))
    found = proofs.select("id", "leaf", "subroot", "root", manifest.path_digest().alias("path"), "folded").collect()
    assert {r.id: tuple(r)[1:5] for r in found} == expected and len(found) == len(rows)
    assert {r.folded for r in found} == {root}


@pytest.mark.parametrize("leaves", [1, 2, 3, 5, 8, 11, 16])
def test_positions_in_the_log(leaves):
    """Each node stands where the formula says, for trees of all shapes."""
    level = [bytes([i]) * 32 for i in range(leaves)]
    for extra in (0, 2):
        steps = manifest.height(leaves) + extra
        log, nodes = manifest.write_log(level, steps), level
        for height in range(steps + 1):
            at = manifest.position(leaves, height, np.arange(len(nodes)))
            assert [log[32 * p:32 * p + 32] for p in at] == nodes
            nodes = [sha256("".join(n.hex() for n in nodes[i:i + 2]).encode()).digest() for i in range(0, len(nodes), 2)]


def test_changed_rows_do_not_verify(spark):
    rows = spark.range(50).select("id", F.lit("x").alias("group"), F.lit(7).alias("n"), F.when(F.col("id") == 9, 8).otherwise(7).alias("said"))
    found = queries.verify_rows(rows, ["id", "n"], ["id", "said"], "group", "id").collect()
    assert {r.id for r in found if not r.verified} == {9} and {r.root != r.folded_root for r in found if r.id == 9} == {True}


def test_odd_rows(spark):
    """Repeated rows, null keys, clashing names, very long texts and no rows at all."""
    rows = [(1, "a", "x" * 500_000), (1, "a", "x" * 500_000), (None, None, None), (2, None, ""), (2, None, None)]
    docs = spark.createDataFrame(rows, "tree long, digest string, path string")
    leaves = docs.withColumn("leaf", manifest.leaf_digest("tree", "digest", "path"))
    found = manifest.prove(leaves.drop("path"), "digest", "tree").withColumn("folded", manifest.folded_root("leaf", "sides", "path")).collect()
    assert len(found) == 5 and all(r.folded == r.root for r in found)
    assert manifest.prove(leaves.drop("path").limit(0), "digest", "tree").count() == 0
