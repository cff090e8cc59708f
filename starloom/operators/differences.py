"""Which rows differ between two versions of a table.

Both versions are summed up by ranges of their key.  Only rows in ranges whose sums differ are then brought together and compared, so
two large tables with few differences are compared by reading them once and shuffling little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sums(table: DataFrame, part: Column) -> DataFrame:
    """Number of rows and two sums of row hashes for each range of keys."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in table.columns])
    hashes = [F.xxhash64(F.lit(seed), nulls, *table.columns) for seed in (1, 2)]
    return table.groupBy(part.alias("part")).agg(F.count("*").alias("n"), *[
        F.sum(h.cast("decimal(20,0)")).alias(f"sum{i}") for i, h in enumerate(hashes)])


def changed_ranges(old: DataFrame, new: DataFrame, key: str, width: int) -> DataFrame:
    """``part``: the ranges of ``width`` keys in which the versions differ."""
    part = F.floor(F.col(key) / width)
    both = _sums(old, part).withColumn("side", F.lit(1)).unionByName(_sums(new, part).withColumn("side", F.lit(-1)))
    balance = both.groupBy("part").agg(*[F.sum(F.col(c) * F.col("side")).alias(c) for c in ("n", "sum0", "sum1")])
    return balance.where("n != 0 or sum0 != 0 or sum1 != 0").select("part")


def differences(old: DataFrame, new: DataFrame, key: str, width: int = 1000) -> DataFrame:
    """Rows of two versions that differ: ``key``, ``change`` (added, removed or changed) and the names of the ``columns`` that changed.

    ``key`` is an integer column, unique and never null in either version, and both have the same columns.
    """
    if sorted(old.columns) != sorted(new.columns):
        raise ValueError(f"the versions have other columns: {old.columns} and {new.columns}")
    new = new.select(old.columns)
    part = F.floor(F.col(key) / width)
    ranges = changed_ranges(old, new, key, width)

    def rows(table: DataFrame, name: str) -> DataFrame:
        return table.select(part.alias("part"), F.col(key).alias("key"), F.struct(*table.columns).alias(name)).join(
            ranges, "part", "left_semi").drop("part")

    before, after = F.col("before"), F.col("after")
    changed = F.filter(F.array(*[F.when(~before[c].eqNullSafe(after[c]), F.lit(c)) for c in old.columns]), lambda c: c.isNotNull())
    change = F.when(before.isNull(), "added").when(after.isNull(), "removed").otherwise("changed")
    return rows(old, "before").join(rows(new, "after"), "key", "full").where(~before.eqNullSafe(after)).select(
        "key", change.alias("change"), F.when(change == "changed", F.array_join(changed, ", ")).alias("columns"))
