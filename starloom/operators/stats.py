"""Exact and approximate statistics that stay bounded per task.

* ``median_of_counts`` ranks a frequency table of each group's values, so a
  group holding a third of all rows costs one row per distinct value, not one
  row per fact.  It suits low-cardinality
  measures such as money amounts with two decimals.
* ``heavy_hitters`` finds frequent keys with Spark's frequent-items sketch,
  which keeps a bounded number of keys per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def median_of_counts(freq: DataFrame, group_by: list[str], value: str, count: str, *more: Column) -> DataFrame:
    """Exact median of ``value`` per group from a frequency table: the middle value, or the mean of the two middle values.

    ``freq`` has one row per group and value, with the number of rows in ``count``.  Null values do not
    count; a group without others has a null median.  ``more`` are further aggregates of the same table.
    """
    groups = Window.partitionBy(*group_by)
    upto = groups.orderBy(F.col(value).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    known = F.when(F.col(value).isNotNull(), F.col(count)).otherwise(0)
    ranked = freq.withColumns({"_hi": F.sum(count).over(upto), "_n": F.sum(known).over(groups)})

    def at(k: Column) -> Column:
        return F.max(F.when((F.col("_hi") - F.col(count) < k) & (k <= F.col("_hi")), F.col(value)))

    return (
        ranked.groupBy(*group_by)
        .agg(*more, at(F.floor((F.col("_n") + 1) / 2)).alias("_a"), at(F.floor(F.col("_n") / 2) + 1).alias("_b"))
        .withColumn("median", (F.col("_a") + F.col("_b")) / 2)
        .drop("_a", "_b")
    )


def heavy_hitters(df: DataFrame, key: str, support: float, tracked: int = 10_000) -> DataFrame:
    """Keys whose share of rows is at least ``support``, with estimated counts.

    Returns ``key`` and ``estimate`` (double).  Spark's frequent-items sketch
    keeps ``tracked`` keys per task and merges them; its estimates are off by
    at most eps = 3.5 / ``tracked`` of all N rows.  Every key with count >=
    support * N is returned, and none with count < (support - 2 * eps) * N.
    Null keys are not counted as a key.
    """
    eps = 3.5 / tracked
    if support <= 2 * eps:
        raise ValueError("support must exceed 7 / tracked")
    most = min(tracked, int(1 / (support - 2 * eps)) + 1)
    top = F.expr(f"approx_top_k(`{key}`, {most}, {tracked})").alias("_top")
    found = df.agg(top, F.count(F.lit(1)).alias("_n")).select("_n", F.inline("_top"))
    return found.where(F.col("item").isNotNull() & (F.col("count") >= F.lit(support - eps) * F.col("_n"))).select(
        F.col("item").alias(key), F.col("count").cast("double").alias("estimate")
    )
