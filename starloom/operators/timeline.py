"""Running values along time that never sort one key's whole history in one task.

A window over a key puts all of its rows into one task, and one copy or store may have a
large share of them.  Here a key's time is cut into calendar months: each month is a window of its own,
and what the other months contribute comes from a table with one row per key and month.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.functions.calendar import month_index


def _along(df: DataFrame, keys: list[str], at: str, name: str, month_value: Column,
           carried: Callable[[WindowSpec], Column], within: Callable[[WindowSpec], Column],
           combine: Callable[[Column, Column], Column]) -> DataFrame:
    rows = df.withColumn("_month", month_index(at))
    months = rows.groupBy(*keys, "_month").agg(month_value.alias("_value"))
    others = months.select(*keys, "_month", carried(Window.partitionBy(*keys).orderBy("_month")).alias("_others"))
    own = within(Window.partitionBy(*keys, "_month").orderBy(at))
    return rows.join(others, [*keys, "_month"]).withColumn(name, combine(own, F.col("_others"))).drop("_month", "_others")


def with_next(df: DataFrame, keys: list[str], at: str, name: str) -> DataFrame:
    """Add the key's next value of ``at``, null for its last row.  ``at`` must not repeat within a key."""
    return _along(df, keys, at, name, F.min(at), lambda w: F.lead("_value").over(w), lambda w: F.lead(at).over(w), F.coalesce)


def with_earlier_max(df: DataFrame, keys: list[str], at: str, value: str, name: str) -> DataFrame:
    """Add the greatest ``value`` of the key's earlier rows, null for its first.  ``at`` must not repeat within a key."""
    def earlier(column: str) -> Callable[[WindowSpec], Column]:
        return lambda w: F.max(column).over(w.rowsBetween(Window.unboundedPreceding, -1))

    return _along(df, keys, at, name, F.max(value), earlier("_value"), earlier(value), F.greatest)


def with_running_sum(df: DataFrame, keys: list[str], at: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` up to and with each row.  ``at`` must not repeat within a key."""
    return _along(
        df, keys, at, name, F.sum(value),
        lambda w: F.coalesce(F.sum("_value").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        lambda w: F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        lambda own, others: own + others)
