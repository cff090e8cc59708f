"""Join helpers that keep large joins balanced.

Spark's adaptive execution splits skewed sort-merge join partitions and
turns joins with a small side into broadcast joins at run time, but only
after the large side has been shuffled.  These helpers decide earlier:

* ``broadcast_if_small`` counts a table's rows (with a limit, so the count
  stays cheap) and broadcasts it only when it fits; beyond the limit the
  join is left to the planner.
* ``skew_safe_join`` broadcasts a keyed table that fits, and otherwise
  salts the hot keys of the large side (``salted_join``).

* Left outer joins whose left key is often null.  A null key hashes to a
  single partition, so every null row would land in one task although it
  can never match.  ``left_join_nullable`` routes those rows around the join.
* Joins where a few keys of the large side hold a big share of its rows
  (one shared account, a few copies rented all the time).  ``salted_join``
  spreads each hot key's rows over several salt buckets and copies only
  the other side's rows for those keys into every bucket, so no task
  receives a whole hot key.  A key is hot when it holds more rows than an
  average shuffle partition; there are at most as many hot keys as
  partitions, so the hot-key list is broadcast with a bound by
  construction.
* Lookups against tables whose size is bounded by construction (for example
  a calendar of at most a hundred years).  ``bounded_broadcast`` documents
  the bound where the broadcast hint is placed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_nullable(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING (key), with null-key rows kept out of the shuffle.

    Rows whose key is null cannot match; they are unioned back with null
    right-hand columns instead of being hashed into one partition.
    """
    right_cols = [f for f in right.schema.fields if f.name != key]
    matched = left.where(F.col(key).isNotNull()).join(right, key, "left")
    unmatched = left.where(F.col(key).isNull()).select(
        *[F.col(c) for c in left.columns],
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in right_cols],
    )
    return matched.unionByName(unmatched)


def bounded_broadcast(df: DataFrame, bound_reason: str) -> DataFrame:
    """Mark ``df`` for broadcast; ``bound_reason`` states why its size is bounded.

    Use only for tables whose row count cannot grow with the data, such as a
    calendar restricted to a fixed window of years.
    """
    if not bound_reason:
        raise ValueError("a broadcast needs a stated size bound")
    return F.broadcast(df)


def hot_keys(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Keys of ``df`` holding more rows than an average shuffle partition (at most ``partitions`` keys)."""
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_hot_n"))
    # The total is summed from the same per-key counts, so the table is scanned once.
    total = counts.agg(F.sum("_hot_n")).scalar()
    return counts.where(F.col("_hot_n") > total / F.lit(partitions)).select(key)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str,
    salt_by: str,
    hot: DataFrame,
    buckets: int = 32,
) -> DataFrame:
    """``big`` JOIN ``small`` USING (key) with hot keys of ``big`` spread over ``buckets`` tasks.

    ``hot`` lists the hot keys (see ``hot_keys``; it may be computed from a
    cheaper table with the same key distribution, such as the raw column).
    Rows of ``big`` with a hot key get a salt from a hash of ``salt_by``
    (deterministic, so a retried task salts the same way); rows of
    ``small`` with a hot key are copied once per salt value.  ``how`` is
    ``inner`` or ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    flags = F.broadcast(hot.select(key, F.lit(True).alias("_hot")).distinct())
    salted_big = (
        big.join(flags, key, "left")
        .withColumn(
            "_salt",
            F.when(F.col("_hot"), F.pmod(F.xxhash64(F.col(salt_by)), F.lit(buckets))).otherwise(F.lit(0)),
        )
        .drop("_hot")
    )
    copies = F.when(
        F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))
    ).otherwise(F.array(F.lit(0).cast("long")))
    salted_small = small.join(flags, key, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")


#: Largest table, in rows, that ``broadcast_if_small`` ships to every task,
#: unless the session sets ``starloom.broadcast.maxRows``.
BROADCAST_MAX_ROWS = 200_000
MAX_ROWS_SETTING = "starloom.broadcast.maxRows"


def broadcast_limit(df: DataFrame) -> int:
    """The session's row limit for checked broadcasts."""
    return int(df.sparkSession.conf.get(MAX_ROWS_SETTING, str(BROADCAST_MAX_ROWS)))


def broadcast_if_small(
    df: DataFrame, max_rows: int | None = None, bound: DataFrame | None = None
) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows; otherwise leave the join to the planner.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap for a
    large table.  Spark's own estimate for a table built by joins is the
    product of its inputs, which keeps small dimensions from being broadcast
    until adaptive execution has already shuffled the fact; this check
    decides before the fact is read.  Select only the columns the join needs
    first, so the broadcast stays small.  ``bound`` may name a cheaper table
    with at least as many rows as ``df`` (such as the raw table a dimension
    is built from); its row count is checked instead.
    """
    if max_rows is None:
        max_rows = broadcast_limit(df)
    n = (df if bound is None else bound).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str,
    salt_by: str,
    hot_source: DataFrame,
    max_broadcast_rows: int | None = None,
    bound: DataFrame | None = None,
) -> DataFrame:
    """Join ``big`` to a keyed ``small`` table without letting a hot key overload a task.

    When ``small`` has at most ``max_broadcast_rows`` rows it is broadcast,
    which needs no shuffle of ``big`` at all.  Otherwise the hot keys of
    ``hot_source`` (a cheap table with ``big``'s key distribution, such as
    the raw key column) are salted as in ``salted_join``.  ``bound`` is as
    in ``broadcast_if_small``.
    """
    if max_broadcast_rows is None:
        max_broadcast_rows = broadcast_limit(small)
    counted = small if bound is None else bound
    if counted.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), key, how)
    return salted_join(big, small, key, how, salt_by, hot_keys(hot_source, key))
