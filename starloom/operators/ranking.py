"""Top-k selection that stays distributed when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k_per_group(
    df: DataFrame,
    group_by: list[str],
    order_by: list[str | Column],
    k: int,
    rank_name: str = "rank",
    salt_by: str | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_by`` and number them 1..k.

    ``order_by`` must be a total order within a group (end it with a unique
    column) so that ranks never tie.  When ``salt_by`` names a column that is
    unique within a group, selection runs in two rounds: first per
    (group, hash(salt_by) mod salt_buckets), then per group over at most
    ``salt_buckets * k`` survivors.  A group holding a third of all rows is
    thereby spread over ``salt_buckets`` tasks instead of sorted by one.
    """
    order = _cols(order_by)
    if salt_by is not None:
        salt = F.pmod(F.xxhash64(F.col(salt_by)), F.lit(salt_buckets))
        w1 = Window.partitionBy(*group_by, salt).orderBy(*order)
        df = (
            df.withColumn("_topk_rn", F.row_number().over(w1))
            .where(F.col("_topk_rn") <= k)
            .drop("_topk_rn")
        )
    w = Window.partitionBy(*group_by).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(
        F.col(rank_name) <= k
    )


def top_k(df: DataFrame, order_by: list[str | Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order_by``; Spark plans it as a bounded top-k, not a full sort."""
    return df.orderBy(*_cols(order_by)).limit(k)
