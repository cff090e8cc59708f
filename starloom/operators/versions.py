"""Change-feed reduction: keep the latest version of each keyed row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Repeated deliveries (identical rows) and superseded versions disappear.
    Rows equal in ``key`` and ``version`` must be identical, which makes the
    choice unique.  The reduction is one aggregation with a ``max_by`` for each
    column, so Spark combines versions in a hash table before the shuffle on
    ``key`` and sorts nothing.
    """
    latest = [F.max_by(c, version).alias(c) for c in df.columns if c != key]
    return df.groupBy(key).agg(*latest).select(*df.columns)
