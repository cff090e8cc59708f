"""Dense surrogate keys without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
``dense_sequence`` instead range-partitions the rows on the ordering columns,
sorts each partition, and numbers rows by their position inside their
partition plus the number of rows in all earlier partitions.  The per-
partition counts form a table with one row per partition, which is the only
thing that is broadcast.

Range boundaries come from sampling, so they can differ between two
computations of the same input.  The sorted rows are therefore materialised
once (as Parquet in the cluster's checkpoint folder) before the
counts are taken, which makes positions and counts agree.  The numbering is
the global rank in the given order, so it is the same under any partitioning
as long as the order is total.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only when none is configured.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used
    as is.  A local session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    folder = tempfile.mkdtemp(prefix="starloom-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and return a DataFrame reading it back.

    Cuts the lineage, so lost executors are recovered from the stored rows
    instead of recomputing (possibly non-deterministic) upstream stages, and
    later steps read only the columns they use.
    """
    folder = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/staged-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def dense_sequence(
    df: DataFrame, order_by: list[str | Column], name: str, start: int = 1
) -> DataFrame:
    """Add ``name`` = start, start+1, ... in the order of ``order_by``, without gaps."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    tagged = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_seq_id", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_seq_id"), _POSITION_BITS)
    pos = F.col("_seq_id").bitwiseAND((1 << _POSITION_BITS) - 1)
    counts = tagged.groupBy(part.alias("_seq_part")).agg(F.count("*").alias("_seq_n"))
    # One row per partition: a window over it without partitioning stays tiny.
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_seq_part", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_off")
    )
    return (
        tagged.withColumn("_seq_part", part)
        .join(F.broadcast(offsets), "_seq_part")
        .withColumn(name, (F.col("_seq_off") + pos + F.lit(start)).cast("long"))
        .drop("_seq_id", "_seq_part", "_seq_off")
    )
