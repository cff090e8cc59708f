"""Daily revenue kept current from the payment feed, with a 150-day lateness horizon.

A feed row is ignored when its payment_date lies more than ``horizon`` before
the greatest payment_date among rows that arrived earlier (smaller
last_update); rows without a payment_date are ignored too.  Among the rows
kept, each payment counts with its latest version, so a correction replaces
its earlier contribution.

Spark's event-time watermark (``withWatermark``) advances once per
micro-batch, which is coarser than this per-row rule, so each micro-batch
applies the rule itself:

* the greatest event time of all earlier batches comes from the commit log;
* inside the batch, rows are bucketed by arrival hour; the greatest event
  time of earlier buckets is a running maximum over one row per bucket, and
  of earlier rows in the same bucket a window partitioned by the bucket.

The kept versions lie in parts of payment ids, and a batch reads and writes only
the parts of its own payments.  Per-day deltas (new contribution minus the replaced
version's contribution) are appended per batch.  A replayed batch starts again
from the versions before it and appends no deltas twice, so restarts from the
checkpoint never count twice.  The report is the sum of the deltas per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.calendar import in_key_window
from starloom.operators.versions import latest_version
from starloom.sources.store import AppendLog, PartedTable

HORIZON_DAYS = 150
_EPOCH = dt.datetime(1970, 1, 1)

DELTAS_SCHEMA = "day date, revenue decimal(38,2), payments bigint"


def _micros(c: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(c))


def within_horizon(batch: DataFrame, prior_max: dt.datetime | None, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Rows of ``batch`` not ignored by the lateness rule; also returns nothing for null dates."""
    bucket = F.date_trunc("hour", F.col("last_update")).alias("_bucket")
    rows = batch.withColumn("_bucket", bucket).withColumn("_at", _micros("last_update"))
    buckets = rows.groupBy("_bucket").agg(F.max("payment_date").alias("_bmax"))
    # One row per arrival hour of the batch: a running maximum over it stays small.
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("_bucket", F.max("_bmax").over(earlier).alias("_before_bucket"))
    same = Window.partitionBy("_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    prior = F.lit(prior_max).cast("timestamp_ntz") if prior_max else F.lit(None).cast("timestamp_ntz")
    marked = rows.join(F.broadcast(buckets), "_bucket").withColumn(
        "_seen", F.greatest(prior, F.col("_before_bucket"), F.max("payment_date").over(same))
    )
    late = F.col("payment_date") < F.col("_seen") - F.expr(f"INTERVAL {horizon_days} DAYS")
    kept = marked.where(F.col("payment_date").isNotNull() & ~F.coalesce(late, F.lit(False)))
    return kept.drop("_bucket", "_at", "_before_bucket", "_seen")


def _contribution(v: DataFrame, sign: int) -> DataFrame:
    counted = v.where(F.col("amount").isNotNull() & in_key_window("payment_date"))
    return counted.select(
        F.to_date("payment_date").alias("day"),
        (F.col("amount") * sign).cast("decimal(38,2)").alias("revenue"),
        F.lit(sign).cast("bigint").alias("payments"),
    )


class DailyRevenueSink:
    """foreachBatch handler maintaining per-day revenue deltas."""

    def __init__(
        self, spark: SparkSession, root: str, horizon_days: int = HORIZON_DAYS, compact_every: int = 50,
        part_width: int = PartedTable.width,
    ):
        self.spark = spark
        self.compact_every = compact_every
        self.horizon_days = horizon_days
        self.versions = PartedTable(spark, f"{root}/kept_versions", "payment_id", part_width)
        self.deltas = AppendLog(spark, f"{root}/day_deltas")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.deltas.has_batch(batch_id):
            return
        last = self.deltas.last_commit()
        prior_max = None if last is None else last.extra
        batch = batch.persist()
        try:
            batch_max = batch.agg(F.max("payment_date")).first()[0]
            kept = within_horizon(batch, prior_max, self.horizon_days)
            new = latest_version(
                kept.select("payment_id", "last_update", "payment_date", "amount"), "payment_id", "last_update"
            )
            parts = self.versions.parts(new)
            before = self.versions.version_before(batch_id)
            old = self.versions.current(parts, before) if before else new.limit(0)
            olds = old.select(*[F.col(c).alias(f"old_{c}") for c in old.columns])
            paired = new.join(olds, new.payment_id == olds.old_payment_id, "left")
            wins = paired.where(F.col("old_last_update").isNull() | (F.col("last_update") > F.col("old_last_update")))
            winners = wins.select("payment_id", "last_update", "payment_date", "amount")
            replaced = wins.where(F.col("old_payment_id").isNotNull()).select(
                F.col("old_payment_id").alias("payment_id"),
                F.col("old_last_update").alias("last_update"),
                F.col("old_payment_date").alias("payment_date"),
                F.col("old_amount").alias("amount"),
            )
            delta = (
                _contribution(winners, 1)
                .unionByName(_contribution(replaced, -1))
                .groupBy("day")
                .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("payments").alias("payments"))
            )
            kept_on = old.join(winners.select("payment_id"), "payment_id", "left_anti")
            self.versions.replace(parts, kept_on.unionByName(winners), last_key=batch_id, after=before)
            seen = max([d for d in (prior_max, batch_max) if d is not None], default=None)
            self.deltas.append(delta, batch_id, extra=seen)
        finally:
            batch.unpersist()
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.deltas.compact(DELTAS_SCHEMA)


def start_daily_revenue_stream(
    feed: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the daily revenue stream from ``feed`` into tables under ``root``."""
    sink = DailyRevenueSink(feed.sparkSession, root)
    # Spark tracks its own (per-batch) event-time watermark on a zoned copy of
    # payment_date; rows are kept or ignored by the per-row rule in the sink.
    watermarked = feed.withColumn("_event_time", F.col("payment_date").cast("timestamp")).withWatermark(
        "_event_time", f"{HORIZON_DAYS} days"
    )
    writer = (
        watermarked.drop("_event_time")
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Current daily revenue: the sum of all committed deltas per day."""
    deltas = AppendLog(spark, f"{root}/day_deltas").read(DELTAS_SCHEMA)
    out = deltas.groupBy("day").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("payments").cast("bigint").alias("payments")
    )
    return out.where(F.col("payments") > 0)
