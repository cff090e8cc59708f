"""The sales fact kept current from the payment feed read as a stream.

The feed is read with Structured Streaming.  A stateful aggregation keeps
the latest version of every payment in Spark's state store (``max_by`` on
last_update, update output mode), so repeated deliveries change nothing and
a correction replaces its payment's values whatever order the files arrive
in.  Each micro-batch then resolves the changed payments against the static
source tables and appends, per batch:

* fact changes: an upsert row for each payment that is now a fact, a delete
  row for each payment that is now rejected;
* the rejected payments with their reason (the quarantine);
* new payment days for the date dimension.

Every append is recorded with its batch id and skipped when the batch is
replayed after a restart, so the stream can be stopped and restarted from
its checkpoint any number of times.  The current fact is the newest change
per payment_id whose operation is an upsert.

The state store holds one row per payment; on a cluster configure the
RocksDB state store provider for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.calendar import date_key
from starloom.operators.keys import materialize
from starloom.operators.versions import latest_version
from starloom.plans.rental import (
    DEFAULT_AS_OF,
    dim_customer,
    dim_date,
    quarantine_rows,
    resolve_payments,
)
from starloom.sources.raw import RAW_SCHEMAS, Sources
from starloom.sources.store import AppendLog

FACT_CHANGES_SCHEMA = (
    "payment_id bigint, op string, batch_id bigint, last_update timestamp_ntz, date_key int, "
    "customer_key bigint, movie_key bigint, store_key bigint, sales_amount decimal(5,2)"
)
QUARANTINE_SCHEMA = (
    "payment_id bigint, customer_id bigint, rental_id bigint, amount decimal(5,2), "
    "payment_date timestamp_ntz, last_update timestamp_ntz, reason string, batch_id bigint"
)
DATE_SCHEMA = (
    "date_key int, date date, year smallint, quarter smallint, month smallint, day smallint, "
    "week smallint, is_weekend boolean"
)


def read_feed(spark: SparkSession, feed_dir: str, table: str = "payments", files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet files with rows of a raw table as a stream.

    By default a micro-batch takes all new files; ``files_per_batch`` limits it.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_dir)


def latest_payments(feed: DataFrame) -> DataFrame:
    """Streaming latest version per payment_id (stateful; use with update output mode)."""
    return latest_version(feed, "payment_id", "last_update")


def newest_changes(changes: DataFrame) -> DataFrame:
    """The newest logged row per payment: the latest version, as the latest batch left it."""
    order = F.struct("last_update", "batch_id")
    newest = [F.max_by(c, order).alias(c) for c in changes.columns if c != "payment_id"]
    return changes.groupBy("payment_id").agg(*newest).select(*changes.columns)


class FactStreamSink:
    """foreachBatch handler that applies changed payments to the stored fact."""

    def __init__(
        self,
        spark: SparkSession,
        src: Sources,
        root: str,
        as_of: dt.date = DEFAULT_AS_OF,
        compact_every: int = 50,
    ):
        self.spark = spark
        self.compact_every = compact_every
        self.src = src
        self.customers = dim_customer(src.customers, src.addresses, src.cities, src.countries, as_of)
        self.facts = AppendLog(spark, f"{root}/fact_changes")
        self.quarantine = AppendLog(spark, f"{root}/quarantine")
        self.dates = AppendLog(spark, f"{root}/dim_date")

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        # The batch is read for its rentals and for its payments; keep it so the stateful step runs once.
        changed = changed.persist()
        try:
            self._apply(changed, batch_id)
        finally:
            changed.unpersist()
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.facts.compact(FACT_CHANGES_SCHEMA, newest_changes)
            self.quarantine.compact(QUARANTINE_SCHEMA, newest_changes)
            self.dates.compact(DATE_SCHEMA, DataFrame.distinct)

    def _apply(self, changed: DataFrame, batch_id: int) -> None:
        if self.facts.has_batch(batch_id):  # the last of the three appends
            return
        # Only the batch's own rentals go on to be joined to copies and films.
        rentals = self.src.rentals.join(changed.select("rental_id").distinct(), "rental_id", "left_semi")
        # Resolved once: facts, quarantine and days are all taken from the stored rows.
        resolved = materialize(resolve_payments(changed, self.src.replace(rentals=rentals), self.customers.select("customer_key")))
        if not self.dates.has_batch(batch_id):
            self.dates.append(dim_date(resolved), batch_id)
        if not self.quarantine.has_batch(batch_id):
            rejected = quarantine_rows(resolved).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            self.quarantine.append(rejected, batch_id)
        valid = F.col("reason").isNull()
        values = {
            "date_key": date_key("payment_date"),
            "customer_key": F.col("customer_id"),
            "movie_key": F.col("film_id"),
            "store_key": F.col("store_id"),
            "sales_amount": F.col("amount"),
        }
        self.facts.append(resolved.select(
            "payment_id",
            F.when(valid, "upsert").otherwise("delete").alias("op"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            "last_update",
            *[F.when(valid, value).alias(name) for name, value in values.items()],
        ), batch_id)


def start_fact_stream(
    spark: SparkSession,
    feed: DataFrame,
    src: Sources,
    root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``feed`` into the fact stored under ``root``."""
    sink = FactStreamSink(spark, src, root)
    writer = (
        latest_payments(feed)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact: per payment_id the newest change, if it is an upsert."""
    changes = AppendLog(spark, f"{root}/fact_changes").read(FACT_CHANGES_SCHEMA)
    return newest_changes(changes).where(F.col("op") == "upsert").select(
        "payment_id", "date_key", "customer_key", "movie_key", "store_key", "sales_amount")


def current_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected payments whose newest version is still rejected."""
    facts = current_fact(spark, root).select("payment_id")
    rejected = AppendLog(spark, f"{root}/quarantine").read(QUARANTINE_SCHEMA)
    return newest_changes(rejected).join(facts, "payment_id", "left_anti").drop("batch_id")


def current_dates(spark: SparkSession, root: str) -> DataFrame:
    """The date dimension grown by the stream."""
    return AppendLog(spark, f"{root}/dim_date").read(DATE_SCHEMA).distinct()
