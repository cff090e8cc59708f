"""Alerts on rentals that nobody paid for within 30 days, from the rental and payment feeds.

Both streams meet in one stateful aggregation by rental: the rental's own values and the arrival of its first payment.
Each micro-batch appends the rentals that changed.  A rental is decided once payments have arrived that are later than its
deadline, so alerts do not depend on which feed runs ahead or how the feeds are cut.  A replayed batch is recognised and skipped.

The state store holds one small row per rental; on a cluster configure the RocksDB state store provider for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.versions import latest_version
from starloom.sources.store import AppendLog

DAYS_TO_PAY = 30
RENTAL = ["customer_id", "inventory_id", "rental_date"]
STATE_SCHEMA = (
    "rental_id bigint, customer_id bigint, inventory_id bigint, rental_date timestamp_ntz, "
    "first_paid timestamp_ntz, last_paid timestamp_ntz, batch_id bigint"
)


def rental_states(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Per rental its values (null until it arrives) and when its first and last payment arrived.

    Payments without a rental fall into one row, which still tells how far the feed has come.
    """
    none = F.lit(None).cast("timestamp_ntz")
    both = rentals.select("rental_id", F.struct(*RENTAL).alias("rental"), none.alias("paid")).unionByName(
        payments.select("rental_id", F.col("last_update").alias("paid")), allowMissingColumns=True)
    return both.groupBy("rental_id").agg(
        F.max("rental").alias("rental"), F.min("paid").alias("first_paid"), F.max("paid").alias("last_paid"))


def newest_states(states: DataFrame) -> DataFrame:
    """Each rental's state as the latest batch left it."""
    return latest_version(states, "rental_id", "batch_id")


def start_unpaid_rentals_stream(rentals: DataFrame, payments: DataFrame, root: str, checkpoint: str,
                                compact_every: int = 50) -> StreamingQuery:
    """Process what both feeds hold now into the states stored under ``root``."""
    log = AppendLog(rentals.sparkSession, f"{root}/rental_states")

    def store(changed: DataFrame, batch_id: int) -> None:
        if not log.has_batch(batch_id):
            log.append(changed.select("rental_id", "rental.*", "first_paid", "last_paid", F.lit(batch_id).cast("long").alias("batch_id")), batch_id)
        if (batch_id + 1) % compact_every == 0:
            log.compact(STATE_SCHEMA, newest_states)

    return (
        rental_states(rentals, payments).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).foreachBatch(store).start()
    )


def unpaid_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Decided rentals without a payment that arrived by the deadline."""
    states = AppendLog(spark, f"{root}/rental_states").read(STATE_SCHEMA)
    feed_is_at = states.agg(F.max("last_paid")).scalar()
    deadline = F.col("rental_date") + F.expr(f"INTERVAL {DAYS_TO_PAY * 24} HOURS")
    return (
        newest_states(states).withColumn("deadline", deadline)
        .where((F.col("deadline") < feed_is_at) & (F.col("first_paid").isNull() | (F.col("first_paid") > F.col("deadline"))))
        .select("rental_id", "customer_id", "inventory_id", "rental_date", "deadline")
    )


# DuckDB statement of the same result, used by the tests.
UNPAID_RENTALS_SQL = """
SELECT rental_id, customer_id, inventory_id, rental_date, rental_date + INTERVAL 720 HOUR AS deadline
FROM rentals r
WHERE rental_date + INTERVAL 720 HOUR < (SELECT max(last_update) FROM payments)
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.rental_id = r.rental_id AND p.last_update <= r.rental_date + INTERVAL 720 HOUR)
"""
