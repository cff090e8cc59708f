"""How long rentals stay out, those not yet returned included.

Leaving out rentals that are still out would understate the times, since long ones are missing most often.  The share that is out longer
than a day is therefore estimated day by day among the rentals known to be out until then (the Kaplan-Meier estimate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import broadcast_if_small, skew_safe_join
from starloom.sources.raw import Sources


def survival(lengths: DataFrame, group: str, day: str, n: str = "n", ended: str = "ended") -> DataFrame:
    """The share of cases that last longer than each day on which any ended.

    ``lengths`` has for each group and day the cases that lasted so long (``n``) and those of them known to have ended then.
    Returns ``group``, ``day``, ``at_risk``, ``returned`` and ``share_out``.
    """
    onward = Window.partitionBy(group).orderBy(F.col(day).desc())
    by_day = Window.partitionBy(group).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risks = lengths.select(group, day, F.sum(n).over(onward).alias("at_risk"), F.col(ended).alias("returned")).where("returned > 0")
    stay = F.collect_list(1 - F.col("returned") / F.col("at_risk")).over(by_day)
    return risks.withColumn("share_out", F.aggregate(stay, F.lit(1.0), lambda a, b: a * b))


def rental_return_curve(src: Sources) -> DataFrame:
    """By the film's agreed duration, the share of rentals that stay out longer than each number of days.

    A rental that is still out counts until the latest date in the table.
    """
    rentals = src.rentals.select("rental_id", "inventory_id", "rental_date", "return_date")
    latest = rentals.agg(F.greatest(F.max("rental_date"), F.max("return_date"))).first()[0]
    until = F.coalesce("return_date", F.lit(latest).cast("timestamp_ntz"))
    seconds = F.unix_micros(until.cast("timestamp")) - F.unix_micros(F.col("rental_date").cast("timestamp"))
    copies = src.inventory.select("inventory_id", "film_id").join(broadcast_if_small(src.films.select("film_id", "rental_duration")), "film_id")
    known = rentals.where(F.col("return_date").isNull() | (F.col("return_date") >= F.col("rental_date"))).select(
        "rental_id", "inventory_id", F.floor(seconds / 86_400_000_000).cast("int").alias("days_out"), F.col("return_date").isNotNull().alias("back"))
    lengths = skew_safe_join(known, copies.select("inventory_id", "rental_duration"), "inventory_id", "inner", "rental_id", rentals).groupBy(
        "rental_duration", "days_out").agg(F.count("*").alias("n"), F.count_if("back").alias("ended"))
    return survival(lengths, "rental_duration", "days_out")


# DuckDB statement of the same result, used by the tests.
RENTAL_RETURN_CURVE_SQL = """
WITH latest AS (SELECT greatest(max(rental_date), max(return_date)) AS t FROM rentals),
days AS (
  SELECT f.rental_duration, return_date IS NOT NULL AS back,
         CAST(floor(epoch_us(coalesce(return_date, t) - rental_date) / 86400000000) AS INTEGER) AS days_out
  FROM rentals r JOIN inventory i USING (inventory_id) JOIN films f USING (film_id), latest
  WHERE return_date IS NULL OR return_date >= rental_date),
risks AS (
  SELECT rental_duration, days_out, CAST(sum(count(*)) OVER (PARTITION BY rental_duration ORDER BY days_out DESC) AS BIGINT) AS at_risk,
         count(*) FILTER (back) AS returned
  FROM days GROUP BY rental_duration, days_out)
SELECT rental_duration, days_out, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY rental_duration ORDER BY days_out) AS share_out
FROM risks WHERE returned > 0
"""
