"""Visits to a store: a customer's rentals there that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import skew_safe_join
from starloom.sources.raw import Sources

GAP_HOURS = 2


def visits(rentals: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Visits from ``customer_id``, ``store_id`` and ``rental_date``: a rental up to ``gap_hours`` after the last one belongs to the same visit.

    Rentals are first joined within a day, so that an account with very many of them is spread over its days.  What is left to
    join across midnight are a few visits a day.
    """
    gap = F.expr(f"interval {gap_hours} hours")
    who = ["customer_id", "store_id"]
    daily = rentals.groupBy(*who, F.to_date("rental_date").alias("day"), F.session_window("rental_date", f"{gap_hours} hours").alias("session")).agg(
        F.min("rental_date").alias("started"), F.max("rental_date").alias("ended"), F.count("*").alias("rentals"))
    in_order = Window.partitionBy(*who).orderBy("started")
    begins = F.coalesce(F.col("started") > F.lag("ended").over(in_order) + gap, F.lit(True))
    numbered = daily.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(in_order))
    return numbered.groupBy(*who, "visit").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("rentals").alias("rentals")).drop("visit")


def store_visits(src: Sources) -> DataFrame:
    """Every customer's visits to the stores whose copies they rented."""
    copies = src.inventory.select("inventory_id", "store_id")
    rented = skew_safe_join(src.rentals.select("rental_id", "customer_id", "inventory_id", "rental_date"), copies,
                            "inventory_id", "inner", "rental_id", src.rentals)
    return visits(rented)


# DuckDB statement of the same result, used by the tests.
STORE_VISITS_SQL = f"""
WITH rented AS (SELECT customer_id, store_id, rental_date FROM rentals JOIN inventory USING (inventory_id)),
marked AS (SELECT *, coalesce(rental_date > lag(rental_date) OVER w + INTERVAL {GAP_HOURS} HOUR, true) AS begins
           FROM rented WINDOW w AS (PARTITION BY customer_id, store_id ORDER BY rental_date)),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY customer_id, store_id ORDER BY rental_date) AS visit FROM marked)
SELECT customer_id, store_id, min(rental_date) AS started, max(rental_date) AS ended, count(*) AS rentals
FROM numbered GROUP BY customer_id, store_id, visit
"""
