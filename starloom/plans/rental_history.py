"""What rentals and late payments tell over time: rental milestones, stock-outs and restated revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.calendar import in_key_window, month_start
from starloom.operators.joins import broadcast_if_small, skew_safe_join
from starloom.operators.timeline import with_earlier_max, with_next, with_running_sum
from starloom.plans.rental import DEFAULT_AS_OF, STAR_SQL, current_payments, dim_customer, resolve_payments
from starloom.sources.raw import Sources, read_sources
from starloom.sources.store import VersionedTable, warehouse_root

MONEY = "decimal(38,2)"


def rental_milestones(src: Sources) -> DataFrame:
    """One row per rental of a known film: hand-over, due day, return and first payment, with its sales.

    Sales are summed per rental before they are joined, so repeated or split payments never repeat a rental.
    ``customer_key`` is null for a customer that the customer dimension lacks.
    """
    customers = dim_customer(src.customers, src.addresses, src.cities, src.countries, DEFAULT_AS_OF).select("customer_key")
    sales = (
        resolve_payments(current_payments(src.payments), src, customers)
        .where("reason is null")
        .groupBy("rental_id")
        .agg(F.count("*").alias("sales"), F.sum("amount").alias("paid"), F.min(F.to_date("payment_date")).alias("first_paid_on"))
    )
    copies = src.inventory.select("inventory_id", F.col("film_id").alias("movie_key"), F.col("store_id").alias("store_key"))
    films = broadcast_if_small(src.films.select(F.col("film_id").alias("movie_key"), "rental_duration"))
    rented = skew_safe_join(src.rentals, copies, "inventory_id", "inner", "rental_id", src.rentals).join(films, "movie_key")
    known = customers.withColumn("customer_id", F.col("customer_key"))
    return (
        skew_safe_join(rented, known, "customer_id", "left", "rental_id", src.rentals, bound=src.customers)
        .join(sales, "rental_id", "left")
        .withColumn("rented_on", F.to_date("rental_date"))
        .select(
            "rental_id", "customer_key", "movie_key", "store_key", "rented_on",
            F.date_add("rented_on", F.col("rental_duration")).alias("due_on"),
            F.to_date("return_date").alias("returned_on"), "first_paid_on",
            F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
            F.coalesce("paid", F.lit(0)).cast(MONEY).alias("paid"))
    )


def fact_rentals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the rental milestones as a second fact table beside the star and return it."""
    table = VersionedTable(spark, f"{warehouse_root(spark, 'rentals', base_dir)}/fact_rentals")
    table.commit(rental_milestones(read_sources(spark, base_dir)))
    return table.current()


def stockouts(inventory: DataFrame, rentals: DataFrame) -> DataFrame:
    """Periods in which a store had every copy of a film rented out; ``out_until`` is null if that never ended.

    A copy that was not returned counts as out until its next rental.  Each copy's rentals become
    pieces of time that don't overlap.  Summed over a store's copies of a film, their starts and ends give the number of copies out.
    """
    copy, shelf = ["inventory_id"], ["film_id", "store_id"]
    starts = rentals.groupBy("inventory_id", "rental_date").agg(
        F.max("return_date").alias("returned"), F.bool_or(F.col("return_date").isNull()).alias("kept"))
    never = F.lit("9999-12-31").cast("timestamp_ntz")
    until = F.greatest("returned", F.when(F.col("kept"), F.coalesce("_next", never)))
    spans = with_next(starts, copy, "rental_date", "_next").withColumn("until", until).where("until > rental_date")
    pieces = with_earlier_max(spans.select("inventory_id", "rental_date", "until"), copy, "rental_date", "until", "_before").select(
        "inventory_id", F.greatest("rental_date", "_before").alias("since"), "until").where("until > since")
    held = inventory.groupBy(*shelf).agg(F.count("*").alias("copies"))
    changes = (
        pieces.join(inventory.select("inventory_id", *shelf), "inventory_id")
        .select(*shelf, F.inline(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("change")),
                                         F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))))
        .groupBy(*shelf, "at").agg(F.sum("change").alias("change")).where("change != 0")
    )
    level = with_next(with_running_sum(changes, shelf, "at", "change", "out"), shelf, "at", "out_until")
    return level.join(held, shelf).where("out = copies").select(
        *shelf, F.col("at").alias("out_from"), F.when(F.col("out_until") < never, F.col("out_until")).alias("out_until"), "copies")


def film_stockouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-stock periods of every film and store."""
    src = read_sources(spark, base_dir)
    return stockouts(src.inventory, src.rentals)


def restated_revenue(payments: DataFrame) -> DataFrame:
    """Per month its revenue as known when it closed and as known now, the difference split by cause.

    ``late_revenue`` comes from payments not known at the close; ``corrected_revenue`` is the rest of the
    difference.  Each version of a payment knows its successor, so no month reads the payments again.
    """
    versions = Window.partitionBy("payment_id").orderBy("last_update")
    close = F.add_months("month", 1).cast("timestamp_ntz")
    final, first, following = F.col("_next").isNull(), F.col("_first"), F.col("_next")
    closed = (F.col("last_update") < close) & (final | (following >= close))
    return (
        payments.select("payment_id", "last_update", "payment_date", "amount")
        .withColumn("_next", F.lead("last_update").over(versions))
        .withColumn("_first", F.first("last_update").over(versions))
        .where("_next is null or _next > last_update")  # of repeated deliveries the last stays
        .where(in_key_window("payment_date"))
        .withColumn("month", month_start("payment_date"))
        .where(closed | final)
        .groupBy("month")
        .agg(*[F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0)).cast(MONEY).alias(name) for name, which in (
            ("closed_revenue", closed), ("late_revenue", final & (first >= close)), ("final_revenue", final))])
        .select("month", "closed_revenue", "late_revenue",
                (F.col("final_revenue") - F.col("closed_revenue") - F.col("late_revenue")).cast(MONEY).alias("corrected_revenue"),
                "final_revenue")
    )


def revenue_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each month's revenue changed after the month was closed."""
    return restated_revenue(read_sources(spark, base_dir).payments)


# ----------------------------------------- DuckDB statements of the same results, used by the tests

FACT_RENTALS_SQL = STAR_SQL + """
SELECT r.rental_id, any_value(dc.customer_key) AS customer_key, any_value(f.film_id) AS movie_key, any_value(i.store_id) AS store_key,
       CAST(any_value(r.rental_date) AS DATE) AS rented_on,
       CAST(any_value(r.rental_date) AS DATE) + CAST(any_value(f.rental_duration) AS INTEGER) AS due_on,
       CAST(any_value(r.return_date) AS DATE) AS returned_on, CAST(min(c.payment_date) AS DATE) AS first_paid_on,
       count(c.payment_id) AS sales, CAST(coalesce(sum(c.amount), 0) AS DECIMAL(38,2)) AS paid
FROM rentals r JOIN inventory i USING (inventory_id) JOIN films f USING (film_id)
LEFT JOIN dim_customer dc ON dc.customer_key = r.customer_id
LEFT JOIN classified c ON c.rental_id = r.rental_id AND c.reason IS NULL
GROUP BY r.rental_id
"""

FILM_STOCKOUTS_SQL = """
WITH spans AS (
  SELECT r.inventory_id, r.rental_date AS since, coalesce(r.return_date, (
    SELECT min(n.rental_date) FROM rentals n WHERE n.inventory_id = r.inventory_id AND n.rental_date > r.rental_date),
    TIMESTAMP '9999-12-31') AS until
  FROM rentals r),
moments AS (
  SELECT DISTINCT film_id, store_id, unnest([since, until]) AS moment
  FROM spans JOIN inventory USING (inventory_id) WHERE until > since),
level AS (
  SELECT m.film_id, m.store_id, m.moment, count(DISTINCT i.inventory_id) AS copies,
         count(DISTINCT s.inventory_id) = count(DISTINCT i.inventory_id) AS gone
  FROM moments m JOIN inventory i ON i.film_id = m.film_id AND i.store_id = m.store_id
  LEFT JOIN spans s ON s.inventory_id = i.inventory_id AND s.since <= m.moment AND s.until > m.moment
  GROUP BY ALL),
turns AS (SELECT * FROM level QUALIFY gone IS DISTINCT FROM lag(gone) OVER (PARTITION BY film_id, store_id ORDER BY moment)),
ended AS (SELECT *, lead(moment) OVER (PARTITION BY film_id, store_id ORDER BY moment) AS next_turn FROM turns)
SELECT film_id, store_id, moment AS out_from, nullif(next_turn, TIMESTAMP '9999-12-31') AS out_until, copies FROM ended WHERE gone
"""

REVENUE_RESTATEMENTS_SQL = """
WITH v AS (SELECT DISTINCT payment_id, last_update, amount, CASE
             WHEN payment_date >= TIMESTAMP '1950-01-01' AND payment_date < TIMESTAMP '2050-01-01'
             THEN CAST(date_trunc('month', payment_date) AS DATE) END AS month FROM payments),
touched AS (SELECT DISTINCT payment_id, month FROM v WHERE month IS NOT NULL),
known AS (
  SELECT t.month, t.payment_id, arg_max({'m': v.month, 'a': v.amount}, v.last_update) AS final,
         arg_max({'m': v.month, 'a': v.amount}, v.last_update) FILTER (WHERE v.last_update < t.month + INTERVAL 1 MONTH) AS closed
  FROM touched t JOIN v USING (payment_id) GROUP BY ALL),
sums AS (
  SELECT month, coalesce(sum(closed.a) FILTER (WHERE closed.m = month), 0) AS c,
         coalesce(sum(final.a) FILTER (WHERE final.m = month AND closed IS NULL), 0) AS l,
         coalesce(sum(final.a) FILTER (WHERE final.m = month), 0) AS f
  FROM known WHERE closed.m = month OR final.m = month GROUP BY month)
SELECT month, CAST(c AS DECIMAL(38,2)) AS closed_revenue, CAST(l AS DECIMAL(38,2)) AS late_revenue,
       CAST(f - c - l AS DECIMAL(38,2)) AS corrected_revenue, CAST(f AS DECIMAL(38,2)) AS final_revenue
FROM sums
"""
