"""Profiling and reports on the normalised (raw) tables.

These answer questions before or beside the star: how big the tables are,
what period the payments cover, which titles, cities and payments stand out,
how the payment feed behaves (repeats, corrections, late rows), and which
stock and customers are idle.  Payments are reduced to their current
version wherever a report speaks of payments rather than of feed rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.calendar import date_key, month_start
from starloom.operators.joins import left_join_nullable, skew_safe_join
from starloom.operators.ranking import top_k
from starloom.operators.stats import median_of_counts
from starloom.plans.rental import (
    CURRENT_PAYMENTS_SQL,
    STAR_SQL,
    current_payments,
    dim_customer,
    rental_films,
    resolve_payments,
)
from starloom.sources.raw import Sources

MONEY = "decimal(38,2)"

#: The eight tables counted before a load, with the output column of each.
COUNTED_TABLES = (
    ("stores", "n_store"),
    ("films", "n_films"),
    ("customers", "n_customers"),
    ("rentals", "n_rental"),
    ("payments", "n_payment"),
    ("staff", "n_staff"),
    ("cities", "n_city"),
    ("countries", "n_country"),
)

_DAY_MICROS = 86_400_000_000


# --------------------------------------------------------------------------- profiling


def table_counts(src: Sources) -> DataFrame:
    """Row counts of eight tables in one row, each an uncorrelated scalar subquery."""
    first = src.table(COUNTED_TABLES[0][0])
    counts = [
        src.table(t).agg(F.count(F.lit(1))).scalar().cast("bigint").alias(name)
        for t, name in COUNTED_TABLES
    ]
    # One row to carry the scalar subqueries: the aggregate of the first table.
    return first.agg(F.count(F.lit(1)).alias("_one")).select(*counts)


def payment_period(src: Sources) -> DataFrame:
    """Earliest and latest non-null payment timestamp over all stored rows (one row)."""
    return src.payments.agg(
        F.min("payment_date").alias("start_"), F.max("payment_date").alias("end_")
    )


def preview_rows(src: Sources, n: int = 10) -> DataFrame:
    """Any ``n`` stored address rows, unchanged."""
    return src.addresses.limit(n)


def top_districts(src: Sources, k: int = 20) -> DataFrame:
    """Districts with the most addresses that have a city, ties by district."""
    counts = src.addresses.groupBy("district").agg(F.count("city_id").alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("district").asc()], k)


# --------------------------------------------------------------------------- revenue reports


def _linked_payments(src: Sources, current: DataFrame) -> DataFrame:
    """Current payments whose rental, copy and film exist, with film_id and store_id."""
    rf = rental_films(src.rentals, src.inventory, src.films).where(
        F.col("_copy_found") & F.col("_film_found")
    )
    return current.join(rf.select("rental_id", "film_id", "store_id"), "rental_id")


def payment_film_detail(src: Sources, n: int = 20) -> DataFrame:
    """Any ``n`` current payments resolved to their film."""
    linked = _linked_payments(src, current_payments(src.payments))
    titled = linked.join(src.films.select("film_id", "title"), "film_id")
    return titled.select("film_id", "title", "amount", "payment_date", "customer_id").limit(n)


def top_films(src: Sources, k: int = 25) -> DataFrame:
    """Highest-grossing titles; equal titles merge; nulls last, ties by title."""
    linked = _linked_payments(src, current_payments(src.payments))
    titled = linked.join(src.films.select("film_id", "title"), "film_id")
    per_title = titled.groupBy("title").agg(F.sum("amount").cast(MONEY).alias("total_sale"))
    return top_k(per_title, [F.col("total_sale").desc_nulls_last(), F.col("title").asc()], k)


def _customer_cities(src: Sources) -> DataFrame:
    """customer_id -> city name, for customers whose address and city exist."""
    return (
        src.customers.select("customer_id", "address_id")
        .join(src.addresses.select("address_id", "city_id"), "address_id")
        .join(src.cities.select("city_id", "city"), "city_id")
        .select("customer_id", "city")
    )


def top_cities(src: Sources, k: int = 25) -> DataFrame:
    """Highest-grossing customer cities, payments without rental included.

    Payments are summed per customer first, so the join with customer
    geography sees one row per customer whatever the customer's share.
    """
    per_customer = current_payments(src.payments).groupBy("customer_id").agg(
        F.sum("amount").alias("rev"), F.count("amount").alias("_n")
    )
    df = per_customer.join(_customer_cities(src), "customer_id")
    per_city = df.groupBy("city").agg(
        F.when(F.sum("_n") > 0, F.sum("rev")).cast(MONEY).alias("total_rev")
    )
    return top_k(per_city, [F.col("total_rev").desc_nulls_last(), F.col("city").asc()], k)


def revenue_by_month(src: Sources) -> DataFrame:
    """Revenue per month number (years pooled; null dates form one group), highest first."""
    cur = current_payments(src.payments)
    out = cur.groupBy(F.month("payment_date").cast("int").alias("month")).agg(
        F.sum("amount").cast(MONEY).alias("total_rev")
    )
    return out.orderBy(F.col("total_rev").desc_nulls_last(), F.col("month").asc_nulls_last())


def top_payments(src: Sources, k: int = 10) -> DataFrame:
    """The ``k`` largest current payments with title, customer, month and customer city."""
    cur = current_payments(src.payments).where(F.col("amount").isNotNull())
    linked = _linked_payments(src, cur)
    titled = linked.join(src.films.select("film_id", "title"), "film_id")
    df = skew_safe_join(
        titled, _customer_cities(src), "customer_id", "inner", "payment_id", src.payments, bound=src.customers
    )
    rows = df.select(
        "title", "amount", "customer_id", F.month("payment_date").cast("int").alias("month"), "city"
    )
    return top_k(
        rows,
        [
            F.col("amount").desc(),
            F.col("title").asc(),
            F.col("customer_id").asc(),
            F.col("month").asc(),
            F.col("city").asc(),
        ],
        k,
    )


def valid_payments(src: Sources) -> DataFrame:
    """Current payments that become facts, with their customer, film, amount and timestamp."""
    cur = current_payments(src.payments)
    customers = dim_customer(src.customers, src.addresses, src.cities, src.countries)
    resolved = resolve_payments(cur, src, customers.select("customer_key"))
    return resolved.where(F.col("reason").isNull()).select(
        "payment_id",
        F.col("customer_id").alias("customer_key"),
        F.col("film_id").alias("movie_key"),
        F.col("amount").alias("sales_amount"),
        "payment_date",
    )


def normalized_revenue_cube(src: Sources) -> DataFrame:
    """Revenue by title, month number and customer city from the normalised tables."""
    valid = valid_payments(src)
    per_customer = valid.groupBy(
        F.col("customer_key").alias("customer_id"),
        F.col("movie_key").alias("film_id"),
        F.month("payment_date").cast("int").alias("month"),
    ).agg(F.sum("sales_amount").alias("rev"))
    df = per_customer.join(src.films.select("film_id", "title"), "film_id").join(
        _customer_cities(src), "customer_id"
    )
    out = df.groupBy("title", "month", "city").agg(F.sum("rev").cast(MONEY).alias("total_rev"))
    return out.orderBy(F.col("total_rev").desc(), "title", "month", "city")


def unlinked_payments(src: Sources) -> DataFrame:
    """Current payments that do or do not reach a film: counts, totals, null amounts.

    Both statuses are always present: one conditional aggregation feeds a
    two-row unpivot.
    """
    cur = current_payments(src.payments)
    rf = rental_films(src.rentals, src.inventory, src.films)
    df = left_join_nullable(cur, rf.select("rental_id", "_copy_found", "_film_found"), "rental_id")
    linked = F.coalesce(F.col("_copy_found") & F.col("_film_found"), F.lit(False))

    def part(flag):
        return [
            F.count_if(flag).alias("payments"),
            F.coalesce(F.sum(F.when(flag, F.col("amount"))), F.lit(0)).cast(MONEY).alias("total"),
            F.count_if(flag & F.col("amount").isNull()).alias("null_amounts"),
        ]

    one = df.agg(
        F.struct(*part(linked)).alias("linked"), F.struct(*part(~linked)).alias("unlinked")
    )
    return one.select(
        F.explode(
            F.array(
                F.struct(F.lit("linked").alias("status"), F.col("linked.*")),
                F.struct(F.lit("unlinked").alias("status"), F.col("unlinked.*")),
            )
        ).alias("s")
    ).select("s.*")


def reconcile_cubes(left: DataFrame, right: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """Cell-by-cell comparison of two cubes: status, cells and the totals on each side.

    Keys match null to null.  Status is both_equal, both_different,
    left_only or right_only.
    """
    l = left.select(*[F.col(k).alias(f"_l_{k}") for k in keys], F.col(measure).alias("_lv"))
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col(measure).alias("_rv"))
    cond = None
    for k in keys:
        c = F.col(f"_l_{k}").eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    both = l.withColumn("_in_l", F.lit(True)).join(r.withColumn("_in_r", F.lit(True)), cond, "full")
    status = (
        F.when(F.col("_in_r").isNull(), "left_only")
        .when(F.col("_in_l").isNull(), "right_only")
        .when(F.col("_lv").eqNullSafe(F.col("_rv")), "both_equal")
        .otherwise("both_different")
    )
    return both.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("_lv").cast(MONEY).alias("left_total"),
        F.sum("_rv").cast(MONEY).alias("right_total"),
    )


# --------------------------------------------------------------------------- feed quality


def payment_latest_version(src: Sources) -> DataFrame:
    """One current row per payment_id, all seven columns."""
    return current_payments(src.payments)


def payment_duplicates_report(src: Sources) -> DataFrame:
    """Per arrival month: rows, repeated deliveries and corrections.

    Identical rows share their last_update, so a group of k identical rows
    adds k - 1 repeats to its arrival month.  A row is a correction when its
    payment_id has a version with a smaller last_update.
    """
    p = src.payments
    groups = p.groupBy(*p.columns).agg(F.count(F.lit(1)).alias("_k"))
    first_seen = p.groupBy("payment_id").agg(F.min("last_update").alias("_first"))
    per_group = groups.join(first_seen, "payment_id").select(
        month_start("last_update").alias("arrival_month"),
        F.col("_k"),
        (F.col("_k") - 1).alias("_repeats"),
        F.when(F.col("last_update") > F.col("_first"), F.col("_k")).otherwise(0).alias("_corr"),
    )
    return per_group.groupBy("arrival_month").agg(
        F.sum("_k").cast("bigint").alias("rows"),
        F.sum("_repeats").cast("bigint").alias("repeats"),
        F.sum("_corr").cast("bigint").alias("corrections"),
    )


def date_key_collisions(src: Sources) -> DataFrame:
    """Two-digit-year date keys that stand for more than one calendar day."""
    cur = current_payments(src.payments).where(F.col("payment_date").isNotNull())
    days = cur.groupBy(F.to_date("payment_date").alias("date")).agg(F.count(F.lit(1)).alias("_n"))
    keyed = days.withColumn("date_key", date_key("date"))
    out = keyed.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("_n").cast("bigint").alias("payments"),
    )
    return out.where(F.col("dates") >= 2)


def payment_rental_customer_mismatch(src: Sources) -> DataFrame:
    """Current payments by a customer other than the rental's customer."""
    cur = current_payments(src.payments)
    rentals = src.rentals.select("rental_id", F.col("customer_id").alias("rental_customer_id"))
    df = cur.join(rentals, "rental_id")
    return df.where(F.col("customer_id") != F.col("rental_customer_id")).select(
        "payment_id",
        F.col("customer_id").alias("payment_customer_id"),
        "rental_id",
        "rental_customer_id",
        "amount",
    )


def late_arrivals_by_month(src: Sources) -> DataFrame:
    """Per payment month: stored rows, rows arriving over a day late, and the largest delay."""
    p = src.payments.where(F.col("payment_date").isNotNull())
    delay = F.timestamp_diff("MICROSECOND", F.col("payment_date"), F.col("last_update"))
    df = p.select(month_start("payment_date").alias("month"), delay.alias("_delay"))
    return df.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > _DAY_MICROS).alias("late_rows"),
        F.floor(F.max("_delay") / _DAY_MICROS).cast("int").alias("max_delay_days"),
    )


# --------------------------------------------------------------------------- idle stock and customers


def films_never_rented(src: Sources) -> DataFrame:
    """Films none of whose copies was ever rented, with their number of copies."""
    rented_copies = src.rentals.select("inventory_id").distinct()
    rented_films = (
        src.inventory.select("inventory_id", "film_id")
        .join(rented_copies, "inventory_id", "left_semi")
        .select("film_id")
        .distinct()
    )
    copies = src.inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    idle = src.films.select("film_id", "title").join(rented_films, "film_id", "left_anti")
    return idle.join(copies, "film_id", "left").select(
        "film_id", "title", F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies")
    )


def customers_without_payments(src: Sources) -> DataFrame:
    """Customers whose id appears in no payment row.

    Payment customer ids are deduplicated first, which also collapses a
    customer that holds a large share of all payments into one row.
    """
    paying = src.payments.select("customer_id").distinct()
    return src.customers.join(paying, "customer_id", "left_anti").select(
        "customer_id", "store_id", "active", "create_date"
    )


def inventory_utilization(src: Sources) -> DataFrame:
    """Per copy: rentals, rentals still out, first and last rental (copies never rented included)."""
    per_copy = src.rentals.groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_if(F.col("return_date").isNull()).alias("open_rentals"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
    )
    df = src.inventory.select("inventory_id", "film_id", "store_id").join(per_copy, "inventory_id", "left")
    return df.select(
        "inventory_id",
        "film_id",
        "store_id",
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        F.coalesce("open_rentals", F.lit(0)).cast("bigint").alias("open_rentals"),
        "first_rental",
        "last_rental",
    )


# ----------------------------------------- DuckDB statements of the same results, used by the tests

_CURRENT = "WITH" + CURRENT_PAYMENTS_SQL + "\n"

TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM stores) AS n_store, (SELECT count(*) FROM films) AS n_films,
       (SELECT count(*) FROM customers) AS n_customers, (SELECT count(*) FROM rentals) AS n_rental,
       (SELECT count(*) FROM payments) AS n_payment, (SELECT count(*) FROM staff) AS n_staff,
       (SELECT count(*) FROM cities) AS n_city, (SELECT count(*) FROM countries) AS n_country
"""

PAYMENT_PERIOD_SQL = "SELECT min(payment_date) AS start_, max(payment_date) AS end_ FROM payments"

TOP_DISTRICTS_SQL = """
SELECT district, count(city_id) AS n FROM addresses GROUP BY district
ORDER BY n DESC, district LIMIT 20
"""

_LINKED = """,
linked AS (
  SELECT p.*, f.film_id, f.title FROM current_payments p
  JOIN rentals r ON r.rental_id = p.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN films f ON f.film_id = i.film_id
),
cust_city AS (
  SELECT c.customer_id, ci.city FROM customers c
  JOIN addresses a ON a.address_id = c.address_id JOIN cities ci ON ci.city_id = a.city_id
)
"""

TOP_FILMS_SQL = _CURRENT.rstrip() + _LINKED + """
SELECT title, CAST(sum(amount) AS DECIMAL(38,2)) AS total_sale FROM linked GROUP BY title
ORDER BY total_sale DESC NULLS LAST, title LIMIT 25
"""

TOP_CITIES_SQL = _CURRENT.rstrip() + _LINKED + """
SELECT cc.city, CAST(sum(p.amount) AS DECIMAL(38,2)) AS total_rev
FROM current_payments p JOIN cust_city cc USING (customer_id)
GROUP BY cc.city ORDER BY total_rev DESC NULLS LAST, cc.city LIMIT 25
"""

REVENUE_BY_MONTH_SQL = _CURRENT + """
SELECT CAST(month(payment_date) AS INTEGER) AS month,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total_rev
FROM current_payments GROUP BY 1 ORDER BY total_rev DESC NULLS LAST
"""

TOP_PAYMENTS_SQL = _CURRENT.rstrip() + _LINKED + """
SELECT l.title, l.amount, l.customer_id, CAST(month(l.payment_date) AS INTEGER) AS month, cc.city
FROM linked l JOIN cust_city cc USING (customer_id) WHERE l.amount IS NOT NULL
ORDER BY l.amount DESC, l.title, l.customer_id, month, cc.city LIMIT 10
"""

NORMALIZED_REVENUE_CUBE_SQL = STAR_SQL + """
SELECT f.title, CAST(month(c.payment_date) AS INTEGER) AS month, ci.city,
       CAST(sum(c.amount) AS DECIMAL(38,2)) AS total_rev
FROM classified c JOIN films f ON f.film_id = c.f_id
JOIN customers cu ON cu.customer_id = c.customer_id
JOIN addresses a ON a.address_id = cu.address_id JOIN cities ci ON ci.city_id = a.city_id
WHERE c.reason IS NULL
GROUP BY 1, 2, 3 ORDER BY total_rev DESC
"""

UNLINKED_PAYMENTS_SQL = _CURRENT + """,
s AS (
  SELECT p.amount, (f.film_id IS NOT NULL) AS linked FROM current_payments p
  LEFT JOIN rentals r ON r.rental_id = p.rental_id
  LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
  LEFT JOIN films f ON f.film_id = i.film_id
)
SELECT st.status, count(s.linked) AS payments,
       CAST(coalesce(sum(s.amount), 0) AS DECIMAL(38,2)) AS total,
       count(s.linked) FILTER (WHERE s.amount IS NULL) AS null_amounts
FROM (VALUES ('linked', true), ('unlinked', false)) st(status, flag)
LEFT JOIN s ON s.linked = st.flag GROUP BY st.status
"""

PAYMENT_LATEST_VERSION_SQL = _CURRENT + "SELECT * FROM current_payments"

PAYMENT_DUPLICATES_REPORT_SQL = """
SELECT CAST(date_trunc('month', last_update) AS DATE) AS arrival_month, count(*) AS rows,
       count(*) - count(DISTINCT (payment_id, customer_id, staff_id, rental_id, amount,
                                  payment_date, last_update)) AS repeats,
       count(*) FILTER (WHERE last_update > (SELECT min(q.last_update) FROM payments q
                                             WHERE q.payment_id = p.payment_id)) AS corrections
FROM payments p GROUP BY 1
"""

DATE_KEY_COLLISIONS_SQL = _CURRENT + """
SELECT CAST(strftime(CAST(payment_date AS DATE), '%y%m%d') AS INTEGER) AS date_key,
       count(DISTINCT CAST(payment_date AS DATE)) AS dates,
       min(CAST(payment_date AS DATE)) AS first_date, max(CAST(payment_date AS DATE)) AS last_date,
       count(*) AS payments
FROM current_payments WHERE payment_date IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT CAST(payment_date AS DATE)) >= 2
"""

PAYMENT_RENTAL_CUSTOMER_MISMATCH_SQL = _CURRENT + """
SELECT p.payment_id, p.customer_id AS payment_customer_id, p.rental_id,
       r.customer_id AS rental_customer_id, p.amount
FROM current_payments p JOIN rentals r ON r.rental_id = p.rental_id
WHERE p.customer_id <> r.customer_id
"""

LATE_ARRIVALS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE last_update - payment_date > INTERVAL 1 DAY) AS late_rows,
       CAST(floor(max(epoch_us(last_update) - epoch_us(payment_date)) / 86400000000) AS INTEGER)
         AS max_delay_days
FROM payments WHERE payment_date IS NOT NULL GROUP BY 1
"""

FILMS_NEVER_RENTED_SQL = """
SELECT f.film_id, f.title, (SELECT count(*) FROM inventory i WHERE i.film_id = f.film_id) AS copies
FROM films f
WHERE NOT EXISTS (SELECT 1 FROM inventory i JOIN rentals r ON r.inventory_id = i.inventory_id
                  WHERE i.film_id = f.film_id)
"""

CUSTOMERS_WITHOUT_PAYMENTS_SQL = """
SELECT customer_id, store_id, active, create_date FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.customer_id = c.customer_id)
"""

INVENTORY_UTILIZATION_SQL = """
SELECT i.inventory_id, i.film_id, i.store_id, count(r.rental_id) AS rentals,
       count(r.rental_id) FILTER (WHERE r.return_date IS NULL) AS open_rentals,
       min(r.rental_date) AS first_rental, max(r.rental_date) AS last_rental
FROM inventory i LEFT JOIN rentals r ON r.inventory_id = i.inventory_id
GROUP BY i.inventory_id, i.film_id, i.store_id
"""


# --------------------------------------------------------------------------- rental operations


def late_returns_by_store(src: Sources) -> DataFrame:
    """Per copy's store and month of rental: rentals, returned, returned late, still out.

    A rental is late when it came back more whole days after the rental day
    than the film's rental_duration.  Rentals are first counted per (copy,
    month, days out), which collapses copies rented very often before the
    joins with the copy and its film.
    """
    days_out = F.datediff(F.to_date("return_date"), F.to_date("rental_date"))
    per_copy = src.rentals.groupBy(
        "inventory_id", month_start("rental_date").alias("month"), days_out.alias("days_out")
    ).agg(F.count(F.lit(1)).alias("n"))
    df = per_copy.join(src.inventory.select("inventory_id", "film_id", "store_id"), "inventory_id").join(
        src.films.select("film_id", "rental_duration"), "film_id"
    )
    return df.groupBy("store_id", "month").agg(
        F.sum("n").cast("bigint").alias("rentals"),
        F.sum(F.when(F.col("days_out").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("returned"),
        F.sum(F.when(F.col("days_out") > F.col("rental_duration"), F.col("n")).otherwise(0))
        .cast("bigint")
        .alias("late"),
        F.sum(F.when(F.col("days_out").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("still_out"),
    )


def overdue_customers(src: Sources, as_of: dt.date = dt.date(2003, 4, 1)) -> DataFrame:
    """Customers with rentals still out at ``as_of`` beyond the film's rental duration.

    Open rentals (no return date, rented before ``as_of``) are resolved to
    their film's rental_duration and counted per customer; the walk-in
    account's many rentals combine map-side before the shuffle.  Copies that
    are rented all the time are spread over several tasks.
    """
    open_rentals = src.rentals.where(
        F.col("return_date").isNull() & (F.to_date("rental_date") < F.lit(as_of))
    ).select("rental_id", "customer_id", "inventory_id", "rental_date")
    copies = src.inventory.select("inventory_id", "film_id")
    df = skew_safe_join(open_rentals, copies, "inventory_id", "inner", "rental_id", src.rentals).join(
        src.films.select("film_id", "rental_duration"), "film_id"
    )
    days_out = F.datediff(F.lit(as_of), F.to_date("rental_date"))
    late = df.withColumn("days_out", days_out).where(F.col("days_out") > F.col("rental_duration"))
    return late.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("overdue_rentals"),
        F.min("rental_date").alias("oldest_rental"),
        F.max(F.col("days_out") - F.col("rental_duration")).cast("int").alias("max_days_overdue"),
    )


def customer_film_affinity(src: Sources) -> DataFrame:
    """Film ratings each customer rents most, compared with the mix of their home store.

    Rentals count if customer, copy and film exist.  ``affinity`` above 1 means that the customer
    favours the rating more than the home store's customers do.  Rentals are counted per customer and copy
    before any join, which shortens the rows of an account or a copy that is rented all the time.
    """
    pairs = src.rentals.groupBy("customer_id", "inventory_id").agg(F.count(F.lit(1)).alias("n"))
    counted = (
        pairs.join(src.inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
        .join(src.films.select("film_id", "rating"), "film_id")
        .join(src.customers.select("customer_id", F.col("store_id").alias("home")), "customer_id")
    )
    own = counted.groupBy("customer_id", "home", "rating").agg(F.sum("n").alias("rentals"))
    mix = counted.groupBy("store_id", "rating").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("store_id"))
    mix = mix.select(F.col("store_id").alias("home"), "rating", share.alias("in_store"))
    by_customer = Window.partitionBy("customer_id")
    rank = F.row_number().over(by_customer.orderBy(F.desc("rentals"), "rating"))
    out = own.join(mix, ["home", "rating"], "left").select(
        "customer_id", "rating", "rentals", rank.alias("rank"),
        (F.col("rentals") / F.sum("rentals").over(by_customer)).alias("customer_share"),
        F.coalesce("in_store", F.lit(0.0)).alias("store_share"),
    )
    return out.withColumn("affinity", F.when(F.col("store_share") > 0, F.col("customer_share") / F.col("store_share")))


def film_demand_by_store(src: Sources) -> DataFrame:
    """Per film and store: copies held, rentals of those copies and rentals per copy.

    Rentals are counted per copy before the join, so copies rented very
    often are one row each; films with copies but no rentals show 0.
    """
    per_copy = src.rentals.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    copies = src.inventory.select("inventory_id", "film_id", "store_id").join(per_copy, "inventory_id", "left")
    out = copies.groupBy("film_id", "store_id").agg(
        F.count(F.lit(1)).alias("copies"), F.coalesce(F.sum("n"), F.lit(0)).alias("rentals")
    )
    return out.select(
        "film_id",
        "store_id",
        F.col("copies").cast("bigint"),
        F.col("rentals").cast("bigint"),
        (F.col("rentals") / F.col("copies")).cast("double").alias("rentals_per_copy"),
    )


def revenue_per_copy_by_film(src: Sources) -> DataFrame:
    """Per film: copies held, revenue of current payments that reach it, and revenue per copy.

    Revenue is summed per film before it meets the copy counts, so a film
    with a huge share of payments is one row in that join.  Films without
    copies are left out; films with copies but no revenue show 0.00.
    """
    linked = _linked_payments(src, current_payments(src.payments))
    revenue = linked.groupBy("film_id").agg(F.sum("amount").alias("rev"))
    copies = src.inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    out = copies.join(revenue, "film_id", "left").join(src.films.select("film_id", "title"), "film_id")
    rev = F.coalesce(F.col("rev"), F.lit(0)).cast(MONEY)
    return out.select(
        "film_id",
        "title",
        F.col("copies").cast("bigint"),
        rev.alias("revenue"),
        (rev.cast("double") / F.col("copies")).alias("revenue_per_copy"),
    )


def rental_duration_by_rating(src: Sources) -> DataFrame:
    """Per film rating and copy's store: returned rentals, median and mean whole days out.

    Rentals are counted per copy and days out before any join, so a copy that is rented all the
    time is a few rows, and every figure comes from the one frequency table.
    """
    days = F.datediff(F.to_date("return_date"), F.to_date("rental_date"))
    returned = src.rentals.where(F.col("return_date").isNotNull())
    counts = (
        returned.groupBy("inventory_id", days.alias("days_out")).agg(F.count("*").alias("n"))
        .join(src.inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
        .join(src.films.select("film_id", "rating"), "film_id")
        .groupBy("rating", "store_id", "days_out").agg(F.sum("n").alias("n"))
    )
    known = F.sum(F.when(F.col("days_out").isNotNull(), F.col("n")))
    return median_of_counts(
        counts, ["rating", "store_id"], "days_out", "n",
        F.sum("n").alias("rentals"), (F.sum(F.col("days_out") * F.col("n")) / known).alias("mean_days"),
    ).select("rating", "store_id", "rentals", F.col("median").cast("double").alias("median_days"), "mean_days")


def staff_revenue_by_month(src: Sources) -> DataFrame:
    """Current payments taken per staff member and calendar month, with the staff member's name."""
    per = current_payments(src.payments).groupBy(
        "staff_id", month_start("payment_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("revenue"))
    names = src.staff.select("staff_id", "first_name", "last_name", F.col("store_id").alias("home_store_id"))
    return per.join(names, "staff_id", "left").select(
        "staff_id", "month", "first_name", "last_name", "home_store_id", "payments", "revenue"
    )


def store_utilization_by_month(src: Sources) -> DataFrame:
    """Per store and month of rental: copies held, distinct copies rented, and their share.

    Rented copies are counted per (copy, month) first, so a copy rented very
    often is one row before the join with the copies.  Copies held are the
    store's inventory rows.
    """
    rented = src.rentals.select("inventory_id", month_start("rental_date").alias("month")).distinct()
    copies = src.inventory.select("inventory_id", "store_id")
    per_store_month = rented.join(copies, "inventory_id").groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("rented_copies")
    )
    held = copies.groupBy("store_id").agg(F.count(F.lit(1)).alias("copies"))
    out = per_store_month.join(held, "store_id")
    return out.select(
        "store_id",
        "month",
        F.col("copies").cast("bigint"),
        F.col("rented_copies").cast("bigint"),
        (F.col("rented_copies") / F.col("copies")).cast("double").alias("utilization"),
    )


RENTAL_DURATION_BY_RATING_SQL = """
SELECT f.rating, i.store_id, count(*) AS rentals,
       CAST(median(CAST(r.return_date AS DATE) - CAST(r.rental_date AS DATE)) AS DOUBLE) AS median_days,
       CAST(avg(CAST(r.return_date AS DATE) - CAST(r.rental_date AS DATE)) AS DOUBLE) AS mean_days
FROM rentals r JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN films f ON f.film_id = i.film_id
WHERE r.return_date IS NOT NULL
GROUP BY f.rating, i.store_id
"""


REVENUE_PER_COPY_BY_FILM_SQL = _CURRENT.rstrip() + _LINKED + """,
rev AS (SELECT film_id, sum(amount) AS rev FROM linked GROUP BY film_id),
cp AS (SELECT film_id, count(*) AS copies FROM inventory GROUP BY film_id)
SELECT cp.film_id, f.title, cp.copies, CAST(coalesce(rev.rev, 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(rev.rev, 0) AS DOUBLE) / cp.copies AS revenue_per_copy
FROM cp LEFT JOIN rev ON rev.film_id = cp.film_id JOIN films f ON f.film_id = cp.film_id
"""


FILM_DEMAND_BY_STORE_SQL = """
SELECT i.film_id, i.store_id, count(*) AS copies, coalesce(sum(c.n), 0) AS rentals,
       CAST(coalesce(sum(c.n), 0) AS DOUBLE) / count(*) AS rentals_per_copy
FROM inventory i
LEFT JOIN (SELECT inventory_id, count(*) AS n FROM rentals GROUP BY inventory_id) c
  ON c.inventory_id = i.inventory_id
GROUP BY i.film_id, i.store_id
"""


OVERDUE_CUSTOMERS_SQL = """
SELECT r.customer_id, count(*) AS overdue_rentals, min(r.rental_date) AS oldest_rental,
       CAST(max((DATE '2003-04-01' - CAST(r.rental_date AS DATE)) - f.rental_duration) AS INTEGER)
         AS max_days_overdue
FROM rentals r JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN films f ON f.film_id = i.film_id
WHERE r.return_date IS NULL AND CAST(r.rental_date AS DATE) < DATE '2003-04-01'
  AND DATE '2003-04-01' - CAST(r.rental_date AS DATE) > f.rental_duration
GROUP BY r.customer_id
"""


STORE_UTILIZATION_BY_MONTH_SQL = """
WITH rented AS (
  SELECT DISTINCT r.inventory_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS month
  FROM rentals r
),
held AS (SELECT store_id, count(*) AS copies FROM inventory GROUP BY store_id)
SELECT i.store_id, rd.month, any_value(h.copies) AS copies, count(*) AS rented_copies,
       CAST(count(*) AS DOUBLE) / any_value(h.copies) AS utilization
FROM rented rd JOIN inventory i ON i.inventory_id = rd.inventory_id
JOIN held h ON h.store_id = i.store_id
GROUP BY 1, 2
"""


LATE_RETURNS_BY_STORE_SQL = """
SELECT i.store_id, CAST(date_trunc('month', r.rental_date) AS DATE) AS month,
       count(*) AS rentals, count(r.return_date) AS returned,
       count(*) FILTER (WHERE CAST(r.return_date AS DATE) - CAST(r.rental_date AS DATE)
                              > f.rental_duration) AS late,
       count(*) FILTER (WHERE r.return_date IS NULL) AS still_out
FROM rentals r JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN films f ON f.film_id = i.film_id
GROUP BY 1, 2
"""

STAFF_REVENUE_BY_MONTH_SQL = _CURRENT + """
SELECT p.staff_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
       any_value(s.first_name) AS first_name, any_value(s.last_name) AS last_name,
       any_value(s.store_id) AS home_store_id, count(*) AS payments,
       CAST(sum(p.amount) AS DECIMAL(38,2)) AS revenue
FROM current_payments p LEFT JOIN staff s ON s.staff_id = p.staff_id
GROUP BY 1, 2
"""

CUSTOMER_FILM_AFFINITY_SQL = """
WITH counted AS (
  SELECT c.customer_id, c.store_id AS home, i.store_id, f.rating
  FROM rentals r JOIN inventory i USING (inventory_id) JOIN films f USING (film_id)
  JOIN customers c ON c.customer_id = r.customer_id),
own AS (SELECT customer_id, home, rating, count(*) AS rentals FROM counted GROUP BY ALL),
mix AS (SELECT store_id, rating, count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS share
        FROM counted GROUP BY store_id, rating)
SELECT customer_id, own.rating, rentals,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY rentals DESC, own.rating) AS INTEGER) AS rank,
       CAST(rentals / sum(rentals) OVER (PARTITION BY customer_id) AS DOUBLE) AS customer_share,
       CAST(coalesce(share, 0) AS DOUBLE) AS store_share,
       CAST(rentals / sum(rentals) OVER (PARTITION BY customer_id) / share AS DOUBLE) AS affinity
FROM own LEFT JOIN mix ON mix.store_id = own.home AND mix.rating = own.rating
"""
