"""The film-rental warehouse: dimensions, sales fact and quarantine.

Raw tables (see ``starloom.sources.raw``) become a star of four dimensions and
one fact:

* ``dim_date``     one row per calendar day with a current payment.
* ``dim_customer`` customers flattened with address, city and country.
* ``dim_movie``    films with their language names looked up.
* ``dim_store``    stores flattened with address, city, country and manager.
* ``fact_sales``   one row per valid current payment that resolves through
  its rental and inventory copy to a film.

Payments arrive as a change feed, so every job first reduces them to the
current version of each payment.  A current payment that cannot become a
fact is kept in the quarantine with the first reason that applies.

All functions return lazy DataFrames.  Joins are written along the key path
(payment -> rental -> copy -> film, customer -> address -> city -> country),
and Catalyst prunes every table to the columns used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.calendar import date_key, in_key_window, week_of_year_sunday, weekend_flag
from starloom.operators.joins import (
    bounded_broadcast,
    broadcast_if_small,
    left_join_nullable,
    skew_safe_join,
)
from starloom.operators.keys import dense_sequence
from starloom.operators.versions import latest_version
from starloom.sources.raw import Sources
from starloom.sources.specs import DIM_CUSTOMER, DIM_DATE, DIM_MOVIE, DIM_STORE

#: Load date stamped into start_date and end_date of the dimensions.
DEFAULT_AS_OF = dt.date(2003, 4, 1)

#: Order that makes the sales key a total, reproducible numbering.
SALES_KEY_ORDER = ["date_key", "customer_key", "movie_key", "store_key", "sales_amount", "payment_id"]

#: Quarantine reasons, in the order they are tested.
REJECT_REASONS = (
    "null_amount",
    "null_date",
    "date_out_of_range",
    "unknown_customer",
    "no_rental",
    "unknown_rental",
    "unresolved_film",
)

DATE_BOUND = "dates are restricted to a 100-year window: at most 36,525 rows"


def current_payments(payments: DataFrame) -> DataFrame:
    """Per payment_id the row with the greatest last_update."""
    return latest_version(payments, "payment_id", "last_update")


# --------------------------------------------------------------------------- dimensions


def dim_date(current: DataFrame) -> DataFrame:
    """One row per calendar day with a current payment inside the key window.

    Dates are deduplicated first and the calendar attributes are derived
    afterwards, so the derivation runs once per day rather than per payment.
    """
    days = (
        current.where(F.col("payment_date").isNotNull() & in_key_window("payment_date"))
        .select(F.to_date("payment_date").alias("date"))
        .distinct()
    )
    return DIM_DATE.conform(
        days.select(
            date_key("date").alias("date_key"),
            "date",
            F.year("date").alias("year"),
            F.quarter("date").alias("quarter"),
            F.month("date").alias("month"),
            F.dayofmonth("date").alias("day"),
            week_of_year_sunday("date").alias("week"),
            weekend_flag("date").alias("is_weekend"),
        )
    )


def _unique_lookup(df: DataFrame, key: str, value: str, table: str) -> DataFrame:
    """``key -> value`` with a run-time error if a key occurs twice.

    A lookup must never multiply the rows it is joined to; a duplicate key
    stops the job instead.
    """
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), F.first(value).alias("_v"))
        .select(
            key,
            F.when(
                F.col("_n") > 1,
                F.raise_error(F.concat(F.lit(f"duplicate {key} in {table}: "), F.col(key).cast("string"))),
            )
            .otherwise(F.col("_v"))
            .alias(value),
        )
    )


def dim_movie(films: DataFrame, languages: DataFrame) -> DataFrame:
    """One row per film with its language and original language names.

    Language names are fixed-width fields; trailing blanks are removed.  A
    film whose language is unknown stops the load; an unknown or missing
    original language gives a null name.
    """
    names = _unique_lookup(
        languages.select("language_id", F.rtrim("name").alias("name")), "language_id", "name", "languages"
    )
    lang = names.select(
        F.col("language_id"), F.col("name").alias("language"), F.lit(True).alias("_lang_found")
    )
    orig = names.select(
        F.col("language_id").alias("original_language_id"), F.col("name").alias("original_language")
    )
    joined = films.join(lang, "language_id", "left").join(orig, "original_language_id", "left")
    return DIM_MOVIE.conform(
        joined.select(
            F.col("film_id").alias("movie_key"),
            "film_id",
            "title",
            "description",
            "release_year",
            F.when(
                F.col("_lang_found").isNull(),
                F.raise_error(
                    F.concat(F.lit("film has unknown language_id: "), F.col("film_id").cast("string"))
                ),
            )
            .otherwise(F.col("language"))
            .alias("language"),
            "original_language",
            "rental_duration",
            "length",
            "rating",
            "special_features",
        )
    )


def _geography(addresses: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """address_id -> address fields, city name and country name (inner joins)."""
    return (
        addresses.select("address_id", "address", "address2", "district", "city_id", "postal_code", "phone")
        .join(cities.select("city_id", "city", "country_id"), "city_id")
        .join(countries.select("country_id", "country"), "country_id")
    )


def dim_customer(
    customers: DataFrame,
    addresses: DataFrame,
    cities: DataFrame,
    countries: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Customers whose address, city and country exist; values copied unchanged."""
    geo = _geography(addresses, cities, countries)
    joined = customers.join(geo, "address_id")
    return DIM_CUSTOMER.conform(
        joined.select(
            F.col("customer_id").alias("customer_key"),
            "customer_id",
            "first_name",
            "last_name",
            "email",
            "address",
            "address2",
            "district",
            "city",
            "country",
            "postal_code",
            "phone",
            "active",
            "create_date",
            F.lit(as_of).alias("start_date"),
            F.lit(as_of).alias("end_date"),
        )
    )


def dim_store(
    stores: DataFrame,
    addresses: DataFrame,
    cities: DataFrame,
    countries: DataFrame,
    staff: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Stores whose address, city, country and manager exist."""
    geo = _geography(addresses, cities, countries)
    managers = staff.select(
        F.col("staff_id").alias("manager_staff_id"),
        F.col("first_name").alias("manager_first_name"),
        F.col("last_name").alias("manager_last_name"),
    )
    joined = stores.join(geo, "address_id").join(managers, "manager_staff_id")
    return DIM_STORE.conform(
        joined.select(
            F.col("store_id").alias("store_key"),
            "store_id",
            "address",
            "address2",
            "district",
            "city",
            "country",
            "postal_code",
            "manager_first_name",
            "manager_last_name",
            F.lit(as_of).alias("start_date"),
            F.lit(as_of).alias("end_date"),
        )
    )


# --------------------------------------------------------------------------- fact


def rental_films(rentals: DataFrame, inventory: DataFrame, films: DataFrame) -> DataFrame:
    """rental_id -> the rented copy's film and store, with match flags.

    ``_copy_found`` is true when the rental's copy exists and ``_film_found``
    when that copy's film exists.
    """
    copies = inventory.select(
        "inventory_id", "film_id", "store_id", F.lit(True).alias("_copy_found")
    )
    known_films = films.select("film_id", F.lit(True).alias("_film_found"))
    # A few copies are rented very often: the copies are broadcast when few
    # enough, otherwise their rentals are salted over several tasks.
    return (
        skew_safe_join(
            rentals.select("rental_id", "inventory_id"), copies, "inventory_id", "left", "rental_id", rentals
        )
        .join(known_films, "film_id", "left")
        .select(
            "rental_id",
            "film_id",
            "store_id",
            F.lit(True).alias("_rental_found"),
            F.coalesce("_copy_found", F.lit(False)).alias("_copy_found"),
            F.coalesce("_film_found", F.lit(False)).alias("_film_found"),
        )
    )


def resolve_payments(current: DataFrame, sources: Sources, customer_keys: DataFrame) -> DataFrame:
    """Current payments with their film, store and the first reject reason (null if valid).

    ``customer_keys`` holds the ``customer_key`` column of the customer
    dimension.
    """
    rf = rental_films(sources.rentals, sources.inventory, sources.films)
    known_customers = customer_keys.select(
        F.col("customer_key").alias("customer_id"), F.lit(True).alias("_customer_found")
    )
    # One shared account can hold a large share of all payments: the customer
    # keys are broadcast when few enough, otherwise hot accounts (found on the
    # raw column) are salted over several tasks.
    with_rentals = left_join_nullable(current, rf, "rental_id")
    joined = skew_safe_join(
        with_rentals,
        known_customers,
        "customer_id",
        "left",
        "payment_id",
        sources.payments,
        bound=sources.customers,
    )
    reason = (
        F.when(F.col("amount").isNull(), "null_amount")
        .when(F.col("payment_date").isNull(), "null_date")
        .when(~in_key_window("payment_date"), "date_out_of_range")
        .when(F.col("_customer_found").isNull(), "unknown_customer")
        .when(F.col("rental_id").isNull(), "no_rental")
        .when(F.col("_rental_found").isNull(), "unknown_rental")
        .when(~(F.col("_copy_found") & F.col("_film_found")), "unresolved_film")
    )
    return joined.withColumn("reason", reason)


def fact_rows(resolved: DataFrame) -> DataFrame:
    """Valid payments as fact rows, keyed by payment_id (no sales_key yet)."""
    return resolved.where(F.col("reason").isNull()).select(
        "payment_id",
        date_key("payment_date").alias("date_key"),
        F.col("customer_id").alias("customer_key"),
        F.col("film_id").alias("movie_key"),
        F.col("store_id").alias("store_key"),
        F.col("amount").alias("sales_amount"),
    )


def quarantine_rows(resolved: DataFrame) -> DataFrame:
    """Rejected current payments with their reason."""
    return resolved.where(F.col("reason").isNotNull()).select(
        "payment_id", "customer_id", "rental_id", "amount", "payment_date", "last_update", "reason"
    )


def number_facts(facts: DataFrame, start: int = 1) -> DataFrame:
    """Give facts a dense sales_key in SALES_KEY_ORDER (see ``dense_sequence``)."""
    return dense_sequence(facts, SALES_KEY_ORDER, "sales_key", start=start)


# --------------------------------------------------------------------------- the star


@dataclass(frozen=True)
class Star:
    """The star as DataFrames.  ``facts`` carries payment_id and no sales_key.

    Reports never need the sales key, so they read ``facts`` and skip the
    numbering pass; ``fact_sales`` adds the key for loads.
    """

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_movie: DataFrame
    dim_store: DataFrame
    facts: DataFrame
    quarantine: DataFrame
    #: Tables with at least as many rows as each dimension (its raw source),
    #: counted instead of the dimension when deciding on a broadcast.
    row_bounds: dict[str, DataFrame] | None = None

    def row_bound(self, name: str) -> DataFrame | None:
        return None if self.row_bounds is None else self.row_bounds.get(name)

    def dates(self) -> DataFrame:
        return bounded_broadcast(self.dim_date, DATE_BOUND)

    def movies(self, *cols: str) -> DataFrame:
        """movie_key and ``cols`` of the movie dimension, broadcast when its row count allows."""
        return broadcast_if_small(self.dim_movie.select("movie_key", *cols), bound=self.row_bound("dim_movie"))

    def stores(self, *cols: str) -> DataFrame:
        """store_key and ``cols`` of the store dimension, broadcast when its row count allows."""
        return broadcast_if_small(self.dim_store.select("store_key", *cols), bound=self.row_bound("dim_store"))

    def customers(self, *cols: str) -> DataFrame:
        """customer_key and ``cols`` of the customer dimension, broadcast when its row count allows."""
        return broadcast_if_small(
            self.dim_customer.select("customer_key", *cols), bound=self.row_bound("dim_customer")
        )

    def fact_sales(self) -> DataFrame:
        keyed = number_facts(self.facts)
        return keyed.select(
            "sales_key", "date_key", "customer_key", "movie_key", "store_key", "sales_amount"
        )


def build_star_frames(
    sources: Sources,
    as_of: dt.date = DEFAULT_AS_OF,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> Star:
    """The star over the raw tables.

    Without ``stage`` every table is a lazy plan.  A load passes a ``stage``
    function (for example a checkpoint) that materialises the customer
    dimension and the resolved payments once; the date dimension, the facts
    and the quarantine are then all derived from that one copy.
    """
    keep = stage or (lambda df: df)
    current = current_payments(sources.payments)
    customers = keep(
        dim_customer(sources.customers, sources.addresses, sources.cities, sources.countries, as_of)
    )
    resolved = keep(resolve_payments(current, sources, customers.select("customer_key")))
    return Star(
        dim_date=keep(dim_date(resolved if stage else current)),
        dim_customer=customers,
        dim_movie=keep(dim_movie(sources.films, sources.languages)),
        dim_store=keep(
            dim_store(
                sources.stores, sources.addresses, sources.cities, sources.countries, sources.staff, as_of
            )
        ),
        facts=fact_rows(resolved),
        quarantine=quarantine_rows(resolved),
        row_bounds={
            "dim_customer": sources.customers,
            "dim_movie": sources.films,
            "dim_store": sources.stores,
        },
    )


# ----------------------------------------- DuckDB statements of the same results, used by the tests
# DuckDB SQL stating the same tables over views named like the raw tables.
# The report modules append their final SELECT to STAR_SQL.

CURRENT_PAYMENTS_SQL = """
current_payments AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) AS rn
    FROM payments) WHERE rn = 1
)"""

STAR_SQL = (
    "WITH"
    + CURRENT_PAYMENTS_SQL
    + """,
dim_date AS (
  SELECT CAST(strftime(d, '%y%m%d') AS INTEGER) AS date_key, d AS date,
         CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS SMALLINT) AS quarter,
         CAST(month(d) AS SMALLINT) AS month, CAST(day(d) AS SMALLINT) AS day,
         CAST(strftime(d, '%U') AS SMALLINT) AS week, dayofweek(d) = 0 AS is_weekend
  FROM (SELECT DISTINCT CAST(payment_date AS DATE) AS d FROM current_payments
        WHERE payment_date >= TIMESTAMP '1950-01-01' AND payment_date < TIMESTAMP '2050-01-01')
),
dim_customer AS (
  SELECT c.customer_id AS customer_key, c.customer_id, c.first_name, c.last_name, c.email,
         a.address, a.address2, a.district, ci.city, co.country, a.postal_code, a.phone,
         c.active, c.create_date, DATE '2003-04-01' AS start_date, DATE '2003-04-01' AS end_date
  FROM customers c JOIN addresses a ON a.address_id = c.address_id
  JOIN cities ci ON ci.city_id = a.city_id JOIN countries co ON co.country_id = ci.country_id
),
dim_movie AS (
  SELECT f.film_id AS movie_key, f.film_id, f.title, f.description, f.release_year,
         rtrim(l.name) AS language, rtrim(o.name) AS original_language,
         f.rental_duration, f.length, f.rating, f.special_features
  FROM films f LEFT JOIN languages l ON l.language_id = f.language_id
  LEFT JOIN languages o ON o.language_id = f.original_language_id
),
dim_store AS (
  SELECT s.store_id AS store_key, s.store_id, a.address, a.address2, a.district, ci.city,
         co.country, a.postal_code, m.first_name AS manager_first_name,
         m.last_name AS manager_last_name, DATE '2003-04-01' AS start_date,
         DATE '2003-04-01' AS end_date
  FROM stores s JOIN addresses a ON a.address_id = s.address_id
  JOIN cities ci ON ci.city_id = a.city_id JOIN countries co ON co.country_id = ci.country_id
  JOIN staff m ON m.staff_id = s.manager_staff_id
),
resolved AS (
  SELECT p.*, r.rental_id AS r_id, i.inventory_id AS i_id, f.film_id AS f_id, i.store_id,
         dc.customer_key AS c_key
  FROM current_payments p
  LEFT JOIN rentals r ON r.rental_id = p.rental_id
  LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
  LEFT JOIN films f ON f.film_id = i.film_id
  LEFT JOIN dim_customer dc ON dc.customer_key = p.customer_id
),
classified AS (
  SELECT *, CASE
    WHEN amount IS NULL THEN 'null_amount'
    WHEN payment_date IS NULL THEN 'null_date'
    WHEN payment_date < TIMESTAMP '1950-01-01' OR payment_date >= TIMESTAMP '2050-01-01'
      THEN 'date_out_of_range'
    WHEN c_key IS NULL THEN 'unknown_customer'
    WHEN rental_id IS NULL THEN 'no_rental'
    WHEN r_id IS NULL THEN 'unknown_rental'
    WHEN i_id IS NULL OR f_id IS NULL THEN 'unresolved_film'
  END AS reason FROM resolved
),
facts AS (
  SELECT payment_id, CAST(strftime(payment_date, '%y%m%d') AS INTEGER) AS date_key,
         customer_id AS customer_key, f_id AS movie_key, store_id AS store_key,
         amount AS sales_amount
  FROM classified WHERE reason IS NULL
),
fact_sales AS (
  SELECT row_number() OVER (ORDER BY date_key, customer_key, movie_key, store_key,
                                     sales_amount, payment_id) AS sales_key, *
  FROM facts
)
"""
)

DIM_DATE_SQL = STAR_SQL + "SELECT * FROM dim_date"
DIM_CUSTOMER_SQL = STAR_SQL + "SELECT * FROM dim_customer"
DIM_MOVIE_SQL = STAR_SQL + "SELECT * FROM dim_movie"
DIM_STORE_SQL = STAR_SQL + "SELECT * FROM dim_store"
FACT_SALES_SQL = (
    STAR_SQL
    + "SELECT sales_key, date_key, customer_key, movie_key, store_key, sales_amount FROM fact_sales"
)
PAYMENT_QUARANTINE_SQL = (
    STAR_SQL
    + """SELECT payment_id, customer_id, rental_id, amount, payment_date, last_update, reason
FROM classified WHERE reason IS NOT NULL"""
)
