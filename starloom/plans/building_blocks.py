"""The relational constructs and scalar functions the reports are made of.

Each function is the smallest job over the raw tables that isolates one
construct: a projection with aliases, a derived table, equality and set
filters, a join chain, a star join, a scalar lookup, a grouped sum, a
distinct, a sort, a top-k, and the calendar and conditional expressions.
They run over whole tables, so each one shows the plan Spark gives that
construct at full size.  Table-level operations (scan, typed create and
insert, describe, alter, surrogate keys) are here too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.calendar import date_key, week_of_year_sunday, weekend_flag
from starloom.operators.joins import skew_safe_join
from starloom.operators.keys import dense_sequence
from starloom.operators.modeling import JoinStep, Lookup, apply_lookup, follow_path
from starloom.operators.ranking import top_k
from starloom.plans.rental import DEFAULT_AS_OF, STAR_SQL, Star, current_payments
from starloom.sources.raw import RAW_TABLES, Sources
from starloom.sources.specs import TableSpec
from starloom.sources.store import VersionedTable

MONEY = "decimal(38,2)"


def _tables(src: Sources) -> dict[str, DataFrame]:
    return {t: src.table(t) for t in RAW_TABLES}


# --------------------------------------------------------------------------- tables


def scan_table(src: Sources, name: str = "payments") -> DataFrame:
    """A whole raw table, all columns."""
    return src.table(name)


def create_table(spark: SparkSession, spec: TableSpec, root: str) -> VersionedTable:
    """Create an empty table with the spec's declared types under ``root``."""
    table = VersionedTable(spark, f"{root.rstrip('/')}/{spec.name}")
    table.commit(spark.createDataFrame([], spec.schema))
    return table


def insert_select(table: VersionedTable, spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Append ``rows`` matched by position to the spec's columns and cast to their types.

    Writes the new rows only.  Returns the stored table read back.
    """
    if len(rows.columns) != len(spec.columns):
        raise ValueError(f"{spec.name} takes {len(spec.columns)} columns, got {len(rows.columns)}")
    typed = rows.select(
        *[F.col(f"`{src}`").cast(c.dtype).alias(c.name) for src, c in zip(rows.columns, spec.columns)]
    )
    table.append(typed)
    return table.current()


def describe_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns of a table with type, nullability, key role, default and extra."""
    rows = [
        (name, df.schema[name].dataType.simpleString(), "YES" if nullable else "NO", role, None, "")
        for _, _, name, _, nullable, role in spec.describe_rows()
    ]
    return df.sparkSession.createDataFrame(
        rows, "field string, type string, null string, key string, default string, extra string"
    )


def alter_column_type(table: VersionedTable, column: str, dtype: str) -> DataFrame:
    """Commit a new version of the table with one column cast to ``dtype``."""
    current = table.current()
    if current is None:
        raise FileNotFoundError(table.root)
    table.commit(current.withColumn(column, F.col(column).cast(dtype)))
    return table.current()


def surrogate_key(src: Sources) -> DataFrame:
    """Current payments numbered 1..n by arrival (last_update, then payment_id)."""
    cur = current_payments(src.payments).select("payment_id", "last_update")
    return dense_sequence(cur, ["last_update", "payment_id"], "seq").select("seq", "payment_id")


# --------------------------------------------------------------------------- relational constructs


def project_alias(src: Sources) -> DataFrame:
    """Projection that picks, renames and duplicates columns."""
    c = src.customers
    return c.select(
        c.customer_id.alias("customer_key"),
        c.customer_id,
        c.first_name.alias("given_name"),
        c.last_name,
        c.create_date.alias("created"),
    )


def derived_table(src: Sources) -> DataFrame:
    """An outer query over a derived table: month revenue from current payments."""
    inner = current_payments(src.payments).select(
        F.month("payment_date").alias("mnth"), F.col("amount").alias("amt")
    ).alias("t")
    return inner.groupBy("t.mnth").agg(F.sum("t.amt").cast(MONEY).alias("total"))


def filter_equals(src: Sources, rating: str = "PG-13") -> DataFrame:
    """Films whose rating equals a literal exactly."""
    return src.films.where(F.col("rating") == F.lit(rating)).select("film_id", "title", "rating")


def filter_in_and(src: Sources) -> DataFrame:
    """Films filtered by two IN lists joined by AND; text literals meet a numeric column."""
    durations = [F.lit(v).cast(src.films.schema["rental_duration"].dataType) for v in ("3", "5")]
    return src.films.where(
        F.col("rating").isin("PG-13", "PG") & F.col("rental_duration").isin(*durations)
    ).select("film_id", "title", "rating", "rental_duration")


#: Copy -> film.
COPY_PATH = (JoinStep("films", "i_film_id", "film_id", {"title": "title"}),)
#: Customer -> address -> city -> country.
CUSTOMER_PATH = (
    JoinStep("addresses", "c_address_id", "address_id", {"a_city_id": "city_id"}),
    JoinStep("cities", "a_city_id", "city_id", {"city": "city", "ci_country_id": "country_id"}),
    JoinStep("countries", "ci_country_id", "country_id", {"country": "country"}),
)


def join_chain(src: Sources) -> DataFrame:
    """Current payments joined along seven key steps whose key names differ.

    Copies and customers are joined to their own tables first, so a busy copy or account meets
    one large join only, which spreads its rows over several tasks.
    """
    copies = follow_path(src.inventory.select("inventory_id", F.col("film_id").alias("i_film_id")), _tables(src), COPY_PATH)
    customers = follow_path(
        src.customers.select("customer_id", F.col("address_id").alias("c_address_id")), _tables(src), CUSTOMER_PATH)
    rented = skew_safe_join(
        src.rentals.select("rental_id", "inventory_id"), copies.select("inventory_id", "title"), "inventory_id", "inner",
        "rental_id", src.rentals, bound=src.inventory)
    paid = current_payments(src.payments).join(rented, "rental_id")
    return skew_safe_join(
        paid, customers.select("customer_id", "city", "country"), "customer_id", "inner", "payment_id", src.payments,
        bound=src.customers,
    ).select("payment_id", "title", "city", "country", "amount")


def join_star(star: Star) -> DataFrame:
    """Every fact with attributes of three dimensions (no aggregation)."""
    return (
        star.facts.join(star.dates().select("date_key", "year", "month"), "date_key")
        .join(star.dim_movie.select("movie_key", "rating"), "movie_key")
        .join(star.dim_store.select("store_key", "country"), "store_key")
        .select("payment_id", "year", "month", "rating", "country", "sales_amount")
    )


def lookup_scalar(src: Sources) -> DataFrame:
    """Films with their language name looked up; no match gives null, a repeated key fails."""
    lk = Lookup("languages", "language_id", "name", on="language_id", output="language", trim_trailing=True)
    return apply_lookup(src.films.select("film_id", "language_id"), _tables(src), lk).select(
        "film_id", "language"
    )


def group_sum(src: Sources) -> DataFrame:
    """Sum of current payment amounts per staff member and month number."""
    cur = current_payments(src.payments)
    return cur.groupBy("staff_id", F.month("payment_date").alias("month")).agg(
        F.sum("amount").cast(MONEY).alias("total")
    )


def distinct_rows(src: Sources) -> DataFrame:
    """Distinct (customer, store) pairs of the rentals' copies; repeats go before the join."""
    pairs = src.rentals.select("customer_id", "inventory_id").distinct()
    copies = src.inventory.select("inventory_id", "store_id")
    df = skew_safe_join(pairs, copies, "inventory_id", "inner", "customer_id", src.rentals)
    return df.select("customer_id", "store_id").distinct()


def sort_desc(src: Sources) -> DataFrame:
    """All current payments, largest amount first (ties by payment_id)."""
    cur = current_payments(src.payments).select("payment_id", "amount")
    return cur.orderBy(F.col("amount").desc_nulls_last(), F.col("payment_id").asc())


def top_k_payments(src: Sources, k: int = 10) -> DataFrame:
    """The ``k`` largest current payments (ties by payment_id)."""
    cur = current_payments(src.payments).select("payment_id", "customer_id", "amount")
    return top_k(cur.where(F.col("amount").isNotNull()), [F.col("amount").desc(), F.col("payment_id")], k)


# --------------------------------------------------------------------------- scalar functions


def date_key_values(src: Sources) -> DataFrame:
    """Two-digit-year date key of every current payment; null without a payment date."""
    return current_payments(src.payments).select("payment_id", date_key("payment_date").alias("date_key"))


def date_of_timestamp(src: Sources) -> DataFrame:
    """Calendar date of every current payment (time of day dropped)."""
    return current_payments(src.payments).select("payment_id", F.to_date("payment_date").alias("date"))


def date_parts(src: Sources) -> DataFrame:
    """Year, quarter, month and day of every current payment."""
    d = F.col("payment_date")
    return current_payments(src.payments).select(
        "payment_id",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
    )


def week_of_year(src: Sources) -> DataFrame:
    """Sunday-based week number (0-53) of every current payment."""
    return current_payments(src.payments).select("payment_id", week_of_year_sunday("payment_date").alias("week"))


def weekend_flags(src: Sources) -> DataFrame:
    """The warehouse's weekend flag (Sunday only) of every current payment."""
    return current_payments(src.payments).select("payment_id", weekend_flag("payment_date").alias("is_weekend"))


def conditional_value(src: Sources) -> DataFrame:
    """IF(condition, a, b) on every current payment; a null condition picks b."""
    cond = F.col("amount") > 100
    return current_payments(src.payments).select(
        "payment_id", F.when(cond, F.lit("large")).otherwise(F.lit("regular")).alias("size")
    )


def load_date_stamp(src: Sources, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stores stamped with the load date in start_date and end_date."""
    return src.stores.select(
        "store_id", F.lit(as_of).alias("start_date"), F.lit(as_of).alias("end_date")
    )


# ----------------------------------------- DuckDB statements of the same results, used by the tests

_CUR = """WITH current_payments AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY last_update DESC) AS rn
    FROM payments) WHERE rn = 1
)
"""

SCAN_TABLE_SQL = "SELECT * FROM payments"
SURROGATE_KEY_SQL = _CUR + """
SELECT row_number() OVER (ORDER BY last_update, payment_id) AS seq, payment_id FROM current_payments
"""
PROJECT_ALIAS_SQL = """
SELECT customer_id AS customer_key, customer_id, first_name AS given_name, last_name,
       create_date AS created
FROM customers
"""
DERIVED_TABLE_SQL = _CUR + """
SELECT mnth, CAST(sum(amt) AS DECIMAL(38,2)) AS total
FROM (SELECT month(payment_date) AS mnth, amount AS amt FROM current_payments) t
GROUP BY mnth
"""
FILTER_EQUALS_SQL = "SELECT film_id, title, rating FROM films WHERE rating = 'PG-13'"
FILTER_IN_AND_SQL = """
SELECT film_id, title, rating, rental_duration FROM films
WHERE rating IN ('PG-13', 'PG') AND rental_duration IN ('3', '5')
"""
JOIN_CHAIN_SQL = _CUR + """
SELECT p.payment_id, f.title, ci.city, co.country, p.amount
FROM current_payments p JOIN rentals r ON r.rental_id = p.rental_id
JOIN inventory i ON i.inventory_id = r.inventory_id JOIN films f ON f.film_id = i.film_id
JOIN customers c ON c.customer_id = p.customer_id JOIN addresses a ON a.address_id = c.address_id
JOIN cities ci ON ci.city_id = a.city_id JOIN countries co ON co.country_id = ci.country_id
"""
LOOKUP_SCALAR_SQL = """
SELECT f.film_id, (SELECT rtrim(l.name) FROM languages l WHERE l.language_id = f.language_id)
         AS language
FROM films f
"""
GROUP_SUM_SQL = _CUR + """
SELECT staff_id, month(payment_date) AS month, CAST(sum(amount) AS DECIMAL(38,2)) AS total
FROM current_payments GROUP BY 1, 2
"""
DISTINCT_ROWS_SQL = """
SELECT DISTINCT r.customer_id, i.store_id FROM rentals r
JOIN inventory i ON i.inventory_id = r.inventory_id
"""
SORT_DESC_SQL = _CUR + """
SELECT payment_id, amount FROM current_payments ORDER BY amount DESC NULLS LAST, payment_id
"""
TOP_K_SQL = _CUR + """
SELECT payment_id, customer_id, amount FROM current_payments WHERE amount IS NOT NULL
ORDER BY amount DESC, payment_id LIMIT 10
"""
_DATED = _CUR + ", dated AS (SELECT * FROM current_payments)\n"
DATE_KEY_SQL = _DATED + """
SELECT payment_id, CAST(strftime(payment_date, '%y%m%d') AS INTEGER) AS date_key FROM dated
"""
DATE_OF_TIMESTAMP_SQL = _DATED + "SELECT payment_id, CAST(payment_date AS DATE) AS date FROM dated"
DATE_PARTS_SQL = _DATED + """
SELECT payment_id, year(payment_date) AS year, quarter(payment_date) AS quarter,
       month(payment_date) AS month, day(payment_date) AS day
FROM dated
"""
WEEK_OF_YEAR_SQL = _DATED + """
SELECT payment_id, CAST(strftime(payment_date, '%U') AS INTEGER) AS week FROM dated
"""
WEEKEND_FLAG_SQL = _DATED + """
SELECT payment_id, (isodow(payment_date) - 1) IN (6, 7) AS is_weekend FROM dated
"""
CONDITIONAL_VALUE_SQL = _CUR + """
SELECT payment_id, CASE WHEN amount > 100 THEN 'large' ELSE 'regular' END AS size
FROM current_payments
"""
LOAD_DATE_STAMP_SQL = """
SELECT store_id, DATE '2003-04-01' AS start_date, DATE '2003-04-01' AS end_date FROM stores
"""

JOIN_STAR_SQL = STAR_SQL + """
SELECT f.payment_id, d.year, d.month, m.rating, s.country, f.sales_amount
FROM facts f JOIN dim_date d USING (date_key) JOIN dim_movie m USING (movie_key)
JOIN dim_store s USING (store_key)
"""
INSERT_SELECT_SQL = STAR_SQL + "SELECT * FROM dim_store"
ALTER_COLUMN_TYPE_SQL = STAR_SQL + """
SELECT date_key, date, year, quarter, month, day, CAST(week AS INTEGER) AS week, is_weekend
FROM dim_date
"""
