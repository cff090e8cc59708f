"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

Every job reads the raw Parquet tables under ``base_dir`` (one file per
table, named like the table) and returns a DataFrame.  Planning a
report may count small tables, to decide on broadcasts; the rest runs when the caller acts on it.  Reports over the star build the star from the
raw tables in the same plan; a stored star can be read with
``starloom.plans.load.read_star`` and passed to the functions of
``starloom.plans.star_reports`` directly.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import building_blocks as blocks
from starloom.plans import (
    change_drivers,
    checks,
    load,
    normalized,
    reach,
    references,
    rental,
    rental_activity,
    return_times,
    sale_profiles,
    star_reports,
    store_weeks,
    unique_columns,
)
from starloom.plans import store_visits as visits
from starloom.plans.rental import DEFAULT_AS_OF, Star, build_star_frames
from starloom.sources.raw import Sources, read_sources
from starloom.sources.specs import DIM_CUSTOMER, DIM_DATE, DIM_STORE
from starloom.sources.store import VersionedTable, warehouse_root


def sources(spark: SparkSession, base_dir: str) -> Sources:
    return read_sources(spark, base_dir)


def star(spark: SparkSession, base_dir: str) -> Star:
    return build_star_frames(read_sources(spark, base_dir), DEFAULT_AS_OF)


Job = Callable[[SparkSession, str], DataFrame]


def over_star(report: Callable[[Star], DataFrame]) -> Job:
    """A report on the star as a job that builds the star from the raw tables in a folder."""
    @wraps(report)
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return report(star(spark, base_dir))

    return job


def over_sources(report: Callable[[Sources], DataFrame]) -> Job:
    """A report on the raw tables as a job that reads them from a folder."""
    @wraps(report)
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return report(sources(spark, base_dir))

    return job


# --------------------------------------------------------------------------- star tables


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return star(spark, base_dir).dim_date


def dim_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    return star(spark, base_dir).dim_customer


def dim_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    return star(spark, base_dir).dim_movie


def dim_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return star(spark, base_dir).dim_store


def fact_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return star(spark, base_dir).fact_sales()


def payment_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return star(spark, base_dir).quarantine


describe_star = over_star(star_reports.describe_star)


# --------------------------------------------------------------------------- star reports


star_detail = over_star(star_reports.star_detail)
star_revenue_cube = over_star(star_reports.star_revenue_cube)
olap_cuboid = over_star(star_reports.olap_cuboid)
olap_slice = over_star(star_reports.olap_slice)
olap_dice = over_star(star_reports.olap_dice)
olap_roll_up = over_star(star_reports.olap_roll_up)
olap_drill_down = over_star(star_reports.olap_drill_down)
rollup_month_country = over_star(star_reports.rollup_month_country)
rollup_month_country_rating = over_star(star_reports.rollup_month_country_rating)
rollup_labelled = over_star(star_reports.rollup_labelled)
grouping_sets = over_star(star_reports.grouping_sets)
full_cube = over_star(star_reports.full_cube)
rollup_null_safe = over_star(star_reports.rollup_null_safe)
rollup_time_hierarchy = over_star(star_reports.rollup_time_hierarchy)
rollup_customer_geography = over_star(star_reports.rollup_customer_geography)
active_customers_by_month = over_star(star_reports.active_customers_by_month)
approx_active_customers_by_month = over_star(star_reports.approx_active_customers_by_month)
approx_payment_quantiles = over_star(star_reports.approx_payment_quantiles)
approx_top_films = over_star(star_reports.approx_top_films)
city_share_of_country = over_star(star_reports.city_share_of_country)
customer_cohorts = over_star(star_reports.customer_cohorts)
customer_value_summary = over_star(star_reports.customer_value_summary)
median_amount_by_rating = over_star(star_reports.median_amount_by_rating)
month_over_month_growth = over_star(star_reports.month_over_month_growth)
moving_average_7d = over_star(star_reports.moving_average_7d)
revenue_by_language = over_star(star_reports.revenue_by_language)
revenue_by_store_month = over_star(star_reports.revenue_by_store_month)
revenue_by_weekend = over_star(star_reports.revenue_by_weekend)
revenue_pivot_month_by_rating = over_star(star_reports.revenue_pivot_month_by_rating)
running_revenue_by_store = over_star(star_reports.running_revenue_by_store)
top_customers_per_city = over_star(star_reports.top_customers_per_city)
top_films_per_store = over_star(star_reports.top_films_per_store)


# --------------------------------------------------------------------------- normalised tables


table_counts = over_sources(normalized.table_counts)
payment_period = over_sources(normalized.payment_period)
preview_rows = over_sources(normalized.preview_rows)
top_districts = over_sources(normalized.top_districts)
payment_film_detail = over_sources(normalized.payment_film_detail)
top_films = over_sources(normalized.top_films)
top_cities = over_sources(normalized.top_cities)
revenue_by_month = over_sources(normalized.revenue_by_month)
top_payments = over_sources(normalized.top_payments)
normalized_revenue_cube = over_sources(normalized.normalized_revenue_cube)
unlinked_payments = over_sources(normalized.unlinked_payments)


def reconcile_star(spark: SparkSession, base_dir: str) -> DataFrame:
    src = sources(spark, base_dir)
    left = normalized.normalized_revenue_cube(src)
    right = star_reports.star_revenue_cube(build_star_frames(src, DEFAULT_AS_OF))
    return normalized.reconcile_cubes(left, right, ["title", "month", "city"], "total_rev")


payment_latest_version = over_sources(normalized.payment_latest_version)
payment_duplicates_report = over_sources(normalized.payment_duplicates_report)
date_key_collisions = over_sources(normalized.date_key_collisions)
payment_rental_customer_mismatch = over_sources(normalized.payment_rental_customer_mismatch)
late_arrivals_by_month = over_sources(normalized.late_arrivals_by_month)
films_never_rented = over_sources(normalized.films_never_rented)
customers_without_payments = over_sources(normalized.customers_without_payments)
inventory_utilization = over_sources(normalized.inventory_utilization)


# --------------------------------------------------------------------------- checks and profiles


check_primary_key = over_sources(checks.check_primary_key)
check_not_null = over_sources(checks.check_not_null)
check_foreign_keys = over_sources(checks.check_foreign_keys)
check_column_domains = over_star(checks.check_column_domains)
profile_columns = over_sources(checks.profile_sources)


# --------------------------------------------------------------------------- loads into stored tables
# Stored tables go under the session's checkpoint folder (spark.checkpoint.dir),
# in a folder derived from the source path.

#: Cut-over between the first and the second load of the incremental jobs.
FIRST_LOAD_BEFORE = dt.datetime(2001, 1, 1)
FIRST_LOAD_AS_OF = dt.date(2001, 1, 1)


def build_star(spark: SparkSession, base_dir: str) -> DataFrame:
    root = warehouse_root(spark, "star", base_dir)
    return load.build_star(spark, sources(spark, base_dir), root, DEFAULT_AS_OF)


def reload_table(spark: SparkSession, base_dir: str) -> DataFrame:
    src = sources(spark, base_dir)
    root = warehouse_root(spark, "reload", base_dir)
    table = VersionedTable(spark, f"{root}/dim_store")
    fresh = rental.dim_store(src.stores, src.addresses, src.cities, src.countries, src.staff, DEFAULT_AS_OF)
    table.commit(DIM_STORE.conform(fresh))
    stored = load.reload_table(table, fresh, DIM_STORE)
    return stored.select("store_key", "store_id", "city", "country", "start_date")


def incremental_fact_load(spark: SparkSession, base_dir: str) -> DataFrame:
    src = sources(spark, base_dir)
    root = warehouse_root(spark, "incremental", base_dir)
    load.incremental_fact_load(spark, src, root, arrived_before=FIRST_LOAD_BEFORE)
    stored = load.incremental_fact_load(spark, src, root)
    return stored.select(
        "payment_id", "sales_key", "date_key", "customer_key", "movie_key", "store_key", "sales_amount"
    )


def dim_customer_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    src = sources(spark, base_dir)
    root = warehouse_root(spark, "customer-upsert", base_dir)
    load.customer_upsert(spark, src, root, None, FIRST_LOAD_BEFORE, FIRST_LOAD_AS_OF)
    stored = load.customer_upsert(spark, src, root, FIRST_LOAD_BEFORE, None, DEFAULT_AS_OF)
    return stored.select(
        "customer_key", "first_name", "last_name", "email", "city", "country", "active",
        "start_date", "end_date",
    )


BUILD_STAR_SQL = rental.STAR_SQL + """
SELECT 'dim_date' AS table_name, count(*) AS rows FROM dim_date
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_movie', count(*) FROM dim_movie
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'fact_sales', count(*) FROM facts
"""

RELOAD_TABLE_SQL = rental.STAR_SQL + "SELECT store_key, store_id, city, country, start_date FROM dim_store"

DIM_CUSTOMER_UPSERT_SQL = rental.STAR_SQL + """
SELECT d.customer_key, d.first_name, d.last_name, d.email, d.city, d.country, d.active,
       CASE WHEN c.last_update < TIMESTAMP '2001-01-01' THEN DATE '2001-01-01'
            ELSE DATE '2003-04-01' END AS start_date,
       CASE WHEN c.last_update < TIMESTAMP '2001-01-01' THEN DATE '2001-01-01'
            ELSE DATE '2003-04-01' END AS end_date
FROM dim_customer d JOIN customers c ON c.customer_id = d.customer_id
"""


olap_cube_api = over_star(star_reports.cube_report)


def star_from_spec(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rental-activity fact, built from declared specs (see ``rental_activity``)."""
    return rental_activity.rental_activity_star(sources(spark, base_dir))["fact_rentals"]



# --------------------------------------------------------------------------- building blocks


scan_table = over_sources(blocks.scan_table)


def insert_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create an empty typed store table, then append the built stores by position."""
    src = sources(spark, base_dir)
    root = warehouse_root(spark, f"insert-{uuid.uuid4().hex[:8]}", base_dir)
    table = blocks.create_table(spark, DIM_STORE, root)
    rows = rental.dim_store(src.stores, src.addresses, src.cities, src.countries, src.staff, DEFAULT_AS_OF)
    return blocks.insert_select(table, DIM_STORE, rows.toDF(*[f"c{i}" for i in range(len(rows.columns))]))


def describe_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return blocks.describe_table(star(spark, base_dir).dim_customer, DIM_CUSTOMER)


def alter_column_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the date dimension, then widen its week column to int."""
    root = warehouse_root(spark, f"alter-{uuid.uuid4().hex[:8]}", base_dir)
    table = VersionedTable(spark, f"{root}/dim_date")
    table.commit(star(spark, base_dir).dim_date)
    return blocks.alter_column_type(table, "week", "int")


surrogate_key = over_sources(blocks.surrogate_key)
project_alias = over_sources(blocks.project_alias)
derived_table = over_sources(blocks.derived_table)
filter_equals = over_sources(blocks.filter_equals)
filter_in_and = over_sources(blocks.filter_in_and)
join_chain = over_sources(blocks.join_chain)
join_star = over_star(blocks.join_star)
lookup_scalar = over_sources(blocks.lookup_scalar)
group_sum = over_sources(blocks.group_sum)
distinct_rows = over_sources(blocks.distinct_rows)
sort_desc = over_sources(blocks.sort_desc)
top_k = over_sources(blocks.top_k_payments)
date_key = over_sources(blocks.date_key_values)
date_of_timestamp = over_sources(blocks.date_of_timestamp)
date_parts = over_sources(blocks.date_parts)
week_of_year = over_sources(blocks.week_of_year)
weekend_flag = over_sources(blocks.weekend_flags)
conditional_value = over_sources(blocks.conditional_value)
load_date_stamp = over_sources(blocks.load_date_stamp)


DESCRIBE_TABLE_SQL = "SELECT * FROM (VALUES\n" + ",\n".join(
    f"('{name}', '{dtype}', '{'YES' if nullable else 'NO'}', '{role}', NULL, '')"
    for _, _, name, dtype, nullable, role in DIM_CUSTOMER.describe_rows()
) + "\n) AS t(field, type, \"null\", key, \"default\", extra)"


customer_film_affinity = over_sources(normalized.customer_film_affinity)
late_returns_by_store = over_sources(normalized.late_returns_by_store)
store_utilization_by_month = over_sources(normalized.store_utilization_by_month)
rental_duration_by_rating = over_sources(normalized.rental_duration_by_rating)
revenue_per_copy_by_film = over_sources(normalized.revenue_per_copy_by_film)
film_demand_by_store = over_sources(normalized.film_demand_by_store)


def overdue_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalized.overdue_customers(sources(spark, base_dir), DEFAULT_AS_OF)


staff_revenue_by_month = over_sources(normalized.staff_revenue_by_month)


# --------------------------------------------------------------------------- exploring the data


customer_reach_cube = over_star(reach.customer_reach_cube)
frequent_sale_profiles = over_star(sale_profiles.frequent_sale_profiles)
find_references = over_sources(references.raw_references)
rental_return_curve = over_sources(return_times.rental_return_curve)
revenue_change_drivers = over_star(change_drivers.revenue_change_drivers)
store_level_shifts = over_star(store_weeks.store_level_shifts)
forecast_store_revenue = over_star(store_weeks.forecast_store_revenue)
find_unique_columns = over_sources(unique_columns.raw_unique_columns)
store_visits = over_sources(visits.store_visits)
