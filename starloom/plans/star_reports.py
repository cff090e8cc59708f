"""Reports answered from the star: OLAP cuboids, subtotals and analytics.

Every function takes a ``Star`` (lazy or read from storage) and returns a
lazy DataFrame.  The measure is ``sales_amount``; revenue is summed exactly
in decimal and returned as ``decimal(38,2)``.

Scale notes.  The fact is the only large input.  The date dimension is
bounded (a hundred years) and is broadcast; the movie, store and customer
dimensions are broadcast only when a bounded row count shows they fit
(``Star.movies``/``stores``/``customers``), otherwise they take shuffle
joins.  One account (walk-in sales) can hold a large share of the facts, so
reports that need customer attributes aggregate the facts by customer
first and join the much smaller result.  Windows run only on aggregated
rows, partitioned by a report key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.calendar import month_index, month_start
from starloom.operators.cube import Cube, Dimension, Measure, change_level
from starloom.operators.ranking import top_k_per_group
from starloom.operators.stats import heavy_hitters, median_of_counts
from starloom.plans.rental import DATE_BOUND, DEFAULT_AS_OF, STAR_SQL, Star
from starloom.sources.specs import FACT_SALES, STAR_SPECS

MONEY = "decimal(38,2)"

#: Attributes of the base cuboid: day of month, film rating, store city.
BASE_CUBOID = ["date.day", "movie.rating", "store.city"]

#: Dice of the base cuboid: two ratings and three days of month.
DICE_RATINGS = ("PG-13", "PG")
DICE_DAYS = (1, 15, 30)

#: The five ratings of the pivot grid and their column names.
RATING_COLUMNS = (("G", "g"), ("PG", "pg"), ("PG-13", "pg_13"), ("R", "r"), ("NC-17", "nc_17"))

#: Labels of the subtotal rows of the labelled month-by-country rollup.
SUBTOTAL_MONTH_LABEL = "Sub-total"
SUBTOTAL_COUNTRY_LABEL = "total_month_wise"
UNKNOWN_LABEL = "(unknown)"


def rental_cube(star: Star) -> Cube:
    """The star as a cube with date, movie, store and customer dimensions."""
    return Cube(
        fact=star.facts,
        dimensions=(
            Dimension("date", star.dim_date, "date_key", "date_key", size_bound=DATE_BOUND),
            Dimension(
                "movie", star.dim_movie, "movie_key", "movie_key", broadcast_when_small=True,
                row_bound=star.row_bound("dim_movie"),
            ),
            Dimension(
                "store", star.dim_store, "store_key", "store_key", broadcast_when_small=True,
                row_bound=star.row_bound("dim_store"),
            ),
            Dimension(
                "customer", star.dim_customer, "customer_key", "customer_key", broadcast_when_small=True,
                row_bound=star.row_bound("dim_customer"), sum_first=True,
            ),
        ),
        measures=(
            Measure("revenue", "sum", "sales_amount", cast=MONEY),
            Measure("facts", "count", cast="bigint"),
            Measure("customers", "count_distinct", "customer_key", cast="bigint"),
        ),
    )


def _facts_with_dates(star: Star, *cols: str) -> DataFrame:
    """Facts joined to the (broadcast) date dimension's ``cols``."""
    return star.facts.join(star.dates().select("date_key", *cols), "date_key")


def _desc_revenue(df: DataFrame, *ties: str) -> DataFrame:
    return df.orderBy(F.col("revenue").desc(), *[F.col(t).asc() for t in ties])


# --------------------------------------------------------------------------- looks at the star


def star_detail(star: Star, n: int = 25) -> DataFrame:
    """Any ``n`` fact rows with title, month and the customer's city."""
    df = (
        _facts_with_dates(star, "month")
        .join(star.movies("title"), "movie_key")
        .join(star.customers("city"), "customer_key")
    )
    return df.select("title", "month", "city", "sales_amount").limit(n)


def star_revenue_cube(star: Star) -> DataFrame:
    """Revenue by title, month (1-12) and customer city, highest first.

    Facts are first summed per (customer, movie, month); only that result is
    joined to the customer dimension, so a customer with a huge share of the
    sales never concentrates the join in one task.
    """
    per_customer = (
        _facts_with_dates(star, "month")
        .groupBy("customer_key", "movie_key", "month")
        .agg(F.sum("sales_amount").alias("rev"))
    )
    df = per_customer.join(star.movies("title"), "movie_key").join(
        star.customers("city"), "customer_key"
    )
    out = df.groupBy("title", "month", "city").agg(F.sum("rev").cast(MONEY).alias("total_rev"))
    return out.orderBy(F.col("total_rev").desc(), "title", "month", "city")


# --------------------------------------------------------------------------- cuboid, slice, dice, roll-up, drill-down


def olap_cuboid(star: Star) -> DataFrame:
    """Base cuboid: revenue by day of month, rating and store city."""
    out = rental_cube(star).query(BASE_CUBOID, ["revenue"])
    return _desc_revenue(out, "day", "rating", "city")


def olap_slice(star: Star, rating: str = "PG-13") -> DataFrame:
    """The base cuboid restricted to one rating (compared exactly)."""
    out = rental_cube(star).slice("movie.rating", rating).query(BASE_CUBOID, ["revenue"])
    return _desc_revenue(out, "day", "rating", "city")


def first_store_city(star: Star) -> DataFrame:
    """One-row table: the city of the store with the smallest store_id."""
    return star.dim_store.agg(F.min_by("city", "store_id").alias("city"))


def olap_dice(
    star: Star,
    ratings: tuple[str, ...] = DICE_RATINGS,
    days: tuple[int, ...] = DICE_DAYS,
    city: str | DataFrame | None = None,
) -> DataFrame:
    """Base cuboid restricted to sets of ratings and days and one store city.

    ``city`` defaults to the city of the store with the smallest id; it is
    found by a one-row aggregate and limits the store dimension before the facts are joined to it.
    """
    selections = {"movie.rating": list(ratings), "date.day": list(days)}
    if isinstance(city, str):
        selections["store.city"] = [city]
    else:
        chosen = first_store_city(star) if city is None else city
        star = replace(star, dim_store=star.dim_store.join(F.broadcast(chosen.select("city")), "city", "left_semi"))
    return _desc_revenue(rental_cube(star).dice(selections).query(BASE_CUBOID, ["revenue"]), "day", "rating", "city")


def olap_roll_up(star: Star) -> DataFrame:
    """Base cuboid rolled up from store city to store country (no subtotal rows)."""
    by = change_level(BASE_CUBOID, "store.city", "store.country")
    return _desc_revenue(rental_cube(star).query(by, ["revenue"]), "day", "rating", "country")


def olap_drill_down(star: Star) -> DataFrame:
    """Base cuboid drilled down from store city to store district, from the facts."""
    by = change_level(BASE_CUBOID, "store.city", "store.district")
    return _desc_revenue(rental_cube(star).query(by, ["revenue"]), "day", "rating", "district")


# --------------------------------------------------------------------------- subtotals


def rollup_month_country(star: Star) -> DataFrame:
    """Rollup of revenue over (month, store country)."""
    return rental_cube(star).query(["date.month", "store.country"], ["revenue"], subtotals="rollup")


def rollup_month_country_rating(star: Star) -> DataFrame:
    """Rollup over month, then store country, then rating; columns month, rating, country."""
    out = rental_cube(star).query(
        ["date.month", "store.country", "movie.rating"], ["revenue"], subtotals="rollup"
    )
    return out.select("month", "rating", "country", "revenue")


def rollup_labelled(star: Star) -> DataFrame:
    """Month-by-country rollup with subtotal rows labelled.

    Labels are chosen by ``grouping()``, so a real null value would stay
    null.  The labelled columns are built under temporary names and renamed
    afterwards (``Month`` beside ``month`` would be ambiguous).
    """
    base = (
        _facts_with_dates(star, "month")
        .join(star.stores("country"), "store_key")
        .groupBy("month", "country")
        .agg(F.sum("sales_amount").alias("rev"))
    )
    out = base.rollup("month", "country").agg(
        F.when(F.grouping("month") == 1, F.lit(SUBTOTAL_MONTH_LABEL))
        .otherwise(F.col("month").cast("string"))
        .alias("_month_label"),
        F.when(F.grouping("country") == 1, F.lit(SUBTOTAL_COUNTRY_LABEL))
        .otherwise(F.col("country"))
        .alias("_country_label"),
        F.sum("rev").cast(MONEY).alias("revenue"),
    )
    return out.select(
        F.col("_month_label").alias("Month"), F.col("_country_label").alias("Country"), "revenue"
    )


def grouping_sets(star: Star) -> DataFrame:
    """Revenue for the grand total, per store country and per month, in one result."""
    return rental_cube(star).query(
        ["date.month", "store.country"],
        ["revenue"],
        subtotals=[[], ["store.country"], ["date.month"]],
        grouping_id="grouping_id",
    )


def full_cube(star: Star) -> DataFrame:
    """All four groupings of (month, store country)."""
    return rental_cube(star).query(
        ["date.month", "store.country"], ["revenue"], subtotals="cube", grouping_id="grouping_id"
    )


def rollup_null_safe(star: Star, unknown: str = UNKNOWN_LABEL) -> DataFrame:
    """Rollup by language and original language, a missing original language labelled first."""
    movies = star.dim_movie.select(
        "movie_key", "language", F.coalesce("original_language", F.lit(unknown)).alias("original_language")
    )
    cube = replace_dimension(rental_cube(star), "movie", movies)
    return cube.query(["movie.language", "movie.original_language"], ["revenue"], subtotals="rollup")


def replace_dimension(cube: Cube, name: str, table: DataFrame) -> Cube:
    """The same cube with one dimension table swapped (for example relabelled)."""
    dims = tuple(replace(d, table=table) if d.name == name else d for d in cube.dimensions)
    return replace(cube, dimensions=dims)


def rollup_time_hierarchy(star: Star) -> DataFrame:
    """Revenue and fact counts rolled up along year, quarter, month."""
    return rental_cube(star).query(
        ["date.year", "date.quarter", "date.month"], ["revenue", "facts"], subtotals="rollup"
    )


def rollup_customer_geography(star: Star) -> DataFrame:
    """Revenue and distinct customers rolled up along customer country, city, district.

    Facts are summed per customer before the join with the customer
    dimension; the distinct count then runs on one row per customer.
    """
    per_customer = star.facts.groupBy("customer_key").agg(F.sum("sales_amount").alias("rev"))
    df = per_customer.join(
        star.customers("country", "city", "district"), "customer_key"
    )
    out = df.rollup("country", "city", "district").agg(
        F.sum("rev").cast(MONEY).alias("revenue"),
        F.count_distinct("customer_key").cast("bigint").alias("customers"),
    )
    return out


# --------------------------------------------------------------------------- analytics


def active_customers_by_month(star: Star) -> DataFrame:
    """Exact distinct customers and films, facts and revenue per calendar month."""
    df = _facts_with_dates(star, "date").withColumn("month", month_start("date"))
    return df.groupBy("month").agg(
        F.count_distinct("customer_key").alias("customers"),
        F.count_distinct("movie_key").alias("films"),
        F.count(F.lit(1)).alias("facts"),
        F.sum("sales_amount").cast(MONEY).alias("revenue"),
    )


def approx_active_customers_by_month(star: Star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (relative error ~rsd)."""
    df = _facts_with_dates(star, "date").withColumn("month", month_start("date"))
    return df.groupBy("month").agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("customers_estimate"),
        F.count(F.lit(1)).alias("facts"),
    )


def approx_payment_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quartiles and 90th percentile of sales_amount per rating.

    Rank error is at most n / accuracy, and every result is an actual value.
    """
    df = star.facts.join(star.movies("rating"), "movie_key")
    q = F.percentile_approx("sales_amount", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = df.groupBy("rating").agg(F.count(F.lit(1)).alias("facts"), q.alias("_q"))
    return out.select(
        "rating",
        "facts",
        *[F.col("_q")[i].cast("decimal(5,2)").alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])],
    )


def _ratio(part: Column, of: Column) -> Column:
    """``part / of`` in double precision; a division of decimals would be cut to six places."""
    return part.cast("double") / of.cast("double")


def approx_top_films(star: Star, support: float = 0.005) -> DataFrame:
    """Films sold most often, found with a bounded-memory heavy-hitter summary."""
    hh = heavy_hitters(star.facts, "movie_key", support=support)
    return hh.join(star.movies("title"), "movie_key").select(
        "movie_key", "title", F.col("estimate").alias("sales_estimate")
    )


def city_share_of_country(star: Star) -> DataFrame:
    """Store city revenue, its share of the country and its rank in the country."""
    df = star.facts.join(star.stores("country", "city"), "store_key")
    cities = df.groupBy("country", "city").agg(F.sum("sales_amount").cast(MONEY).alias("revenue"))
    by_country = Window.partitionBy("country")
    total = F.sum("revenue").over(by_country)
    return cities.select(
        "country",
        "city",
        "revenue",
        F.when(total != 0, _ratio(F.col("revenue"), total)).alias("share"),
        F.rank().over(by_country.orderBy(F.col("revenue").desc())).cast("int").alias("rank_in_country"),
    )


def customer_cohorts(star: Star) -> DataFrame:
    """Customers by month of first purchase, counted in each later month they buy.

    Facts are first reduced to one row per (customer, month); the cohort is
    then a window over each customer's months, which holds at most a few
    hundred rows even for the busiest account.
    """
    monthly = (
        _facts_with_dates(star, "date")
        .groupBy("customer_key", month_start("date").alias("month"))
        .agg(F.sum("sales_amount").alias("rev"))
    )
    cohort = F.min("month").over(Window.partitionBy("customer_key"))
    df = monthly.withColumn("cohort", cohort).withColumn(
        "months_since", F.months_between("month", "cohort").cast("int")
    )
    cells = df.groupBy("cohort", "months_since").agg(
        F.count_distinct("customer_key").alias("customers"), F.sum("rev").cast(MONEY).alias("revenue")
    )
    sizes = df.where(F.col("months_since") == 0).groupBy("cohort").agg(
        F.count_distinct("customer_key").alias("cohort_size")
    )
    return cells.join(sizes, "cohort").select(
        "cohort", "months_since", "cohort_size", "customers", "revenue"
    )


def customer_value_summary(star: Star, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: first and last purchase, purchases, revenue, recency and active flag."""
    per = (
        _facts_with_dates(star, "date")
        .groupBy("customer_key")
        .agg(
            F.min("date").alias("first_purchase"),
            F.max("date").alias("last_purchase"),
            F.count(F.lit(1)).alias("purchases"),
            F.sum("sales_amount").cast(MONEY).alias("revenue"),
        )
    )
    return per.join(star.customers("active"), "customer_key").select(
        "customer_key",
        "first_purchase",
        "last_purchase",
        "purchases",
        "revenue",
        F.datediff(F.lit(as_of), F.col("last_purchase")).cast("int").alias("recency_days"),
        "active",
    )


def median_amount_by_rating(star: Star) -> DataFrame:
    """Exact median and mean sales_amount per rating."""
    counts = (
        star.facts.groupBy("movie_key", "sales_amount").agg(F.count("*").alias("n"))
        .join(star.movies("rating"), "movie_key")
        .groupBy("rating", "sales_amount").agg(F.sum("n").alias("n"))
    )
    revenue = F.sum(F.col("sales_amount") * F.col("n")).cast("double")
    return median_of_counts(
        counts, ["rating"], "sales_amount", "n", F.sum("n").alias("facts"), (revenue / F.sum("n")).alias("mean")
    ).select("rating", "facts", F.col("median").cast("double"), "mean")


def month_over_month_growth(star: Star) -> DataFrame:
    """Monthly revenue per store country with the previous calendar month and growth."""
    df = _facts_with_dates(star, "date").join(
        star.stores("country"), "store_key"
    )
    monthly = df.groupBy("country", month_start("date").alias("month")).agg(
        F.sum("sales_amount").cast(MONEY).alias("revenue")
    )
    # A range frame of exactly one month back: a missing month gives null.
    prev = Window.partitionBy("country").orderBy(month_index("month")).rangeBetween(-1, -1)
    out = monthly.withColumn("prev_revenue", F.sum("revenue").over(prev).cast(MONEY))
    growth = F.when(
        F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), F.lit(None)
    ).otherwise(_ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")))
    return out.select("country", "month", "revenue", "prev_revenue", growth.cast("double").alias("growth"))


def moving_average_7d(star: Star) -> DataFrame:
    """Seven-day moving average of daily revenue per store country (missing days are 0)."""
    df = _facts_with_dates(star, "date").join(
        star.stores("country"), "store_key"
    )
    daily = df.groupBy("country", "date").agg(F.sum("sales_amount").cast(MONEY).alias("revenue"))
    week = Window.partitionBy("country").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return daily.select(
        "country", "date", "revenue", _ratio(F.sum("revenue").over(week), F.lit(7)).alias("avg_7d")
    )


def revenue_by_language(star: Star) -> DataFrame:
    """Revenue, films sold and share of total per film language, highest first."""
    df = star.facts.join(star.movies("language"), "movie_key")
    langs = df.groupBy("language").agg(
        F.sum("sales_amount").cast(MONEY).alias("revenue"),
        F.count_distinct("movie_key").alias("films"),
    )
    # The grand total is an uncorrelated scalar subquery over the per-language rows.
    total = langs.agg(F.sum("revenue")).scalar()
    out = langs.select(
        "language",
        "revenue",
        "films",
        F.when(total != 0, _ratio(F.col("revenue"), total)).alias("share"),
    )
    return out.orderBy(F.col("revenue").desc(), "language")


def revenue_by_store_month(star: Star) -> DataFrame:
    """Revenue, sales and distinct customers per store and calendar month."""
    df = _facts_with_dates(star, "date")
    per = df.groupBy("store_key", month_start("date").alias("month")).agg(
        F.sum("sales_amount").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("sales"),
        F.count_distinct("customer_key").alias("customers"),
    )
    return per.join(star.stores("city", "country"), "store_key").select(
        "store_key", "month", "city", "country", "revenue", "sales", "customers"
    )


def revenue_by_weekend(star: Star) -> DataFrame:
    """Revenue on weekend days against other days, by the date dimension's flag."""
    df = _facts_with_dates(star, "date", "is_weekend")
    out = df.groupBy("is_weekend").agg(
        F.count_distinct("date").alias("days"),
        F.count(F.lit(1)).alias("facts"),
        F.sum("sales_amount").cast(MONEY).alias("revenue"),
    )
    return out.withColumn("per_day", _ratio(F.col("revenue"), F.col("days")))


def revenue_pivot_month_by_rating(star: Star) -> DataFrame:
    """Monthly revenue with one column per rating, plus the month total."""
    df = _facts_with_dates(star, "date").join(
        star.movies("rating"), "movie_key"
    )
    zero = F.lit(0).cast("decimal(5,2)")
    cols = [
        F.sum(F.when(F.col("rating") == r, F.col("sales_amount")).otherwise(zero)).cast(MONEY).alias(name)
        for r, name in RATING_COLUMNS
    ]
    out = df.groupBy(month_start("date").alias("month")).agg(
        *cols, F.sum("sales_amount").cast(MONEY).alias("total")
    )
    return out.orderBy("month")


def running_revenue_by_store(star: Star) -> DataFrame:
    """Daily revenue per store with its running total by calendar date."""
    daily = (
        _facts_with_dates(star, "date")
        .groupBy("store_key", "date")
        .agg(F.sum("sales_amount").cast(MONEY).alias("revenue"))
    )
    upto = Window.partitionBy("store_key").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_revenue", F.sum("revenue").over(upto).cast(MONEY))


def top_customers_per_city(star: Star, k: int = 5) -> DataFrame:
    """The k biggest-spending customers of each (country, city) of the customer dimension."""
    per = star.facts.groupBy("customer_key").agg(F.sum("sales_amount").cast(MONEY).alias("revenue"))
    df = per.join(star.customers("country", "city"), "customer_key")
    top = top_k_per_group(
        df,
        ["country", "city"],
        [F.col("revenue").desc(), F.col("customer_key").asc()],
        k,
        salt_by="customer_key",
    )
    return top.select("country", "city", "rank", "customer_key", "revenue")


def top_films_per_store(star: Star, k: int = 3) -> DataFrame:
    """The k highest-grossing films of each store, ties broken by movie_key."""
    per = star.facts.groupBy("store_key", "movie_key").agg(
        F.sum("sales_amount").cast(MONEY).alias("revenue")
    )
    top = top_k_per_group(
        per, ["store_key"], [F.col("revenue").desc(), F.col("movie_key").asc()], k, salt_by="movie_key"
    )
    return top.join(star.movies("title"), "movie_key").select(
        "store_key", "rank", "movie_key", "title", "revenue"
    )


def describe_star(star: Star) -> DataFrame:
    """Catalogue of the five star tables: position, type, nullability and key role.

    Types are read from the built tables' schemas; nullability and key roles
    come from the table specs, which the load enforces.
    """
    spark = star.facts.sparkSession
    frames = {
        "dim_date": star.dim_date,
        "dim_customer": star.dim_customer,
        "dim_movie": star.dim_movie,
        "dim_store": star.dim_store,
        # The key column's type is the spec's; numbering is not needed to describe it.
        "fact_sales": FACT_SALES.conform(star.facts.withColumn("sales_key", F.lit(None))),
    }
    rows = []
    for spec in STAR_SPECS:
        schema = frames[spec.name].schema
        for table, pos, name, _, nullable, role in spec.describe_rows():
            rows.append((table, pos, name, schema[name].dataType.simpleString(), nullable, role))
    return spark.createDataFrame(
        rows,
        "table_name string, position int, field string, type string, nullable boolean, key string",
    )


# ----------------------------------------- DuckDB statements of the same results, used by the tests

_FACTS_JOINED = """
fj AS (
  SELECT f.*, d.date, d.year, d.quarter, d.month, d.day, d.is_weekend,
         m.title, m.rating, m.language, m.original_language,
         s.city AS store_city, s.country AS store_country, s.district AS store_district
  FROM facts f JOIN dim_date d USING (date_key) JOIN dim_movie m USING (movie_key)
  JOIN dim_store s USING (store_key)
)
"""
STAR_JOINED_SQL = STAR_SQL.rstrip() + ",\n" + _FACTS_JOINED

STAR_REVENUE_CUBE_SQL = STAR_SQL + """
SELECT m.title, d.month, c.city, CAST(sum(f.sales_amount) AS DECIMAL(38,2)) AS total_rev
FROM facts f JOIN dim_date d USING (date_key) JOIN dim_movie m USING (movie_key)
JOIN dim_customer c USING (customer_key)
GROUP BY m.title, d.month, c.city ORDER BY total_rev DESC
"""

OLAP_CUBOID_SQL = STAR_JOINED_SQL + """
SELECT day, rating, store_city AS city, sum(sales_amount) AS revenue
FROM fj GROUP BY day, rating, store_city ORDER BY revenue DESC
"""

OLAP_SLICE_SQL = STAR_JOINED_SQL + """
SELECT day, rating, store_city AS city, sum(sales_amount) AS revenue
FROM fj WHERE rating = 'PG-13' GROUP BY day, rating, store_city ORDER BY revenue DESC
"""

OLAP_DICE_SQL = STAR_JOINED_SQL + """
SELECT day, rating, store_city AS city, sum(sales_amount) AS revenue
FROM fj WHERE rating IN ('PG-13', 'PG') AND day IN (1, 15, 30)
  AND store_city = (SELECT city FROM dim_store ORDER BY store_id LIMIT 1)
GROUP BY day, rating, store_city ORDER BY revenue DESC
"""

OLAP_ROLL_UP_SQL = STAR_JOINED_SQL + """
SELECT day, rating, store_country AS country, sum(sales_amount) AS revenue
FROM fj GROUP BY day, rating, store_country ORDER BY revenue DESC
"""

OLAP_DRILL_DOWN_SQL = STAR_JOINED_SQL + """
SELECT day, rating, store_district AS district, sum(sales_amount) AS revenue
FROM fj GROUP BY day, rating, store_district ORDER BY revenue DESC
"""

ROLLUP_MONTH_COUNTRY_SQL = STAR_JOINED_SQL + """
SELECT month, store_country AS country, sum(sales_amount) AS revenue
FROM fj GROUP BY ROLLUP (month, store_country)
"""

ROLLUP_MONTH_COUNTRY_RATING_SQL = STAR_JOINED_SQL + """
SELECT month, rating, store_country AS country, sum(sales_amount) AS revenue
FROM fj GROUP BY ROLLUP (month, store_country, rating)
"""

ROLLUP_LABELLED_SQL = STAR_JOINED_SQL + """
SELECT CASE WHEN grouping(month) = 1 THEN 'Sub-total' ELSE CAST(month AS VARCHAR) END AS "Month",
       CASE WHEN grouping(store_country) = 1 THEN 'total_month_wise' ELSE store_country END
         AS "Country",
       sum(sales_amount) AS revenue
FROM fj GROUP BY ROLLUP (month, store_country)
"""

GROUPING_SETS_SQL = STAR_JOINED_SQL + """
SELECT month, store_country AS country, sum(sales_amount) AS revenue,
       CAST(grouping(month, store_country) AS INTEGER) AS grouping_id
FROM fj GROUP BY GROUPING SETS ((), (store_country), (month))
"""

FULL_CUBE_SQL = STAR_JOINED_SQL + """
SELECT month, store_country AS country, sum(sales_amount) AS revenue,
       CAST(grouping(month, store_country) AS INTEGER) AS grouping_id
FROM fj GROUP BY CUBE (month, store_country)
"""

ROLLUP_NULL_SAFE_SQL = STAR_JOINED_SQL + """
SELECT language, coalesce(original_language, '(unknown)') AS original_language,
       sum(sales_amount) AS revenue
FROM fj GROUP BY ROLLUP (language, coalesce(original_language, '(unknown)'))
"""

ROLLUP_TIME_HIERARCHY_SQL = STAR_JOINED_SQL + """
SELECT year, quarter, month, sum(sales_amount) AS revenue, count(*) AS facts
FROM fj GROUP BY ROLLUP (year, quarter, month)
"""

ROLLUP_CUSTOMER_GEOGRAPHY_SQL = STAR_SQL + """
SELECT c.country, c.city, c.district, sum(f.sales_amount) AS revenue,
       count(DISTINCT f.customer_key) AS customers
FROM facts f JOIN dim_customer c USING (customer_key)
GROUP BY ROLLUP (c.country, c.city, c.district)
"""

ACTIVE_CUSTOMERS_BY_MONTH_SQL = STAR_JOINED_SQL + """
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       count(DISTINCT customer_key) AS customers, count(DISTINCT movie_key) AS films,
       count(*) AS facts, sum(sales_amount) AS revenue
FROM fj GROUP BY 1
"""

CITY_SHARE_OF_COUNTRY_SQL = STAR_JOINED_SQL + """
SELECT country, city, revenue,
       CAST(CASE WHEN sum(revenue) OVER (PARTITION BY country) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY country) AS DOUBLE) END AS DOUBLE) AS share,
       CAST(rank() OVER (PARTITION BY country ORDER BY revenue DESC) AS INTEGER)
         AS rank_in_country
FROM (SELECT store_country AS country, store_city AS city, sum(sales_amount) AS revenue
      FROM fj GROUP BY 1, 2)
"""

CUSTOMER_COHORTS_SQL = STAR_JOINED_SQL + """,
cm AS (
  SELECT customer_key, CAST(date_trunc('month', date) AS DATE) AS month, sales_amount FROM fj
),
co AS (SELECT customer_key, min(month) AS cohort FROM cm GROUP BY 1)
SELECT co.cohort,
       CAST(date_diff('month', co.cohort, cm.month) AS INTEGER) AS months_since,
       (SELECT count(*) FROM co c2 WHERE c2.cohort = co.cohort) AS cohort_size,
       count(DISTINCT cm.customer_key) AS customers, sum(cm.sales_amount) AS revenue
FROM cm JOIN co USING (customer_key) GROUP BY 1, 2
"""

CUSTOMER_VALUE_SUMMARY_SQL = STAR_JOINED_SQL + """
SELECT customer_key, min(date) AS first_purchase, max(date) AS last_purchase,
       count(*) AS purchases, sum(sales_amount) AS revenue,
       CAST(DATE '2003-04-01' - max(date) AS INTEGER) AS recency_days,
       any_value(c.active) AS active
FROM fj JOIN dim_customer c USING (customer_key) GROUP BY customer_key
"""

MEDIAN_AMOUNT_BY_RATING_SQL = STAR_JOINED_SQL + """
SELECT rating, count(*) AS facts, CAST(median(sales_amount) AS DOUBLE) AS median,
       CAST(avg(sales_amount) AS DOUBLE) AS mean
FROM fj GROUP BY rating
"""

MONTH_OVER_MONTH_GROWTH_SQL = STAR_JOINED_SQL + """,
mr AS (
  SELECT store_country AS country, CAST(date_trunc('month', date) AS DATE) AS month,
         sum(sales_amount) AS revenue
  FROM fj GROUP BY 1, 2
)
SELECT a.country, a.month, a.revenue, b.revenue AS prev_revenue,
       CAST(CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS DOUBLE) AS growth
FROM mr a LEFT JOIN mr b ON b.country = a.country AND b.month = a.month - INTERVAL 1 MONTH
"""

MOVING_AVERAGE_7D_SQL = STAR_JOINED_SQL + """,
dr AS (SELECT store_country AS country, date, sum(sales_amount) AS revenue FROM fj GROUP BY 1, 2)
SELECT a.country, a.date, a.revenue,
       CAST((SELECT sum(b.revenue) FROM dr b WHERE b.country = a.country
             AND b.date BETWEEN a.date - 6 AND a.date) AS DOUBLE) / 7 AS avg_7d
FROM dr a
"""

REVENUE_BY_LANGUAGE_SQL = STAR_JOINED_SQL + """
SELECT language, sum(sales_amount) AS revenue, count(DISTINCT movie_key) AS films,
       CAST(sum(sales_amount) AS DOUBLE) / CAST(sum(sum(sales_amount)) OVER () AS DOUBLE) AS share
FROM fj GROUP BY language ORDER BY revenue DESC
"""

REVENUE_BY_STORE_MONTH_SQL = STAR_JOINED_SQL + """
SELECT store_key, CAST(date_trunc('month', date) AS DATE) AS month,
       any_value(store_city) AS city, any_value(store_country) AS country,
       sum(sales_amount) AS revenue, count(*) AS sales,
       count(DISTINCT customer_key) AS customers
FROM fj GROUP BY 1, 2
"""

REVENUE_BY_WEEKEND_SQL = STAR_JOINED_SQL + """
SELECT is_weekend, count(DISTINCT date) AS days, count(*) AS facts,
       sum(sales_amount) AS revenue,
       CAST(sum(sales_amount) AS DOUBLE) / count(DISTINCT date) AS per_day
FROM fj GROUP BY is_weekend
"""

REVENUE_PIVOT_MONTH_BY_RATING_SQL = STAR_JOINED_SQL + """
SELECT CAST(date_trunc('month', date) AS DATE) AS month,
       coalesce(sum(sales_amount) FILTER (WHERE rating = 'G'), 0) AS g,
       coalesce(sum(sales_amount) FILTER (WHERE rating = 'PG'), 0) AS pg,
       coalesce(sum(sales_amount) FILTER (WHERE rating = 'PG-13'), 0) AS pg_13,
       coalesce(sum(sales_amount) FILTER (WHERE rating = 'R'), 0) AS r,
       coalesce(sum(sales_amount) FILTER (WHERE rating = 'NC-17'), 0) AS nc_17,
       sum(sales_amount) AS total
FROM fj GROUP BY 1 ORDER BY 1
"""

RUNNING_REVENUE_BY_STORE_SQL = STAR_JOINED_SQL + """
SELECT store_key, date, revenue,
       sum(revenue) OVER (PARTITION BY store_key ORDER BY date) AS running_revenue
FROM (SELECT store_key, date, sum(sales_amount) AS revenue FROM fj GROUP BY 1, 2)
"""

TOP_CUSTOMERS_PER_CITY_SQL = STAR_SQL + """
SELECT country, city, CAST(rn AS INTEGER) AS rank, customer_key, revenue FROM (
  SELECT c.country, c.city, f.customer_key, sum(f.sales_amount) AS revenue,
         row_number() OVER (PARTITION BY c.country, c.city
                            ORDER BY sum(f.sales_amount) DESC, f.customer_key) AS rn
  FROM facts f JOIN dim_customer c USING (customer_key)
  GROUP BY c.country, c.city, f.customer_key)
WHERE rn <= 5
"""

TOP_FILMS_PER_STORE_SQL = STAR_JOINED_SQL + """
SELECT store_key, CAST(rn AS INTEGER) AS rank, movie_key, title, revenue FROM (
  SELECT store_key, movie_key, any_value(title) AS title, sum(sales_amount) AS revenue,
         row_number() OVER (PARTITION BY store_key
                            ORDER BY sum(sales_amount) DESC, movie_key) AS rn
  FROM fj GROUP BY store_key, movie_key)
WHERE rn <= 3
"""

RECONCILE_STAR_SQL = STAR_SQL + """,
lft AS (
  SELECT fi.title, CAST(month(c.payment_date) AS INTEGER) AS month, ci.city, sum(c.amount) AS v
  FROM classified c JOIN films fi ON fi.film_id = c.f_id
  JOIN customers cu ON cu.customer_id = c.customer_id
  JOIN addresses a ON a.address_id = cu.address_id JOIN cities ci ON ci.city_id = a.city_id
  WHERE c.reason IS NULL GROUP BY 1, 2, 3
),
rgt AS (
  SELECT m.title, CAST(d.month AS INTEGER) AS month, dc.city, sum(f.sales_amount) AS v
  FROM facts f JOIN dim_date d USING (date_key) JOIN dim_movie m USING (movie_key)
  JOIN dim_customer dc USING (customer_key) GROUP BY 1, 2, 3
),
cells AS (
  SELECT l.v AS lv, r.v AS rv, CASE
    WHEN r.title IS NULL AND r.month IS NULL AND r.city IS NULL THEN 'left_only'
    WHEN l.title IS NULL AND l.month IS NULL AND l.city IS NULL THEN 'right_only'
    WHEN l.v IS NOT DISTINCT FROM r.v THEN 'both_equal' ELSE 'both_different' END AS status
  FROM lft l FULL JOIN rgt r ON l.title IS NOT DISTINCT FROM r.title
    AND l.month IS NOT DISTINCT FROM r.month AND l.city IS NOT DISTINCT FROM r.city
)
SELECT status, count(*) AS cells, CAST(sum(lv) AS DECIMAL(38,2)) AS left_total,
       CAST(sum(rv) AS DECIMAL(38,2)) AS right_total
FROM cells GROUP BY status
"""


def _describe_values() -> str:
    rows = []
    for spec in STAR_SPECS:
        for table, pos, name, dtype, nullable, role in spec.describe_rows():
            rows.append(f"('{table}', {pos}, '{name}', '{dtype}', {str(nullable).lower()}, '{role}')")
    return ",\n".join(rows)


DESCRIBE_STAR_SQL = (
    "SELECT * FROM (VALUES\n"
    + _describe_values()
    + "\n) AS t(table_name, position, field, type, nullable, key)"
)


def cube_report(star: Star) -> DataFrame:
    """An example of the cube API chosen at call time.

    Revenue, facts and distinct customers by year, store country and rating
    for the ratings PG and PG-13, with rollup subtotals along that order.
    """
    cube = rental_cube(star).dice({"movie.rating": ["PG", "PG-13"]})
    return cube.query(
        ["date.year", "store.country", "movie.rating"],
        ["revenue", "facts", "customers"],
        subtotals="rollup",
        grouping_id="grouping_id",
    )


CUBE_REPORT_SQL = STAR_SQL + """
SELECT d.year, s.country, m.rating, CAST(sum(f.sales_amount) AS DECIMAL(38,2)) AS revenue,
       count(*) AS facts, count(DISTINCT f.customer_key) AS customers,
       CAST(grouping(d.year, s.country, m.rating) AS INTEGER) AS grouping_id
FROM facts f JOIN dim_date d USING (date_key) JOIN dim_movie m USING (movie_key)
JOIN dim_store s USING (store_key)
WHERE m.rating IN ('PG', 'PG-13')
GROUP BY ROLLUP (d.year, s.country, m.rating)
"""
