"""A second star from the same raw tables, declared with specs: rental activity.

Where the sales star counts money, this one counts rentals: one fact row per
rental of a known copy, with the film, the copy's store and the staff member
who handed it out, the rental day, how many days the copy stayed out and
whether that exceeded the film's rental duration.  It is built entirely by
``starloom.operators.modeling`` from the declarations below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.calendar import date_key
from starloom.operators.modeling import (
    DimensionSpec,
    FactSpec,
    JoinStep,
    Lookup,
    build_star_from_spec,
)
from starloom.sources.raw import RAW_TABLES, Sources

DIM_FILM = DimensionSpec(
    name="dim_film",
    base="films",
    key="film_id",
    output_key="film_key",
    lookups=(Lookup("languages", "language_id", "name", on="language_id", output="language", trim_trailing=True),),
    columns={
        "title": "title",
        "rating": "rating",
        "rental_duration": "rental_duration",
        "length": "length",
        "language": "language",
    },
)

DIM_STORE = DimensionSpec(
    name="dim_store",
    base="stores",
    key="store_id",
    output_key="store_key",
    path=(
        JoinStep("addresses", "address_id", "address_id", {"district": "district", "city_id": "city_id"}),
        JoinStep("cities", "city_id", "city_id", {"city": "city", "country_id": "country_id"}),
        JoinStep("countries", "country_id", "country_id", {"country": "country"}),
    ),
    columns={"district": "district", "city": "city", "country": "country"},
)

DIM_STAFF = DimensionSpec(
    name="dim_staff",
    base="staff",
    key="staff_id",
    output_key="staff_key",
    columns={"first_name": "first_name", "last_name": "last_name", "home_store_id": "store_id"},
)


def fact_rentals_spec() -> FactSpec:
    """The rental fact; built on call because its measures are Spark columns."""
    return FactSpec(
        name="fact_rentals",
        base="rentals",
        path=(
            JoinStep(
                "inventory",
                "inventory_id",
                "inventory_id",
                {"copy_film_id": "film_id", "copy_store_id": "store_id"},
                spread_by="rental_id",
            ),
            JoinStep("films", "copy_film_id", "film_id", {"allowed_days": "rental_duration"}),
        ),
        foreign_keys={
            "film_key": ("dim_film", "copy_film_id"),
            "store_key": ("dim_store", "copy_store_id"),
            "staff_key": ("dim_staff", "staff_id"),
        },
        measures={
            "rental_id": "rental_id",
            "rental_date_key": date_key("rental_date", four_digit_year=True),
            "days_out": F.datediff(F.to_date("return_date"), F.to_date("rental_date")),
            "overdue": F.datediff(F.to_date("return_date"), F.to_date("rental_date")) > F.col("allowed_days"),
        },
        surrogate_key="rental_key",
        key_order=("rental_date_key", "rental_id"),
    )


def rental_activity_star(src: Sources) -> dict[str, DataFrame]:
    tables = {t: src.table(t) for t in RAW_TABLES}
    return build_star_from_spec(tables, [DIM_FILM, DIM_STORE, DIM_STAFF], fact_rentals_spec())


RENTAL_ACTIVITY_FACT_SQL = """
SELECT row_number() OVER (ORDER BY CAST(strftime(r.rental_date, '%Y%m%d') AS INTEGER), r.rental_id)
         AS rental_key,
       i.film_id AS film_key, i.store_id AS store_key, r.staff_id AS staff_key, r.rental_id,
       CAST(strftime(r.rental_date, '%Y%m%d') AS INTEGER) AS rental_date_key,
       CAST(CAST(r.return_date AS DATE) - CAST(r.rental_date AS DATE) AS INTEGER) AS days_out,
       CAST(r.return_date AS DATE) - CAST(r.rental_date AS DATE) > f.rental_duration AS overdue
FROM rentals r JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN films f ON f.film_id = i.film_id
WHERE r.staff_id IN (SELECT staff_id FROM staff)
  AND i.store_id IN (SELECT s.store_id FROM stores s JOIN addresses a ON a.address_id = s.address_id
                     JOIN cities c ON c.city_id = a.city_id JOIN countries co ON co.country_id = c.country_id)
"""
