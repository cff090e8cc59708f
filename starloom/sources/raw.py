"""Declared schemas of the raw film-rental tables and a reader for them.

Each raw table is stored as ``<base>/<name>.parquet``.  Reading with a
declared schema (rather than inferring one) keeps types stable across files
and lets Spark prune columns before any data is decoded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ID = T.LongType()
_TS = T.TimestampNTZType()
_STR = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "countries": _schema(("country_id", _ID), ("country", _STR), ("last_update", _TS)),
    "cities": _schema(
        ("city_id", _ID), ("city", _STR), ("country_id", _ID), ("last_update", _TS)
    ),
    "languages": _schema(("language_id", _ID), ("name", _STR), ("last_update", _TS)),
    "films": _schema(
        ("film_id", _ID),
        ("title", _STR),
        ("description", _STR),
        ("release_year", T.ShortType()),
        ("language_id", _ID),
        ("original_language_id", _ID),
        ("rental_duration", T.ShortType()),
        ("rental_rate", T.DecimalType(4, 2)),
        ("length", T.ShortType()),
        ("replacement_cost", T.DecimalType(5, 2)),
        ("rating", _STR),
        ("special_features", _STR),
        ("last_update", _TS),
    ),
    "stores": _schema(
        ("store_id", _ID),
        ("manager_staff_id", _ID),
        ("address_id", _ID),
        ("last_update", _TS),
    ),
    "staff": _schema(
        ("staff_id", _ID),
        ("first_name", _STR),
        ("last_name", _STR),
        ("address_id", _ID),
        ("email", _STR),
        ("store_id", _ID),
        ("active", T.BooleanType()),
        ("username", _STR),
        ("last_update", _TS),
    ),
    "addresses": _schema(
        ("address_id", _ID),
        ("address", _STR),
        ("address2", _STR),
        ("district", _STR),
        ("city_id", _ID),
        ("postal_code", _STR),
        ("phone", _STR),
        ("last_update", _TS),
    ),
    "customers": _schema(
        ("customer_id", _ID),
        ("store_id", _ID),
        ("first_name", _STR),
        ("last_name", _STR),
        ("email", _STR),
        ("address_id", _ID),
        ("active", T.ShortType()),
        ("create_date", _TS),
        ("last_update", _TS),
    ),
    "inventory": _schema(
        ("inventory_id", _ID), ("film_id", _ID), ("store_id", _ID), ("last_update", _TS)
    ),
    "rentals": _schema(
        ("rental_id", _ID),
        ("rental_date", _TS),
        ("inventory_id", _ID),
        ("customer_id", _ID),
        ("return_date", _TS),
        ("staff_id", _ID),
        ("last_update", _TS),
    ),
    "payments": _schema(
        ("payment_id", _ID),
        ("customer_id", _ID),
        ("staff_id", _ID),
        ("rental_id", _ID),
        ("amount", T.DecimalType(5, 2)),
        ("payment_date", _TS),
        ("last_update", _TS),
    ),
}

#: The eleven raw tables in load order; the first column of each is its id.
RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Sources:
    """The eleven raw tables as lazy DataFrames."""

    countries: DataFrame
    cities: DataFrame
    languages: DataFrame
    films: DataFrame
    stores: DataFrame
    staff: DataFrame
    addresses: DataFrame
    customers: DataFrame
    inventory: DataFrame
    rentals: DataFrame
    payments: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Sources":
        values = {n: self.table(n) for n in RAW_TABLES}
        values.update(frames)
        return Sources(**values)


def read_sources(spark: SparkSession, base_dir: str) -> Sources:
    """All raw tables under ``base_dir``; nothing is read until an action runs."""
    return Sources(**{n: read_raw(spark, base_dir, n) for n in RAW_TABLES})
