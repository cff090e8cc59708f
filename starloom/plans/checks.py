"""Constraint checks of the rental warehouse, on raw tables and on the built dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from starloom.operators.quality import (
    domain_violations,
    null_counts,
    orphan_references,
    primary_key_violations,
    profile_columns,
    union_all,
)
from starloom.plans.rental import CURRENT_PAYMENTS_SQL, STAR_SQL, Star, current_payments
from starloom.sources.raw import RAW_SCHEMAS, RAW_TABLES, Sources
from starloom.sources.specs import DIM_CUSTOMER, DIM_MOVIE, DIM_STORE

#: Raw columns that feed required (NOT NULL) star columns.
REQUIRED_SOURCE_COLUMNS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("payments", ("amount", "payment_date", "customer_id")),
    ("films", ("title", "language_id", "rental_duration", "length", "rating", "special_features")),
    ("customers", ("first_name", "last_name", "address_id", "active", "create_date")),
    ("addresses", ("address", "district", "city_id", "phone")),
    ("cities", ("city", "country_id")),
    ("countries", ("country",)),
    ("staff", ("first_name", "last_name")),
    ("languages", ("name",)),
)

#: Every reference between raw tables: (table, column, referenced table, referenced key).
RAW_REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("payments", "customer_id", "customers", "customer_id"),
    ("rentals", "customer_id", "customers", "customer_id"),
    ("payments", "rental_id", "rentals", "rental_id"),
    ("payments", "staff_id", "staff", "staff_id"),
    ("rentals", "staff_id", "staff", "staff_id"),
    ("stores", "manager_staff_id", "staff", "staff_id"),
    ("rentals", "inventory_id", "inventory", "inventory_id"),
    ("inventory", "film_id", "films", "film_id"),
    ("inventory", "store_id", "stores", "store_id"),
    ("customers", "store_id", "stores", "store_id"),
    ("staff", "store_id", "stores", "store_id"),
    ("films", "language_id", "languages", "language_id"),
    ("films", "original_language_id", "languages", "language_id"),
    ("customers", "address_id", "addresses", "address_id"),
    ("staff", "address_id", "addresses", "address_id"),
    ("stores", "address_id", "addresses", "address_id"),
    ("addresses", "city_id", "cities", "city_id"),
    ("cities", "country_id", "countries", "country_id"),
)


def check_primary_key(src: Sources) -> DataFrame:
    """Null or repeated first-column values of the eleven raw tables, rows as stored."""
    return union_all(
        [
            primary_key_violations(src.table(t), RAW_SCHEMAS[t].fields[0].name, t)
            for t in RAW_TABLES
        ]
    )


def check_not_null(src: Sources) -> DataFrame:
    """Nulls in the raw columns that feed required star columns (current payments only)."""
    frames = []
    for table, cols in REQUIRED_SOURCE_COLUMNS:
        df = current_payments(src.payments) if table == "payments" else src.table(table)
        frames.append(null_counts(df, list(cols), table))
    return union_all(frames)


def check_foreign_keys(src: Sources) -> DataFrame:
    """Reference values that match no row of the referenced table."""
    return union_all(
        [
            orphan_references(src.table(t), c, src.table(pt), pk, f"{t}.{c}")
            for t, c, pt, pk in RAW_REFERENCES
        ]
    )


def check_column_domains(star: Star) -> DataFrame:
    """Length and range violations of the customer, movie and store dimensions."""
    return union_all(
        [
            domain_violations(star.dim_customer, DIM_CUSTOMER),
            domain_violations(star.dim_movie, DIM_MOVIE),
            domain_violations(star.dim_store, DIM_STORE),
        ]
    )


def profile_sources(src: Sources) -> DataFrame:
    """Column profile of every raw table."""
    return union_all([profile_columns(src.table(t), t) for t in RAW_TABLES])


# ----------------------------------------- DuckDB statements of the same results, used by the tests


def _pk_sql(table: str) -> str:
    key = RAW_SCHEMAS[table].fields[0].name
    return (
        f"SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS n FROM {table} "
        f"GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"
    )


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(_pk_sql(t) for t in RAW_TABLES)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS column_name, c.{c} AS value, count(*) AS n FROM {t} c "
    f"WHERE c.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pk} = c.{c}) "
    f"GROUP BY c.{c}"
    for t, c, pt, pk in RAW_REFERENCES
)


def _not_null_sql(table: str, cols: tuple[str, ...]) -> str:
    source = "current_payments" if table == "payments" else table
    return "\nUNION ALL\n".join(
        f"SELECT '{table}.{c}' AS source, count(*) FILTER (WHERE {c} IS NULL) AS violations "
        f"FROM {source}"
        for c in cols
    )


CHECK_NOT_NULL_SQL = (
    "WITH"
    + CURRENT_PAYMENTS_SQL
    + "\n"
    + "\nUNION ALL\n".join(_not_null_sql(t, cols) for t, cols in REQUIRED_SOURCE_COLUMNS)
)


def _domain_sql(spec) -> list[str]:
    out = []
    for c in spec.columns:
        if c.max_length is not None:
            bad = f"length({c.name}) > {c.max_length}"
        elif c.value_range is not None:
            lo, hi = c.value_range
            bad = f"NOT ({c.name} BETWEEN {lo} AND {hi}"
            bad += "".join(f" OR {c.name} = {v}" for v in c.extra_values) + ")"
        else:
            continue
        out.append(
            f"SELECT '{spec.name}.{c.name}' AS column_name, "
            f"count(*) FILTER (WHERE {c.name} IS NOT NULL AND {bad}) AS violations FROM {spec.name}"
        )
    return out


CHECK_COLUMN_DOMAINS_SQL = STAR_SQL + "\nUNION ALL\n".join(
    q for spec in (DIM_CUSTOMER, DIM_MOVIE, DIM_STORE) for q in _domain_sql(spec)
)


def _profile_sql(table: str) -> str:
    parts = []
    for f in RAW_SCHEMAS[table].fields:
        c = f.name
        if isinstance(f.dataType, T.StringType):
            text = (
                f"count(*) FILTER (WHERE {c} = '') AS empty, "
                f"count(*) FILTER (WHERE {c} <> trim({c})) AS padded"
            )
        else:
            text = "CAST(NULL AS BIGINT) AS empty, CAST(NULL AS BIGINT) AS padded"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(DISTINCT {c}) AS distinct_values, "
            f"{text} FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(_profile_sql(t) for t in RAW_TABLES)
