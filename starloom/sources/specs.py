"""Declared specs of star tables: column types, nullability, lengths and keys.

A spec is the single place where a star table's shape lives.  Writers cast
to it, the constraint checks read their rules from it, and ``describe`` turns
it into a catalogue listing.  Spark's Parquet tables do not enforce primary
keys, foreign keys, ``NOT NULL`` or ``VARCHAR(n)``, so these rules are
checked as distributed jobs before a write (see ``starloom.operators.quality``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    nullable: bool = False
    #: Longest allowed text, in characters (``VARCHAR(n)``).
    max_length: int | None = None
    #: Inclusive numeric range, plus extra single values that are also allowed.
    value_range: tuple[int, int] | None = None
    extra_values: tuple[int, ...] = ()


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    #: Foreign keys: column -> (referenced table, referenced column).
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The primary key is the first column."""
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.dtype, c.nullable) for c in self.columns]
        )

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the spec's columns, in order, cast to the declared types."""
        return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in self.columns])

    def describe_rows(self) -> list[tuple[str, int, str, str, bool, str]]:
        """(table, position, field, type, nullable, key role) per column."""
        rows = []
        for pos, c in enumerate(self.columns, start=1):
            if pos == 1:
                role = "PRI"
            elif c.name in self.foreign_keys:
                role = "MUL"
            else:
                role = ""
            rows.append((self.name, pos, c.name, c.dtype.simpleString(), c.nullable, role))
        return rows


def domain_violation(spec: ColumnSpec) -> Column | None:
    """A boolean column that is true where a non-null value breaks the spec."""
    c = F.col(spec.name)
    if spec.max_length is not None:
        # char_length counts characters, so accented letters count once.
        return F.char_length(c) > F.lit(spec.max_length)
    if spec.value_range is not None:
        lo, hi = spec.value_range
        ok = c.between(lo, hi)
        if spec.extra_values:
            ok = ok | c.isin(*spec.extra_values)
        return ~ok
    return None


_SMALLINT = (-32768, 32767)


def _text(name: str, n: int | None, nullable: bool = False) -> ColumnSpec:
    return ColumnSpec(name, T.StringType(), nullable, max_length=n)


DIM_DATE = TableSpec(
    "dim_date",
    (
        ColumnSpec("date_key", T.IntegerType()),
        ColumnSpec("date", T.DateType()),
        ColumnSpec("year", T.ShortType()),
        ColumnSpec("quarter", T.ShortType()),
        ColumnSpec("month", T.ShortType()),
        ColumnSpec("day", T.ShortType()),
        ColumnSpec("week", T.ShortType()),
        ColumnSpec("is_weekend", T.BooleanType()),
    ),
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    (
        ColumnSpec("customer_key", T.LongType()),
        ColumnSpec("customer_id", T.LongType()),
        _text("first_name", 45),
        _text("last_name", 45),
        _text("email", 50, nullable=True),
        _text("address", 50),
        _text("address2", 50, nullable=True),
        _text("district", 30),
        _text("city", 50),
        _text("country", 50),
        _text("postal_code", 50, nullable=True),
        _text("phone", 20),
        ColumnSpec("active", T.ShortType(), value_range=(0, 1)),
        ColumnSpec("create_date", T.TimestampNTZType()),
        ColumnSpec("start_date", T.DateType()),
        ColumnSpec("end_date", T.DateType()),
    ),
)

DIM_MOVIE = TableSpec(
    "dim_movie",
    (
        ColumnSpec("movie_key", T.LongType()),
        ColumnSpec("film_id", T.LongType()),
        _text("title", 255),
        _text("description", None, nullable=True),
        # YEAR holds 1901-2155, or 0.
        ColumnSpec(
            "release_year", T.ShortType(), True, value_range=(1901, 2155), extra_values=(0,)
        ),
        _text("language", 20),
        _text("original_language", 20, nullable=True),
        ColumnSpec("rental_duration", T.ShortType(), value_range=_SMALLINT),
        ColumnSpec("length", T.ShortType(), value_range=_SMALLINT),
        _text("rating", 5),
        _text("special_features", 60),
    ),
)

DIM_STORE = TableSpec(
    "dim_store",
    (
        ColumnSpec("store_key", T.LongType()),
        ColumnSpec("store_id", T.LongType()),
        _text("address", 50),
        _text("address2", 50, nullable=True),
        _text("district", 30),
        _text("city", 50),
        _text("country", 50),
        _text("postal_code", 50, nullable=True),
        _text("manager_first_name", 45),
        _text("manager_last_name", 45),
        ColumnSpec("start_date", T.DateType()),
        ColumnSpec("end_date", T.DateType()),
    ),
)

FACT_SALES = TableSpec(
    "fact_sales",
    (
        ColumnSpec("sales_key", T.LongType()),
        ColumnSpec("date_key", T.IntegerType()),
        ColumnSpec("customer_key", T.LongType()),
        ColumnSpec("movie_key", T.LongType()),
        ColumnSpec("store_key", T.LongType()),
        ColumnSpec("sales_amount", T.DecimalType(5, 2)),
    ),
    foreign_keys={
        "date_key": ("dim_date", "date_key"),
        "customer_key": ("dim_customer", "customer_key"),
        "movie_key": ("dim_movie", "movie_key"),
        "store_key": ("dim_store", "store_key"),
    },
)

#: The five star tables in load order: dimensions first, then the fact.
STAR_SPECS: tuple[TableSpec, ...] = (DIM_DATE, DIM_CUSTOMER, DIM_MOVIE, DIM_STORE, FACT_SALES)


def star_spec(name: str) -> TableSpec:
    for s in STAR_SPECS:
        if s.name == name:
            return s
    raise KeyError(name)
