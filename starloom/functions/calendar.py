"""Calendar column expressions used by the date dimension and the reports.

All functions take and return ``Column`` objects, so they stay inside Spark's
generated code; none needs a UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Two-digit-year keys are unambiguous only inside one century; payments are
#: kept in the star when their date falls in [KEY_WINDOW_START, KEY_WINDOW_END).
KEY_WINDOW_START = dt.date(1950, 1, 1)
KEY_WINDOW_END = dt.date(2050, 1, 1)

#: Weekend rule of the warehouse: Monday-based weekday numbers 6 and 7.
#: Monday is 0, so only Sunday (6) matches; pass (5, 6) for Saturday and Sunday.
SOURCE_WEEKEND_DAYS: tuple[int, ...] = (6, 7)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str, four_digit_year: bool = False) -> Column:
    """Integer key ``yyMMdd`` of a date or timestamp, leading zeros dropped.

    1999-12-31 gives 991231 and 2000-01-02 gives 102.  With
    ``four_digit_year`` the key is ``yyyyMMdd`` instead.
    """
    d = F.to_date(_col(c))
    year = F.year(d) if four_digit_year else F.pmod(F.year(d), F.lit(100))
    return (year * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def week_of_year_sunday(c: Column | str) -> Column:
    """Week of the year with weeks starting on Sunday, 0-53.

    Days before the year's first Sunday are week 0 (like ``strftime('%U')``).
    ``dayofweek`` numbers Sunday 1 to Saturday 7.
    """
    d = F.to_date(_col(c))
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def weekend_flag(c: Column | str, weekend_days: tuple[int, ...] = SOURCE_WEEKEND_DAYS) -> Column:
    """True when the Monday-based weekday number (Monday 0) is in ``weekend_days``."""
    return F.weekday(F.to_date(_col(c))).isin(*weekend_days)


def month_start(c: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_index(c: Column | str) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    d = F.to_date(_col(c))
    return F.year(d) * 12 + F.month(d) - 1


def in_key_window(c: Column | str) -> Column:
    """True when the timestamp falls where two-digit-year keys are unique."""
    x = _col(c)
    lo = F.lit(KEY_WINDOW_START.isoformat()).cast("timestamp_ntz")
    hi = F.lit(KEY_WINDOW_END.isoformat()).cast("timestamp_ntz")
    return (x >= lo) & (x < hi)


def week_start(day: str | Column) -> Column:
    """The Sunday on or before a date."""
    return F.date_sub(_col(day), F.dayofweek(_col(day)) - 1)
