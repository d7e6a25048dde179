"""Calendar expressions on ``date`` columns.

Week numbering follows the warehouse conventions the marts use: ``day_of_week``
counts Sunday as 1, weeks start on Sunday, and the plain week number counts
seven-day blocks from 1 January. Names come from fixed English lists, so the
JVM locale and the session time zone never change a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arenalake.functions.columns import col_of

# English day names, Sunday first (index = Spark's dayofweek).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _pick(names: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def day_name(d: Column | str, short: bool = False) -> Column:
    names = [n[:3] for n in DAY_NAMES] if short else DAY_NAMES
    return _pick(names, F.dayofweek(col_of(d)))


def month_name_of(month_number: Column, short: bool = False) -> Column:
    names = [n[:3] for n in MONTH_NAMES] if short else MONTH_NAMES
    return _pick(names, month_number)


def month_name(d: Column | str, short: bool = False) -> Column:
    return month_name_of(F.month(col_of(d)), short)


def sunday_day_of_week(d: Column | str) -> Column:
    """Sunday 1 ... Saturday 7."""
    return F.dayofweek(col_of(d))


def iso_day_of_week(d: Column | str) -> Column:
    """Monday 1 ... Sunday 7."""
    return F.weekday(col_of(d)) + 1


def week_start(d: Column | str) -> Column:
    """The Sunday on or before the date."""
    c = col_of(d)
    return F.date_sub(c, F.dayofweek(c) - 1)


def week_end(d: Column | str) -> Column:
    return F.date_add(week_start(d), 6)


def iso_week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    c = col_of(d)
    return F.date_sub(c, F.weekday(c))


def iso_week_end(d: Column | str) -> Column:
    return F.date_add(iso_week_start(d), 6)


def week_of_year(d: Column | str) -> Column:
    """Seven-day blocks counted from 1 January: (day_of_year - 1) div 7 + 1."""
    return (F.floor((F.dayofyear(col_of(d)) - 1) / 7) + 1).cast("int")


def iso_week_of_year(d: Column | str) -> Column:
    return F.weekofyear(col_of(d))


def month_start(d: Column | str) -> Column:
    return F.trunc(col_of(d), "month")


def quarter_start(d: Column | str) -> Column:
    return F.trunc(col_of(d), "quarter")


def year_start(d: Column | str) -> Column:
    return F.trunc(col_of(d), "year")


def calendar_columns(d: Column | str) -> dict[str, Column]:
    """The date parts, names, week bounds and week numbers of one date."""
    c = col_of(d)
    return {
        "day_of_week": sunday_day_of_week(c),
        "iso_day_of_week": iso_day_of_week(c),
        "day_of_month": F.dayofmonth(c),
        "day_of_year": F.dayofyear(c),
        "day_of_week_name": day_name(c),
        "day_of_week_name_short": day_name(c, short=True),
        "month_of_year": F.month(c),
        "month_name": month_name(c),
        "month_name_short": month_name(c, short=True),
        "year_number": F.year(c),
        "week_start_date": week_start(c),
        "week_end_date": week_end(c),
        "week_of_year": week_of_year(c),
        "iso_week_start_date": iso_week_start(c),
        "iso_week_end_date": iso_week_end(c),
        "iso_week_of_year": iso_week_of_year(c),
    }
