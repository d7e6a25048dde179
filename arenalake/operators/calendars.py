"""Calendar jobs: date attributes, relative periods and 52/53-week retail fiscal years.

All of them enrich a table of dates with built-in expressions alone: no joins,
windows or sorts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.functions import calendar as cal


def calendar_attributes(df: DataFrame, date_col: str = "date_day") -> DataFrame:
    """Add date parts, English names, Sunday and ISO week bounds and week numbers."""
    return df.withColumns(cal.calendar_columns(date_col))


def relative_periods(
    df: DataFrame, date_col: str, as_of: Column, n: int = 1
) -> DataFrame:
    """Place each date relative to ``as_of`` (a date column or literal).

    days_since counts days from the date to ``as_of``; months_since counts month
    boundaries crossed. The remaining columns depend on ``as_of`` only: the
    date ``n`` days either way, the Sunday-start week ``n`` weeks back, the
    first day of the month ``n`` months either way, and last and next month's
    number and English name.
    """
    d = F.col(date_col)
    last_month = F.add_months(as_of, -1)
    next_month = F.add_months(as_of, 1)
    return df.withColumns(
        {
            "days_since": F.datediff(as_of, d),
            "months_since": (
                (F.year(as_of) * 12 + F.month(as_of)) - (F.year(d) * 12 + F.month(d))
            ).cast("int"),
            "n_days_ago": F.date_sub(as_of, n),
            "n_days_away": F.date_add(as_of, n),
            "n_weeks_ago_start": cal.week_start(F.date_sub(as_of, 7 * n)),
            "n_months_ago_start": F.trunc(F.add_months(as_of, -n), "month"),
            "n_months_away_start": F.trunc(F.add_months(as_of, n), "month"),
            "last_month_number": F.month(last_month),
            "last_month_name": cal.month_name(last_month),
            "next_month_number": F.month(next_month),
            "next_month_name": cal.month_name(next_month),
        }
    )


def _week_start_on(d: Column, week_start_day: int) -> Column:
    """The most recent day on or before ``d`` whose ISO weekday (Monday 1) is ``week_start_day``."""
    return F.date_sub(d, F.pmod(cal.iso_day_of_week(d) - F.lit(week_start_day), F.lit(7)))


def _fiscal_year_end(year: Column, year_end_month: int, week_start_day: int) -> Column:
    """Last day of the fiscal year that closes in a calendar year.

    The week that ends nearest the closing month's last day is the one that
    holds the day three days before it.
    """
    month_end = F.last_day(F.make_date(year, F.lit(year_end_month), F.lit(1)))
    return F.date_add(_week_start_on(F.date_sub(month_end, 3), week_start_day), 6)


def fiscal_year_dates(
    dates: DataFrame,
    date_col: str = "date_day",
    year_end_month: int = 12,
    week_start_day: int = 1,
    shift_year: int = 1,
) -> DataFrame:
    """Each date with its fiscal year, the year's bounds, its week and the week number in the year.

    A year ends with the week that ends nearest the closing month's last day
    and is numbered by the calendar year of that month minus ``shift_year``.
    Every date that is not null comes back once.
    """
    d = F.col("date_day")

    def end(year: Column) -> Column:
        return _fiscal_year_end(year, year_end_month, week_start_day)

    closing = F.year(d) + F.when(d > end(F.year(d)), 1).when(d <= end(F.year(d) - 1), -1).otherwise(0)
    week_start = _week_start_on(d, week_start_day)
    placed = dates.select(F.col(date_col).alias("date_day")).where(d.isNotNull()).withColumn("closing", closing)
    return placed.select(
        "date_day",
        (F.col("closing") - shift_year).alias("fiscal_year_number"),
        F.date_add(end(F.col("closing") - 1), 1).alias("fiscal_year_start_date"),
        end(F.col("closing")).alias("fiscal_year_end_date"),
        week_start.alias("week_start_date"),
        F.date_add(week_start, 6).alias("week_end_date"),
    ).withColumn(
        "fiscal_week_of_year",
        (F.datediff("week_start_date", "fiscal_year_start_date") / 7 + 1).cast("int"),
    )


def fiscal_periods(
    dates: DataFrame,
    date_col: str = "date_day",
    year_end_month: int = 12,
    week_start_day: int = 1,
    shift_year: int = 1,
) -> DataFrame:
    """Fiscal quarters of 13 weeks in periods of 4, 5 and 4 weeks; week 53 is the last period's fifth."""
    years = fiscal_year_dates(dates, date_col, year_end_month, week_start_day, shift_year)
    week = F.col("fiscal_week_of_year")
    quarters_before = F.least(F.floor((week - 1) / 13), F.lit(3)).cast("int")
    week_of_quarter = week - 13 * quarters_before
    period = F.when(week_of_quarter <= 4, 1).when(week_of_quarter <= 4 + 5, 2).otherwise(3)
    weeks_before = F.when(period == 1, 0).when(period == 2, 4).otherwise(4 + 5)
    return years.select(
        "date_day",
        "fiscal_year_number",
        "week_start_date",
        "week_end_date",
        "fiscal_week_of_year",
        (week_of_quarter - weeks_before).alias("fiscal_week_of_period"),
        (3 * quarters_before + period).alias("fiscal_period_number"),
        (quarters_before + 1).alias("fiscal_quarter_number"),
        period.alias("fiscal_period_of_quarter"),
    )
