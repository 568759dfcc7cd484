"""Calendar, fiscal and seasonal attributes of a date."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cratemart.functions.columns import ColumnOrName, as_column
from cratemart.policy import FISCAL_START_MONTH, MONTH_FACTORS, PAYDAYS, WEEKEND_START


def date_key(day: ColumnOrName) -> Column:
    """Return the yyyymmdd integer key that joins fact tables to the calendar dimension."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def month_start(day: ColumnOrName) -> Column:
    """Truncate the date to the first day of its month, aliased as `month_start`."""
    return F.trunc(day, "month").alias("month_start")


def month_starts(start: date, end: date) -> Column:
    """Return an array with the first day of each month that overlaps the date range."""
    return F.sequence(
        F.lit(start.replace(day=1)), F.lit(end), F.expr("interval 1 month")
    )


def explode_year_months(year: int) -> Column:
    """Explode each row into twelve, one per `month_start` of the year."""
    return F.explode(month_starts(date(year, 1, 1), date(year, 12, 1))).alias(
        "month_start"
    )


def in_years(day: ColumnOrName, start_year: int, end_year: int | None = None) -> Column:
    """Check whether the date is in the year(s), using a range for Parquet predicate pushdown."""
    return as_column(day).between(
        date(start_year, 1, 1), date(end_year or start_year, 12, 31)
    )


def days_until(day: ColumnOrName, as_of: date) -> Column:
    """Return the number of days from the date to `as_of`; negative for dates after `as_of`."""
    return F.datediff(F.lit(as_of), day)


def whole_years_until(day: ColumnOrName, as_of: date) -> Column:
    """Return the number of 365-day years until `as_of`, floored, so later dates give -1 or less."""
    return F.floor(days_until(day, as_of) / 365).cast("int")


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday (Monday = 1, Sunday = 7)."""
    return F.weekday(day) + 1


def is_weekend(day: ColumnOrName, weekend_start: int = WEEKEND_START) -> Column:
    """Check whether the date falls between ISO weekday `weekend_start` and Sunday, inclusive."""
    return iso_weekday(day) >= weekend_start


def is_payday(day: ColumnOrName) -> Column:
    """Check whether the day of the month is a regular payday."""
    return F.dayofmonth(day).isin(*PAYDAYS)


def fiscal_year(day: ColumnOrName) -> Column:
    """Return the fiscal year, labelled by the calendar year in which it starts."""
    return F.year(_shift_to_fiscal_calendar(day))


def fiscal_quarter(day: ColumnOrName) -> Column:
    """Return the fiscal quarter (1-4)."""
    return F.quarter(_shift_to_fiscal_calendar(day))


def fiscal_month(day: ColumnOrName) -> Column:
    """Return the fiscal month (1-12)."""
    return F.month(_shift_to_fiscal_calendar(day))


def _shift_to_fiscal_calendar(day: ColumnOrName) -> Column:
    return F.add_months(day, 1 - FISCAL_START_MONTH)


def seasonal_factor(day: ColumnOrName) -> Column:
    """Return the assumed demand multiplier for the date's month, relative to a baseline month."""
    return F.element_at(F.lit(list(MONTH_FACTORS)), F.month(day))


def seasonal_share(day: ColumnOrName) -> Column:
    """Return the month's share of annual demand; the twelve shares sum to 1."""
    return seasonal_factor(day) / sum(MONTH_FACTORS)
