"""Calendar dimension: fiscal periods, paydays, holidays and daily demand factors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart import policy
from cratemart.functions import dates
from cratemart.operators.lookup import lookup
from cratemart.plans.staging.masters import get_list_entries
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable
from cratemart.sources.spine import build_date_spine

DIM_CALENDAR = MartTable(
    "dim_calendar",
    """
    time_id int, calendar_date date, year_no smallint, quarter_no tinyint, month_no tinyint,
    day_no tinyint, day_of_year smallint, iso_week tinyint, weekday_no tinyint,
    weekday_name string, fiscal_year smallint, fiscal_month tinyint, fiscal_quarter tinyint,
    is_weekend boolean, is_payday boolean, is_holiday boolean, holiday_name string,
    month_factor float, holiday_factor float, season_factor float
    """,
)

NO_HOLIDAY = "No Feriado"


def with_holiday_flags(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add `is_holiday`, `before_holiday` and `after_holiday` flags for each `calendar_date`.

    The before and after flags apply only to non-holidays; a day between two holidays gets both.
    If several holidays share a date, `holiday_name` comes from the highest `entry_id`.
    """
    offset = F.col("offset")
    is_holiday = F.bool_or(offset == 0)
    holiday_flags = (
        holidays.select("entry_id", "name", "holiday_date")
        .withColumn("offset", F.explode(F.lit([-1, 0, 1])))
        .groupBy(F.date_add("holiday_date", offset).alias("calendar_date"))
        .agg(
            is_holiday.alias("is_holiday"),
            (F.bool_or(offset == -1) & ~is_holiday).alias("before_holiday"),
            (F.bool_or(offset == 1) & ~is_holiday).alias("after_holiday"),
            F.max_by("name", F.when(offset == 0, F.col("entry_id"))).alias(
                "holiday_name"
            ),
        )
    )
    defaults = {
        "is_holiday": False,
        "before_holiday": False,
        "after_holiday": False,
        "holiday_name": NO_HOLIDAY,
    }
    return lookup(days, holiday_flags, "calendar_date", defaults)


def build_calendar(
    master_lists: DataFrame,
    first: date = policy.OPENING_DAY,
    last: date = policy.CLOSING_DAY,
    weekend_start: int = policy.WEEKEND_START,
) -> DataFrame:
    """Build one row per day from `first` to `last`, ignoring holidays outside that range."""
    holidays = get_list_entries(master_lists, "holiday").where(
        F.col("holiday_date").between(first, last)
    )
    days = with_holiday_flags(
        build_date_spine(master_lists.sparkSession, first, last), holidays
    )
    day = F.col("calendar_date")
    holiday_factor = (
        F.when(F.col("is_holiday"), policy.HOLIDAY_FACTOR).otherwise(1.0)
        * F.when(F.col("before_holiday"), policy.BEFORE_HOLIDAY_FACTOR).otherwise(1.0)
        * F.when(F.col("after_holiday"), policy.AFTER_HOLIDAY_FACTOR).otherwise(1.0)
    )
    return days.withColumns(
        {
            "time_id": dates.date_key(day),
            "year_no": F.year(day),
            "quarter_no": F.quarter(day),
            "month_no": F.month(day),
            "day_no": F.dayofmonth(day),
            "day_of_year": F.dayofyear(day),
            "iso_week": F.weekofyear(day),
            "weekday_no": dates.iso_weekday(day),
            "weekday_name": F.date_format(day, "EEEE"),
            "fiscal_year": dates.fiscal_year(day),
            "fiscal_month": dates.fiscal_month(day),
            "fiscal_quarter": dates.fiscal_quarter(day),
            "is_weekend": dates.is_weekend(day, weekend_start),
            "is_payday": dates.is_payday(day),
            "month_factor": dates.seasonal_factor(day),
            "holiday_factor": holiday_factor,
            "season_factor": dates.seasonal_factor(day) * holiday_factor,
        }
    )


def dim_calendar(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date = policy.OPENING_DAY,
    last: date = policy.CLOSING_DAY,
) -> DataFrame:
    """Write the calendar with fiscal periods, payday and holiday flags, and demand factors."""
    days = build_calendar(RawTables(spark, data_dir).master_lists, first, last)
    return DIM_CALENDAR.publish(days, output_dir)
