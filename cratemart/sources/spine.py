"""Date and month spines for reports that must include periods with no data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import month_starts


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one `calendar_date` row per day from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the span ends on {end_date}, before it starts on {start_date}"
        )
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("calendar_date")
    )


def build_month_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one `month_start` row for each month that overlaps the date range."""
    months = F.explode(month_starts(start_date, end_date))
    return spark.range(1, numPartitions=1).select(months.alias("month_start"))
