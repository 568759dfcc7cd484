"""Water, energy, waste and emissions metrics per site."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratemart.functions.dates import month_start
from cratemart.functions.numbers import safe_divide
from cratemart.operators.dedupe import Rows
from cratemart.plans.staging.feeds import stage_office_records
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable

FACT_SUSTAINABILITY = MartTable(
    "fact_sustainability",
    """
    depot_id bigint, month_start date, reading_count bigint, water_m3 double, energy_kwh double,
    waste_kg double, co2_ton double, water_ratio double, energy_ratio double, waste_ratio double,
    co2_ratio double
    """,
)

# Maps each resource to its metric column.
RESOURCE_COLUMNS = {
    "water": "water_m3",
    "energy": "energy_kwh",
    "waste": "waste_kg",
    "co2": "co2_ton",
}


def build_consumption(readings: Rows) -> DataFrame:
    """Aggregate consumption per site and month, with month-over-month ratios.

    Ratios are null if the previous calendar month has no readings; earlier months are not used.
    """
    metric_cols = RESOURCE_COLUMNS.values()
    monthly = (
        readings.where(F.col("depot_id").isNotNull())
        .select("depot_id", month_start("record_date"), *metric_cols)
        .groupBy("depot_id", "month_start")
        .agg(
            F.count("*").alias("reading_count"),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
    )
    window = Window.partitionBy("depot_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return monthly.withColumns(
        {
            f"{resource}_ratio": F.when(
                is_consecutive, safe_divide(column, F.lag(column).over(window))
            )
            for resource, column in RESOURCE_COLUMNS.items()
        }
    )


def site_consumption(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly water, energy, waste and emissions per site, with month-over-month ratios."""
    readings = stage_office_records(
        RawTables(spark, data_dir).office_records, "reading"
    )
    return FACT_SUSTAINABILITY.publish(build_consumption(readings), output_dir)
