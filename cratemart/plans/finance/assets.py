"""Fixed-asset register and straight-line depreciation for the vehicle fleet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import explode_year_months, month_start
from cratemart.functions.numbers import clamp, money, zero_if_null
from cratemart.functions.text import recode, serial_code
from cratemart.operators.checks import warn_each
from cratemart.policy import CLOSING_DAY, UNKNOWN
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable

ASSET_DEPRECIATION = MartTable(
    "asset_depreciation",
    """
    vehicle_id bigint, year_no int, depreciation decimal(18,2), accumulated decimal(18,2),
    book_value decimal(18,2)
    """,
)
DIM_FIXED_ASSET = MartTable(
    "dim_fixed_asset",
    """
    vehicle_id bigint, asset_code string, model string, vehicle_type string, depot_id bigint,
    acquired_on date, life_years int, cost decimal(18,2), residual_value decimal(18,2),
    accumulated decimal(18,2), book_value decimal(18,2), months_left bigint, asset_status string
    """,
)

# Maps fleet register statuses (matched case-insensitively) to asset register statuses.
ASSET_STATUSES = {
    "operativo": "Operativo",
    "en taller": "En Mantenimiento",
    "baja": "Fuera de Servicio",
}


def _exclusion_reason() -> Column:
    """Return the reason a vehicle cannot be depreciated, or null if it is depreciable."""
    return (
        F.when(F.col("acquired_on").isNull(), "no date of acquisition")
        .when(zero_if_null("cost") <= 0, "no positive cost")
        .when(zero_if_null("life_years") <= 0, "no positive useful life")
    )


def _get_depreciable_assets(vehicles: DataFrame, last_year: int) -> DataFrame:
    assets = vehicles.where(
        _exclusion_reason().isNull() & (F.year("acquired_on") <= last_year)
    )
    return assets.withColumns(
        {
            "residual_value": money(
                clamp(zero_if_null("residual_value"), 0, F.col("cost"))
            ),
            "life_months": F.col("life_years").cast("bigint") * 12,
        }
    )


def _months_depreciated(year: Column, month: Column | int = 12) -> Column:
    """Count the months depreciated by the given month end, excluding the acquisition month."""
    elapsed_months = (
        (year - F.year("acquired_on")) * 12 + month - F.month("acquired_on")
    )
    return clamp(elapsed_months, 0, F.col("life_months"))


def _accumulated_depreciation(year: Column, month: Column | int = 12) -> Column:
    depreciable_base = (F.col("cost") - F.col("residual_value")).cast("decimal(12,2)")
    months = _months_depreciated(year, month).cast("decimal(7,0)")
    return money(depreciable_base * months / F.col("life_months"))


def build_depreciation_schedule(
    vehicles: DataFrame, last_year: int = CLOSING_DAY.year
) -> DataFrame:
    """Compute depreciation and net book value per asset for each year since acquisition.

    Annual depreciation is the difference between two accumulated amounts to avoid rounding drift.
    """
    year = F.col("year_no")
    years = F.explode(F.sequence(F.year("acquired_on"), F.lit(last_year)))
    return (
        _get_depreciable_assets(vehicles, last_year)
        .withColumn("year_no", years)
        .withColumn("accumulated", _accumulated_depreciation(year))
        .withColumn(
            "depreciation", F.col("accumulated") - _accumulated_depreciation(year - 1)
        )
        .withColumn("book_value", F.col("cost") - F.col("accumulated"))
    )


def compute_monthly_depreciation(
    vehicles: DataFrame, year: int = CLOSING_DAY.year
) -> DataFrame:
    """Compute each asset's `charge` for every `month_start` of `year` in which it depreciates."""
    return _with_depreciation_charge(
        _get_depreciable_assets(vehicles, year).select("*", explode_year_months(year))
    )


def compute_depreciation_history(
    vehicles: DataFrame, last_year: int = CLOSING_DAY.year
) -> DataFrame:
    """Like `compute_monthly_depreciation`, but from each asset's acquisition to `last_year`."""
    month_offsets = F.sequence(
        F.lit(0), _months_depreciated(F.lit(last_year)).cast("int")
    )
    asset_months = _get_depreciable_assets(vehicles, last_year).withColumn(
        "age", F.explode(month_offsets)
    )
    return _with_depreciation_charge(
        asset_months.select("*", month_start(F.add_months("acquired_on", "age")))
    )


def _with_depreciation_charge(asset_months: DataFrame) -> DataFrame:
    current, previous = (
        (F.year("month_start"), F.month("month_start") - lag) for lag in (0, 1)
    )
    active_months = asset_months.where(
        _months_depreciated(*current) > _months_depreciated(*previous)
    )
    return active_months.withColumn(
        "charge",
        _accumulated_depreciation(*current) - _accumulated_depreciation(*previous),
    )


def build_fixed_assets(vehicles: DataFrame, year: int = CLOSING_DAY.year) -> DataFrame:
    """Build a year-end snapshot of the fixed-asset register, with one row per asset."""
    accumulated = _accumulated_depreciation(F.lit(year))
    return _get_depreciable_assets(vehicles, year).withColumns(
        {
            "asset_code": serial_code("ACT", "vehicle_id", 6),
            "accumulated": accumulated,
            "book_value": F.col("cost") - accumulated,
            "months_left": F.col("life_months") - _months_depreciated(F.lit(year)),
            "asset_status": recode(F.lower(F.trim("status")), ASSET_STATUSES, UNKNOWN),
        }
    )


def check_assets(vehicles: DataFrame) -> None:
    """Warn about vehicles that cannot be depreciated, grouped by exclusion reason."""
    exclusion_counts = vehicles.groupBy(_exclusion_reason().alias("obstacle")).agg(
        F.count("*").alias("vehicles"), F.min("vehicle_id").alias("example")
    )
    warn_each(
        exclusion_counts.dropna(subset="obstacle"),
        "{vehicles} vehicles, such as {example}, are left out of the assets: {obstacle}",
    )


def asset_depreciation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_year: int = CLOSING_DAY.year,
) -> DataFrame:
    """Write the fleet's annual depreciation and net book value."""
    vehicles = RawTables(spark, data_dir).vehicles
    check_assets(vehicles)
    return ASSET_DEPRECIATION.publish(
        build_depreciation_schedule(vehicles, last_year), output_dir
    )


def dim_fixed_asset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = CLOSING_DAY.year,
) -> DataFrame:
    """Write the fixed-asset dimension with book value and remaining useful life at year end."""
    vehicles = RawTables(spark, data_dir).vehicles
    check_assets(vehicles)
    return DIM_FIXED_ASSET.publish(build_fixed_assets(vehicles, year), output_dir)
