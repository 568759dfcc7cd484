"""Vehicle utilisation, fuel economy and running costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import in_years
from cratemart.functions.numbers import (
    to_cents,
    zero_if_null,
    cents_to_pesos,
    safe_divide,
    sum_columns,
)
from cratemart.functions.text import normalize_label
from cratemart.operators.dedupe import Rows
from cratemart.operators.lookup import lookup
from cratemart.plans.staging.feeds import stage_trips
from cratemart.policy import CLOSING_DAY, OPERATIONAL
from cratemart.sources.raw import RawTables

LITRES_PER_GALLON = 3.785411784

# Vehicles below this ratio of actual to rated km per litre need maintenance.
MIN_FUEL_ECONOMY_INDEX = 0.8


def compute_vehicle_metrics(
    vehicles: DataFrame, trips: Rows, year: int = CLOSING_DAY.year
) -> DataFrame:
    """Compute the year's usage, fuel economy and cost per km for each registered vehicle.

    The daily cost is charged for each day driven. `finding` is 'idle' for an operational vehicle
    with no trips, 'thirsty' for one below `MIN_FUEL_ECONOMY_INDEX`, and null otherwise.
    """
    km = F.col("distance_km")
    is_metered = F.col("fuel_metered")
    metrics = {
        "trip_count": F.lit(1),
        "distance_km": F.when(km > 0, km),
        "metered_km": F.when(is_metered, km),
        "metered_litres": F.when(is_metered, F.col("fuel_gallons") * LITRES_PER_GALLON),
        "fuel_cents": to_cents("fuel_cost"),
    }
    usage = (
        trips.where(in_years("trip_date", year))
        .select(
            "vehicle_id",
            "trip_date",
            *(value.alias(name) for name, value in metrics.items())
        )
        .groupBy("vehicle_id")
        .agg(F.count_distinct("trip_date").alias("days_driven"), *sum_columns(*metrics))
    )
    fuel_economy = safe_divide("metered_km", "metered_litres")
    economy_index = safe_divide(fuel_economy, "km_per_litre")
    cost = cents_to_pesos(
        F.col("fuel_cents")
        + F.col("days_driven") * zero_if_null(to_cents("daily_cost"))
    )
    is_idle = (normalize_label("status") == OPERATIONAL.upper()) & (
        F.col("trip_count") == 0
    )
    finding = F.when(is_idle, "idle").when(
        economy_index < MIN_FUEL_ECONOMY_INDEX, "thirsty"
    )
    return lookup(
        vehicles, usage, "vehicle_id", dict.fromkeys(usage.columns[1:], 0)
    ).select(
        "vehicle_id",
        "depot_id",
        "model",
        "trip_count",
        "days_driven",
        "distance_km",
        fuel_economy.alias("km_per_litre"),
        economy_index.alias("economy_index"),
        cost.alias("running_cost"),
        safe_divide(cost, km).alias("cost_per_km"),
        finding.alias("finding"),
    )


def fleet_utilisation(
    spark: SparkSession, data_dir: str, year: int = CLOSING_DAY.year
) -> DataFrame:
    """Report usage, fuel economy and running cost, flagging idle and fuel-inefficient vehicles."""
    raw = RawTables(spark, data_dir)
    return compute_vehicle_metrics(raw.vehicles, stage_trips(raw.trips), year)
