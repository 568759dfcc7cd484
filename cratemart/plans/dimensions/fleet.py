"""Vehicle dimension, built from a register with manually entered numbers and flags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.text import contains_any, serial_code
from cratemart.operators.conform import conform_to_schema, warn_unconvertible
from cratemart.operators.lookup import lookup
from cratemart.operators.ordering import rank_rows
from cratemart.plans.dimensions.sites import build_depots_from_raw
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable

DIM_VEHICLE = MartTable(
    "dim_vehicle",
    """
    vehicle_id bigint, vehicle_code string, depot_id bigint, at_principal boolean, plate string,
    model string, capacity_ton float, km_per_litre float, model_year smallint,
    odometer_km bigint, has_gps boolean, status string
    """,
)


def build_vehicles(vehicles: DataFrame, depots: DataFrame) -> DataFrame:
    """Build one row per vehicle, numbered in depot order. Values that fail to cast become null."""
    is_principal = contains_any("depot_type", ["principal"], ignore_case=True)
    depot_flags = depots.select("depot_id", is_principal.alias("at_principal"))
    ranked = rank_rows(vehicles, [F.col("depot_id").asc_nulls_last(), "vehicle_id"])
    enriched = lookup(ranked, depot_flags, "depot_id", {"at_principal": False})
    with_codes = enriched.withColumn("vehicle_code", serial_code("VEH", "position", 4))
    return conform_to_schema(with_codes, DIM_VEHICLE.schema)


def check_vehicle_register(vehicles: DataFrame) -> None:
    """Warn about each register column with values that cannot be cast to the target type."""
    warn_unconvertible(vehicles, DIM_VEHICLE.schema, "vehicles")


def dim_vehicle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the vehicle dimension with codes in depot order and fields cast to the schema."""
    raw = RawTables(spark, data_dir)
    check_vehicle_register(raw.vehicles)
    return DIM_VEHICLE.publish(
        build_vehicles(raw.vehicles, build_depots_from_raw(raw)), output_dir
    )
