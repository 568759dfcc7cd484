"""Route dimension: depot route capacity and vehicle, seller and destination assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions import geo
from cratemart.functions.draws import uniform_hash, sample_element
from cratemart.functions.numbers import clamp
from cratemart.functions.text import serial_code
from cratemart.operators.allocation import assign_uniformly
from cratemart.operators.checks import warn_each
from cratemart.operators.lookup import lookup
from cratemart.operators.ordering import master_table_window
from cratemart.plans.dimensions.sellers import sales_staff
from cratemart.plans.dimensions.sites import build_depots_from_raw
from cratemart.policy import OPERATIONAL
from cratemart.sources.raw import RawTables
from cratemart.sources.scratch import materialize
from cratemart.sources.sink import MartTable

DIM_ROUTE = MartTable(
    "dim_route",
    """
    depot_id bigint, slot int, route_code string, vehicle_id bigint, vehicle_model string,
    seller_id bigint, seller_name string, province_id bigint, province_name string,
    distance_km float, road_type string, travel_hours float
    """,
)

# A depot runs two routes per operational vehicle, capped by storage, but never fewer than ten.
ROUTES_PER_VEHICLE = 2
PALLETS_PER_ROUTE = 50
MIN_ROUTES = 10

# Number of fallback provinces served by a depot without a region.
FALLBACK_PROVINCE_COUNT = 3


def compute_depot_capacity(
    depots: DataFrame, provinces: DataFrame, vehicles: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute vehicle and seller counts, destinations, `routes` and `skip_reason` per depot."""
    vehicle_counts = vehicles.groupBy("depot_id").agg(
        F.count("*").alias("fleet_size"),
        F.count_if(F.col("status") == OPERATIONAL).alias("operational"),
    )
    seller_counts = sellers.groupBy("depot_id").agg(F.count("*").alias("sellers"))
    provinces_by_region = provinces.groupBy("region").agg(
        F.sort_array(F.collect_list("province_id")).alias("province_ids")
    )
    enriched = lookup(
        depots, vehicle_counts, "depot_id", {"fleet_size": 0, "operational": 0}
    )
    enriched = lookup(enriched, seller_counts, "depot_id", {"sellers": 0})
    enriched = lookup(enriched, provinces_by_region, "region", {"province_ids": []})

    skip_reason = F.when(F.col("operational") == 0, "no_vehicles").when(
        F.col("sellers") == 0, "no_sellers"
    )
    storage_limit = F.floor(F.col("capacity_pallets") / PALLETS_PER_ROUTE)
    route_count = clamp(
        F.col("operational") * ROUTES_PER_VEHICLE, MIN_ROUTES, storage_limit
    )
    return enriched.select(
        "depot_id",
        "fleet_size",
        "operational",
        "sellers",
        "province_ids",
        F.when(skip_reason.isNull(), route_count).otherwise(0).alias("routes"),
        skip_reason.alias("skip_reason"),
    )


def build_routes(
    depots: DataFrame, provinces: DataFrame, vehicles: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Build one row per route, with a vehicle and seller of its depot and a province in its region.

    Warns about depots that are skipped or use fallback provinces because their region has none.
    """
    capacity = materialize(compute_depot_capacity(depots, provinces, vehicles, sellers))
    warn_each(
        capacity.dropna(subset="skip_reason"),
        "depot {depot_id} is skipped: {skip_reason}",
    )
    warn_each(
        capacity.where(F.array_size("province_ids") == 0),
        "depot {depot_id} has no provinces in its region",
    )

    operational_vehicles = vehicles.where(F.col("status") == OPERATIONAL).select(
        "depot_id", "vehicle_id", F.col("model").alias("vehicle_model")
    )
    depot_sellers = sellers.select(
        "depot_id", "seller_id", F.col("full_name").alias("seller_name")
    )
    route_key = ("depot_id", "slot")
    slots = _generate_route_slots(capacity)
    slots = assign_uniformly(
        slots,
        operational_vehicles,
        "depot_id",
        "vehicle_id",
        uniform_hash("vehicle", *route_key),
    )
    slots = assign_uniformly(
        slots,
        depot_sellers,
        "depot_id",
        "seller_id",
        uniform_hash("seller", *route_key),
    )
    return _with_travel_metrics(_with_destination(slots, provinces), depots, provinces)


def _generate_route_slots(capacity: DataFrame) -> DataFrame:
    running_total = F.sum("routes").over(master_table_window("depot_id"))
    eligible_depots = capacity.where(F.col("routes") > 0).withColumn(
        "running_routes", running_total
    )
    slots = eligible_depots.withColumn(
        "slot", F.explode(F.sequence(F.lit(1), "routes"))
    )
    route_number = F.col("running_routes") - F.col("routes") + F.col("slot")
    return slots.select(
        "depot_id",
        "slot",
        serial_code("RUT", route_number, 5).alias("route_code"),
        "province_ids",
    )


def _with_destination(slots: DataFrame, provinces: DataFrame) -> DataFrame:
    fallback_ids = (
        provinces.orderBy(uniform_hash("stand-in province", "province_id"))
        .limit(FALLBACK_PROVINCE_COUNT)
        .agg(F.sort_array(F.collect_list("province_id")))
        .scalar()
    )
    candidate_ids = F.when(
        F.array_size("province_ids") > 0, F.col("province_ids")
    ).otherwise(fallback_ids)
    random_value = uniform_hash("destination", "depot_id", "slot")
    return (
        slots.withColumn("province_ids", candidate_ids)
        .withColumn("province_id", sample_element(random_value, "province_ids"))
        .drop("province_ids")
    )


def _with_travel_metrics(
    slots: DataFrame, depots: DataFrame, provinces: DataFrame
) -> DataFrame:
    # The dimensions store coordinates as floats. Cast raw coordinates to the same precision so
    # routes are identical whether they are built from raw or published tables.
    coordinates = [
        F.col(axis).cast("float").cast("double") for axis in ("latitude", "longitude")
    ]
    origins = depots.select("depot_id", "region", *coordinates).toDF(
        "depot_id", "region", "from_lat", "from_lon"
    )
    destinations = provinces.select("province_id", "name", *coordinates).toDF(
        "province_id", "province_name", "to_lat", "to_lon"
    )
    routes = lookup(lookup(slots, origins, "depot_id"), destinations, "province_id")
    great_circle_km = geo.great_circle_km("from_lat", "from_lon", "to_lat", "to_lon")
    return (
        routes.withColumn("exact_km", geo.road_km(great_circle_km))
        .withColumn("road_type", geo.road_type("exact_km", "region"))
        .withColumn("distance_km", F.round("exact_km", 2))
        .withColumn(
            "travel_hours", F.round(geo.travel_hours("exact_km", "road_type"), 2)
        )
        .select(*DIM_ROUTE.schema.names)
    )


def build_routes_from_raw(raw: RawTables) -> DataFrame:
    """Build the route dimension from raw tables, for jobs that run without a published mart."""
    sellers = sales_staff(raw.employees, raw.master_lists)
    return build_routes(
        build_depots_from_raw(raw), raw.provinces, raw.vehicles, sellers
    )


def route_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each depot's route capacity, or the reason it is skipped."""
    raw = RawTables(spark, data_dir)
    sellers = sales_staff(raw.employees, raw.master_lists)
    return compute_depot_capacity(
        build_depots_from_raw(raw), raw.provinces, raw.vehicles, sellers
    )


def dim_route(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the route dimension with vehicle, seller, destination and travel time."""
    return DIM_ROUTE.publish(
        build_routes_from_raw(RawTables(spark, data_dir)), output_dir
    )
