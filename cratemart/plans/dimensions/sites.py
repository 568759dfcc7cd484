"""Plant, central warehouse and depot dimensions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.numbers import zero_if_null
from cratemart.functions.text import sentence_case
from cratemart.operators.checks import warn_each
from cratemart.operators.lookup import lookup
from cratemart.policy import ACTIVE
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable

DIM_PLANT = MartTable(
    "dim_plant",
    """
    plant_id bigint, plant_name string, province_name string, latitude float, longitude float,
    litres_per_day bigint, status string
    """,
)
DIM_WAREHOUSE = MartTable(
    "dim_warehouse",
    """
    plant_id bigint, warehouse_name string, capacity_m3 int, capacity_pallets int,
    refrigerated boolean, latitude float, longitude float, status string
    """,
)
DIM_DEPOT = MartTable(
    "dim_depot",
    """
    depot_id bigint, depot_name string, depot_type string, province_id bigint,
    province_defaulted boolean, region string, plant_id bigint, latitude float, longitude float,
    capacity_pallets int, status string
    """,
)

# Plant and warehouse capacities, and the default for depots with no recorded capacity.
PLANT_LITRES_PER_DAY = 1_800_000
WAREHOUSE_M3 = 150_000
WAREHOUSE_PALLETS = 45_000
DEFAULT_DEPOT_PALLETS = 2_000


def build_plant(depots: DataFrame) -> DataFrame:
    """Build the single-row plant dimension from the site with the lowest id."""
    first_site = depots.orderBy("depot_id").limit(1)
    plant = first_site.withColumnsRenamed(
        {"depot_id": "plant_id", "name": "plant_name"}
    )
    return plant.withColumns(
        {"litres_per_day": F.lit(PLANT_LITRES_PER_DAY), "status": F.lit(ACTIVE)}
    )


def build_warehouse(plant: DataFrame) -> DataFrame:
    """Build the row for the central warehouse, which shares the plant's location."""
    return plant.withColumns(
        {
            "warehouse_name": F.concat(F.lit("Almacén Central - "), "plant_name"),
            "capacity_m3": F.lit(WAREHOUSE_M3),
            "capacity_pallets": F.lit(WAREHOUSE_PALLETS),
            "refrigerated": F.lit(True),
        }
    )


def build_depots(
    depots: DataFrame, provinces: DataFrame, plant: DataFrame
) -> DataFrame:
    """Build one row per site. The plant is the principal depot; others get defaults for nulls.

    The free-text province name is matched exactly, and duplicate names resolve to the highest id.
    Unmatched sites default to the lowest province id and are flagged `province_defaulted`.
    """
    location = F.struct("province_id", "region")
    provinces_by_name = provinces.groupBy(F.col("name").alias("province_name")).agg(
        F.max(location).alias("named_place")
    )
    plant_keys = plant.select(F.col("plant_id").alias("depot_id"), "plant_id")
    sites = lookup(
        lookup(depots, provinces_by_name, "province_name"), plant_keys, "depot_id"
    )
    with_location = sites.withColumn(
        "place", F.coalesce("named_place", provinces.agg(F.min(location)).scalar())
    )

    def choose_by_role(
        plant_value: object, depot_value: Column | str, default: object = None
    ) -> Column:
        is_plant = F.col("plant_id").isNotNull()
        return F.when(is_plant, plant_value).otherwise(
            F.coalesce(depot_value, F.lit(default))
        )

    return with_location.select(
        "depot_id",
        choose_by_role(F.concat(F.lit("CEDI Principal - "), "name"), "name").alias(
            "depot_name"
        ),
        choose_by_role("Principal", sentence_case("site_type"), "Regional").alias(
            "depot_type"
        ),
        "place.province_id",
        F.col("named_place").isNull().alias("province_defaulted"),
        "place.region",
        "plant_id",
        zero_if_null("latitude").alias("latitude"),
        zero_if_null("longitude").alias("longitude"),
        choose_by_role(
            WAREHOUSE_PALLETS, "capacity_pallets", DEFAULT_DEPOT_PALLETS
        ).alias("capacity_pallets"),
        choose_by_role(ACTIVE, "status", ACTIVE).alias("status"),
    )


def build_depots_from_raw(raw: RawTables) -> DataFrame:
    """Build the depot dimension from raw tables, for jobs that run without a published mart."""
    return build_depots(raw.depots, raw.provinces, build_plant(raw.depots))


def check_depot_provinces(depots: DataFrame) -> None:
    """Warn about each depot that was assigned the default province."""
    warn_each(
        depots.where("province_defaulted"),
        "depot {depot_id} names no known province and was put in province {province_id}",
    )


def dim_depot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the depot dimension with province and region, marking the plant as principal depot."""
    published = DIM_DEPOT.publish(
        build_depots_from_raw(RawTables(spark, data_dir)), output_dir
    )
    check_depot_provinces(published)
    return published
