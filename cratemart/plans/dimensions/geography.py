"""Geography dimension: provinces with population density, market share and income level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.draws import uniform_hash
from cratemart.functions.text import serial_code
from cratemart.operators.allocation import choose_by_weight
from cratemart.operators.lookup import lookup
from cratemart.operators.ordering import master_table_window
from cratemart.operators.weights import check_weights_sum_to_one, with_share
from cratemart.plans.staging.masters import get_list_entries
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable

DIM_GEOGRAPHY = MartTable(
    "dim_geography",
    """
    province_id bigint, province_code string, name string, region string, population int,
    density float, latitude float, longitude float, weight_share float, income_level string,
    active boolean
    """,
)

# Province market shares are rough estimates, so their sum has a wider tolerance than other weights.
PROVINCE_WEIGHT_TOLERANCE = 0.05


def build_geography(provinces: DataFrame, master_lists: DataFrame) -> DataFrame:
    """Build one row per province, numbered by id, with its share of the total weight.

    The income level is sampled using the 'income' list's weights for the province's region.
    A region with no positive weights falls back to those of the first region in the list.
    """
    position = F.rank().over(master_table_window("province_id"))
    ranked = with_share(provinces).withColumn("position", position)
    people_per_km2 = F.try_divide(F.col("population").cast("decimal(10,0)"), "area_km2")
    return _with_income_level(
        ranked, get_list_entries(master_lists, "income")
    ).withColumns(
        {
            "province_code": serial_code("DO", "position", 2),
            "density": F.round(people_per_km2, 1),
            "active": F.lit(True),
        }
    )


def _with_income_level(provinces: DataFrame, income_entries: DataFrame) -> DataFrame:
    levels = income_entries.where(F.col("weight") > 0).select(
        F.col("parent").alias("income_region"),
        F.col("name").alias("income_level"),
        "weight",
    )
    region_keys = levels.select(
        F.col("income_region").alias("region"), "income_region"
    ).distinct()
    fallback_region = income_entries.agg(F.min_by("parent", "entry_id")).scalar()
    enriched = lookup(
        provinces, region_keys, "region", {"income_region": fallback_region}
    )
    return choose_by_weight(
        enriched, levels, "income_region", uniform_hash("income level", "province_id")
    )


def check_province_weights(provinces: DataFrame) -> None:
    """Warn if the planned province market shares do not sum to 1 within tolerance."""
    check_weights_sum_to_one(provinces, "the provinces", PROVINCE_WEIGHT_TOLERANCE)


def dim_geography(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the geography dimension with population density, market share and income level."""
    raw = RawTables(spark, data_dir)
    check_province_weights(raw.provinces)
    return DIM_GEOGRAPHY.publish(
        build_geography(raw.provinces, raw.master_lists), output_dir
    )
