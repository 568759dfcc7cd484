"""Exact nearest-neighbour search over a small table of sites, by great-circle distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratemart.functions.geo import great_circle_km, is_valid_coordinate


def with_nearest_site(
    locations: DataFrame, sites: DataFrame, site_id_col: str
) -> DataFrame:
    """Add the nearest site's id and its distance, `straight_km`. Ties go to the lowest id.

    Both tables need `latitude` and `longitude`; rows with invalid coordinates are dropped.
    The sites are a master list sent to every task as one array, so `locations` is not shuffled.
    The result is empty if there are no valid sites.
    """
    has_valid_coords = is_valid_coordinate("latitude", "longitude")
    site = F.struct(F.col(site_id_col).alias("id"), "latitude", "longitude")
    site_array = sites.where(has_valid_coords).agg(F.collect_list(site)).scalar()
    return (
        locations.where(has_valid_coords)
        .withColumn("_sites", site_array)
        .where(F.array_size("_sites") > 0)
        .withColumn("_nearest", F.array_min(F.transform("_sites", _site_distance)))
        .select(
            *locations.columns,
            F.col("_nearest.id").alias(site_id_col),
            "_nearest.straight_km"
        )
    )


def _site_distance(site: Column) -> Column:
    distance_km = great_circle_km(
        "latitude", "longitude", site["latitude"], site["longitude"]
    )
    return F.struct(distance_km.alias("straight_km"), site["id"].alias("id"))
