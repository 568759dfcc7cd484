"""Territory planning: weighted outlet allocation and nearest-depot assignment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratemart.functions import geo
from cratemart.functions.draws import uniform_hash
from cratemart.operators.allocation import choose_by_weight
from cratemart.operators.lookup import lookup
from cratemart.operators.nearest import with_nearest_site
from cratemart.operators.stack import labelled, union_by_name
from cratemart.plans.dimensions.outlet import assign_cluster
from cratemart.plans.staging.masters import get_channels, get_list_entries, with_region
from cratemart.policy import DEFAULT_SEGMENT
from cratemart.sources.raw import RawTables
from cratemart.sources.scratch import materialize


def assign_province_and_channel(
    outlets: DataFrame, provinces: DataFrame, channels: DataFrame
) -> DataFrame:
    """Assign each outlet a province and a channel, sampled independently by planned market weight.

    Only members with a positive weight get outlets. If a dimension has none, all of its members
    are weighted equally.
    """
    dimensions = {"province_id": provinces, "channel_id": channels}
    members = union_by_name(
        labelled(df.select(F.col(key).alias("member"), "weight"), axis=key)
        for key, df in dimensions.items()
    )
    has_positive_weight = F.max("weight").over(Window.partitionBy("axis")) > 0
    weight = F.when(has_positive_weight, F.col("weight")).otherwise(1.0)
    members = materialize(members.withColumn("weight", weight))

    assigned = outlets.select("outlet_id")
    for key in dimensions:
        candidates = members.withColumnRenamed("member", key)
        draw = uniform_hash(f"planned {key}", "outlet_id")
        assigned = choose_by_weight(
            labelled(assigned, axis=key), candidates, "axis", draw
        ).drop("axis")
    return assigned


def segment_outlets(outlets: DataFrame, master_lists: DataFrame) -> DataFrame:
    """Sample each outlet's segment from its channel's weights and derive the cluster from it.

    Outlets whose channel has no segment weights fall back to the last segment and cluster, and
    are flagged as `defaulted`.
    """
    weights = get_list_entries(master_lists, "segment").select(
        F.col("parent").alias("channel"), F.col("name").alias("segment"), "weight"
    )
    channels = get_channels(master_lists).drop("weight")
    enriched = lookup(outlets.select("outlet_id", "channel_id"), channels, "channel_id")
    segment = F.col("segment")
    return choose_by_weight(
        enriched, weights, "channel", uniform_hash("segment", "outlet_id")
    ).select(
        "outlet_id",
        "channel_id",
        F.coalesce(segment, F.lit(DEFAULT_SEGMENT)).alias("segment"),
        assign_cluster(segment).alias("cluster_id"),
        segment.isNull().alias("defaulted"),
    )


def find_nearest_depots(
    outlets: DataFrame, depots: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Return the nearest depot and travel estimates for each outlet with valid coordinates."""
    locations = outlets.select("outlet_id", "province_id", "latitude", "longitude")
    return (
        with_region(with_nearest_site(locations, depots, "depot_id"), provinces)
        .withColumn("distance_km", geo.road_km("straight_km"))
        .withColumn("road_type", geo.road_type("distance_km", "region"))
        .withColumn("travel_hours", geo.travel_hours("distance_km", "road_type"))
        .select("outlet_id", "depot_id", "distance_km", "road_type", "travel_hours")
    )


def outlet_weighted_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate all outlets to provinces and channels in proportion to the market weights."""
    raw = RawTables(spark, data_dir)
    return assign_province_and_channel(
        raw.outlets, raw.provinces, get_channels(raw.master_lists)
    )


def outlet_segment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each outlet a planning segment based on its channel, and the matching cluster."""
    raw = RawTables(spark, data_dir)
    return segment_outlets(raw.outlets, raw.master_lists)


def delivery_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every outlet's nearest depot, with road distance, road type and travel time."""
    raw = RawTables(spark, data_dir)
    return find_nearest_depots(raw.outlets, raw.depots, raw.provinces)
