"""Outlet (customer) dimension, by far the largest of the dimensions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.draws import uniform_hash
from cratemart.functions.text import serial_code
from cratemart.operators.lookup import lookup
from cratemart.operators.ordering import rank_rows
from cratemart.plans.staging.masters import get_channels, normalise_segment
from cratemart.policy import DEFAULT_SEGMENT
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable

DIM_OUTLET = MartTable(
    "dim_outlet",
    """
    outlet_id bigint, outlet_code string, name string, province_id bigint, channel_id bigint,
    segment string, segment_defaulted boolean, cluster_id tinyint, signup_date date,
    created_year smallint, active boolean, latitude float, longitude float
    """,
)

# Top segments are split 60:40 between clusters 1 and 2, the others 70:30 between clusters 3 and 4.
TOP_SEGMENTS = ("A", "B")
CLUSTER_1_SHARE = 0.6
CLUSTER_3_SHARE = 0.7


def assign_cluster(segment: Column) -> Column:
    """Assign a cluster from the segment and a hash of `outlet_id`. Null segments get cluster 4."""
    random_value = uniform_hash("cluster", "outlet_id")
    return (
        F.when(
            segment.isin(*TOP_SEGMENTS),
            F.when(random_value < CLUSTER_1_SHARE, 1).otherwise(2),
        )
        .when(segment.isNotNull() & (random_value < CLUSTER_3_SHARE), 3)
        .otherwise(4)
        .cast("tinyint")
    )


def build_outlets(
    outlets: DataFrame, provinces: DataFrame, channels: DataFrame
) -> DataFrame:
    """Build one row per outlet, with consecutive codes in sign-up order.

    Orphan province and channel keys are set to null to preserve referential integrity.
    """
    validated = _nullify_orphan_keys(
        _nullify_orphan_keys(outlets, provinces, "province_id"), channels, "channel_id"
    )
    ranked = rank_rows(validated, [F.col("signup_date").asc_nulls_last(), "outlet_id"])
    segment = normalise_segment()
    return ranked.withColumns(
        {
            "outlet_code": serial_code("CLI", "position", 6),
            "segment": F.coalesce(segment, F.lit(DEFAULT_SEGMENT)),
            "segment_defaulted": segment.isNull(),
            "cluster_id": assign_cluster(segment),
            "created_year": F.year("signup_date"),
        }
    )


def _nullify_orphan_keys(
    outlets: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    joined = lookup(
        outlets, dimension.select(join_key, F.col(join_key).alias("_known")), join_key
    )
    return joined.drop(join_key).withColumnRenamed("_known", join_key)


def dim_outlet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the outlets with codes in sign-up order, valid foreign keys, segment and cluster."""
    raw = RawTables(spark, data_dir)
    outlets = build_outlets(raw.outlets, raw.provinces, get_channels(raw.master_lists))
    return DIM_OUTLET.publish(outlets, output_dir)
