"""Manually maintained reference lists, and lookups that enrich facts with master data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratemart.functions.numbers import to_cents, sum_columns
from cratemart.functions.text import serial_code
from cratemart.operators.lookup import lookup
from cratemart.policy import SEGMENTS, UNKNOWN


def get_list_entries(master_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the entries of the named master list."""
    return master_lists.where(F.col("list_name") == list_name)


def entry_code(prefix: str, width: int) -> Column:
    """Build a surrogate code from an entry's position in its list."""
    position = F.row_number().over(Window.partitionBy("list_name").orderBy("entry_id"))
    return serial_code(prefix, position, width)


def get_job_titles(master_lists: DataFrame) -> DataFrame:
    """Return the `title` and `department` for each `job_id`."""
    return get_list_entries(master_lists, "job").select(
        F.col("entry_id").alias("job_id"),
        F.col("name").alias("title"),
        F.col("parent").alias("department"),
    )


def get_channels(master_lists: DataFrame) -> DataFrame:
    """Return the `channel` name and `weight` for each `channel_id`."""
    return get_list_entries(master_lists, "channel").select(
        F.col("entry_id").alias("channel_id"), F.col("name").alias("channel"), "weight"
    )


def normalise_segment() -> Column:
    """Trim and uppercase an outlet's manually entered `segment`. Unknown values become null."""
    segment = F.upper(F.trim("segment"))
    return F.when(segment.isin(*SEGMENTS), segment)


def with_outlet(df: DataFrame, outlets: DataFrame, *columns: str) -> DataFrame:
    """Add the given outlet columns, joining on `outlet_id`."""
    return lookup(df, outlets.select("outlet_id", *columns), "outlet_id")


def sum_by_outlet(df: DataFrame, *amount_cols: str) -> DataFrame:
    """Sum amounts by all other columns to reduce skew from retail chains before `with_outlet`."""
    return df.groupBy(*df.drop(*amount_cols).columns).agg(*sum_columns(*amount_cols))


def with_region(df: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add `region` by joining on `province_id`, defaulting to 'Unknown'."""
    regions = provinces.select("province_id", "region")
    return lookup(df, regions, "province_id", {"region": UNKNOWN})


def with_channel(df: DataFrame, master_lists: DataFrame) -> DataFrame:
    """Add the `channel` name by joining on `channel_id`, defaulting to 'Unknown'."""
    channels = get_channels(master_lists).drop("weight")
    return lookup(df, channels, "channel_id", {"channel": UNKNOWN})


def with_cost(df: DataFrame, products: DataFrame, units: str = "quantity") -> DataFrame:
    """Add `cost_cents` as `units` times the SKU's unit cost, or null if the cost is unknown."""
    joined_df = lookup(
        df, products.select("sku", to_cents("unit_cost").alias("cost_cents")), "sku"
    )
    return joined_df.withColumn("cost_cents", F.col(units) * F.col("cost_cents"))
