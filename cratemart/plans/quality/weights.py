"""Checks that each set of planning weights sums to 1."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratemart.functions.numbers import zero_if_null, safe_divide
from cratemart.operators.checks import warn_each
from cratemart.operators.stack import union_by_name
from cratemart.operators.weights import WEIGHT_DECIMALS
from cratemart.sources.raw import RawTables

# Tolerances on a weight set's sum for the "ok" and "warn" verdicts. Outside both ranges,
# normalisation moves the weights significantly away from their configured values.
OK_SUM_RANGE = (0.98, 1.02)
WARNING_SUM_RANGE = (0.97, 1.03)


def build_weight_sets(
    provinces: DataFrame, products: DataFrame, master_lists: DataFrame
) -> DataFrame:
    """Return all planning weights by `weight_set` and `member_key`, treating nulls as 0.

    Segment and income weights form one set per parent.
    """

    def select_weights(df: DataFrame, weight_set: Column, key: str) -> DataFrame:
        return df.select(
            weight_set.alias("weight_set"),
            F.col(key).cast("string").alias("member_key"),
            zero_if_null("weight").alias("weight"),
        )

    list_name = F.col("list_name")
    qualified_name = F.concat_ws(":", list_name, F.coalesce("parent", F.lit("")))
    weighted_entries = master_lists.where(
        list_name.isin("channel", "segment", "income")
    )
    set_name = F.when(list_name == "channel", list_name).otherwise(qualified_name)
    return union_by_name(
        [
            select_weights(provinces, F.lit("provinces"), "province_id"),
            select_weights(products, F.lit("products"), "sku"),
            select_weights(weighted_entries, set_name, "entry_id"),
        ]
    )


def normalise_weight_sets(weights: DataFrame) -> DataFrame:
    """Add each set's total and verdict, and each member's weight as a share of that total."""
    weight_sum = F.sum("weight").over(Window.partitionBy("weight_set"))
    set_total = F.col("set_total")
    verdict = (
        F.when(set_total == 0, "zero")
        .when(set_total.between(*OK_SUM_RANGE), "ok")
        .when(set_total.between(*WARNING_SUM_RANGE), "warn")
        .otherwise("forced")
    )
    return (
        weights.withColumn("set_total", F.round(weight_sum, WEIGHT_DECIMALS))
        .withColumn(
            "normalized", F.round(safe_divide("weight", set_total), WEIGHT_DECIMALS)
        )
        .withColumn("verdict", verdict)
    )


def master_weight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise every set of master weights, and warn about those that don't sum to 1."""
    raw = RawTables(spark, data_dir)
    normalised = normalise_weight_sets(
        build_weight_sets(raw.provinces, raw.products, raw.master_lists)
    )
    verdicts = normalised.select("weight_set", "set_total", "verdict").distinct()
    warn_each(
        verdicts.where(F.col("verdict") != "ok"),
        "the weights of {weight_set} sum to {set_total}: {verdict}",
    )
    return normalised
