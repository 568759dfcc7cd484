"""Attainment of yearly customer targets by province and volume targets by category."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import in_years
from cratemart.functions.numbers import (
    zero_if_null,
    cents_to_pesos,
    safe_divide,
    sum_columns,
    total,
)
from cratemart.operators.dedupe import Rows
from cratemart.operators.lookup import lookup
from cratemart.operators.weights import with_share
from cratemart.plans.customers.retention import get_purchase_years
from cratemart.plans.planning.goals import YEARLY_TARGETS
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.plans.staging.masters import with_outlet
from cratemart.policy import UNKNOWN
from cratemart.sources.raw import RawTables

OUTLET_TARGETS = {year: outlets for year, _, _, outlets in YEARLY_TARGETS}

# Yearly volume targets, in cases.
CASE_TARGETS = {
    2021: 66_490_000,
    2022: 72_800_000,
    2023: 72_800_000,
    2024: 80_040_000,
    2025: 90_000_000,
}


def allocate_targets(members: DataFrame, targets: Mapping[int, int]) -> DataFrame:
    """Allocate a `target` per member and `sale_year` by weight; negative weights count as zero."""
    shares = with_share(members.withColumn("weight", F.greatest("weight", F.lit(0.0))))
    targets_by_year = F.map_from_arrays(F.lit([*targets]), F.lit([*targets.values()]))
    yearly = shares.select("*", F.explode(targets_by_year).alias("sale_year", "target"))
    return yearly.withColumn("target", F.col("target") * zero_if_null("weight_share"))


def plan_acquisition(
    sales: Rows,
    outlets: DataFrame,
    provinces: DataFrame,
    targets: Mapping[int, int] = OUTLET_TARGETS,
) -> DataFrame:
    """Count retained, lost and gained outlets and the target shortfall per year and province.

    Outlets without a known province are excluded.
    """
    purchase_patterns = (
        with_outlet(
            get_purchase_years(sales, min(targets) - 1, max(targets)),
            outlets,
            "province_id",
        )
        .groupBy("province_id", "years")
        .agg(F.count("*").alias("outlets"))
    )
    is_active = F.array_contains("years", F.col("sale_year"))
    was_active = F.array_contains("years", F.col("sale_year") - 1)
    # Round to six decimals before `ceil` so that floating-point error doesn't add an outlet.
    outlet_target = F.ceil(F.round("target", 6)).alias("outlet_target")
    return (
        allocate_targets(provinces.select("province_id", "weight"), targets)
        .join(purchase_patterns, "province_id", "left")
        .groupBy("sale_year", "province_id", outlet_target)
        .agg(
            total("outlets", where=was_active & is_active).alias("retained"),
            total("outlets", where=was_active & ~is_active).alias("lost"),
            total("outlets", where=is_active & ~was_active).alias("gained"),
            total("outlets", where=is_active).alias("buying"),
        )
        .withColumn(
            "shortfall", F.greatest(F.col("outlet_target") - F.col("buying"), F.lit(0))
        )
    )


def compare_case_volume(
    sales: Rows, products: DataFrame, targets: Mapping[int, int] = CASE_TARGETS
) -> DataFrame:
    """Compute cases and litres sold and case target attainment per year and product category.

    Units of products without a case size can't be converted and are reported as `loose_units`.
    """
    sku_sales = (
        sales.where(in_years("sale_date", min(targets), max(targets)))
        .select("sku", F.year("sale_date").alias("sale_year"), "quantity", "net_cents")
        .groupBy("sku", "sale_year")
        .agg(*sum_columns("quantity", "net_cents"))
    )

    def positive_or_null(column: str) -> Column:
        return F.when(F.col(column) > 0, F.col(column))

    units = F.col("quantity")
    return (
        lookup(allocate_targets(products, targets), sku_sales, ["sku", "sale_year"])
        .fillna({"category": UNKNOWN})
        .groupBy("sale_year", "category")
        .agg(
            total(units / positive_or_null("units_per_case")).alias("cases"),
            total(units, where=positive_or_null("units_per_case").isNull()).alias(
                "loose_units"
            ),
            total(units * positive_or_null("litres")).alias("litres"),
            cents_to_pesos(total("net_cents")).alias("net"),
            total("target").alias("case_target"),
        )
        .withColumn("attainment", safe_divide("cases", "case_target"))
    )


def outlet_acquisition_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retained, lost and gained customers and the target shortfall per province."""
    raw = RawTables(spark, data_dir)
    return plan_acquisition(
        stage_valid_sales(raw.invoice_lines), raw.outlets, raw.provinces
    )


def case_volume_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cases sold per year and category with the allocated volume target."""
    raw = RawTables(spark, data_dir)
    return compare_case_volume(stage_valid_sales(raw.invoice_lines), raw.products)
