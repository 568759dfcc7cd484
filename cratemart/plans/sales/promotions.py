"""Promotion uplift and budget allocation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratemart.functions.dates import month_start
from cratemart.functions.numbers import cents_to_pesos, safe_divide, total
from cratemart.functions.text import recode
from cratemart.operators.allocation import apportion
from cratemart.operators.dedupe import Rows
from cratemart.operators.lookup import lookup
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.plans.staging.masters import get_list_entries
from cratemart.sources.raw import RawTables

# Annual promotion budgets, in pesos.
PROMOTION_BUDGETS = {
    2021: 150_000_000,
    2022: 170_000_000,
    2023: 180_000_000,
    2024: 200_000_000,
    2025: 220_000_000,
}


def measure_uplift(sales: Rows, master_lists: DataFrame) -> DataFrame:
    """Compare the units sold under each promotion with the non-promoted baseline.

    A line's baseline is the mean quantity of non-promoted sales for the same product and month.
    Lines without a baseline count as promoted but are excluded from the comparison.
    """
    product_month_window = Window.partitionBy("sku", "month_start")
    is_baseline = F.col("promo_id").isNull() & F.col("sku").isNotNull()
    baseline = F.max(F.when(is_baseline, F.col("units") / F.col("lines"))).over(
        product_month_window
    )
    has_baseline = F.col("baseline").isNotNull()
    promo_metrics = (
        sales.select("promo_id", "sku", month_start("sale_date"), "quantity")
        .groupBy("promo_id", "sku", "month_start")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
        .withColumn("baseline", baseline)
        .groupBy("promo_id")
        .agg(
            total("lines").alias("promoted_lines"),
            total("lines", where=has_baseline).alias("compared_lines"),
            total("units", where=has_baseline).alias("units"),
            total(F.col("lines") * F.col("baseline")).alias("baseline_units"),
        )
    )
    promotions = get_list_entries(master_lists, "promotion").select(
        F.col("entry_id").alias("promo_id"),
        (1 + F.col("rate")).cast("double").alias("planned_factor"),
    )
    uplift = lookup(
        promotions,
        promo_metrics,
        "promo_id",
        dict.fromkeys(promo_metrics.columns[1:], 0),
    )
    return uplift.withColumn("observed_factor", safe_divide("units", "baseline_units"))


def allocate_budgets(
    sales: Rows, budgets: Mapping[int, int] = PROMOTION_BUDGETS
) -> DataFrame:
    """Allocate each year's budget to its promoted sales pro rata by net amount, with no remainder."""
    year = F.year("sale_date")
    is_eligible = (
        F.col("promo_id").isNotNull() & (F.col("net_cents") > 0) & year.isin(*budgets)
    )
    promoted_sales = sales.where(is_eligible).select(
        "line_id", year.alias("sale_year"), "promo_id", "net_cents"
    )
    budget_cents = recode("sale_year", budgets).cast("bigint") * 100
    return apportion(
        promoted_sales, ["sale_year"], "line_id", "net_cents", budget_cents, "part"
    ).select(
        "line_id",
        "sale_year",
        "promo_id",
        cents_to_pesos("net_cents").alias("net"),
        cents_to_pesos("part").alias("allocated"),
    )


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each promotion's observed uplift in units per line with its planned uplift."""
    raw = RawTables(spark, data_dir)
    return measure_uplift(stage_valid_sales(raw.invoice_lines), raw.master_lists)


def promotion_budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each year's promotion budget across its promoted sales, exact to the cent."""
    return allocate_budgets(stage_valid_sales(RawTables(spark, data_dir).invoice_lines))
