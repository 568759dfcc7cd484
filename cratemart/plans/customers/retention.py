"""Yearly customer retention, churn and win-back."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import in_years
from cratemart.functions.numbers import safe_divide, total
from cratemart.operators.dedupe import Rows, with_copies
from cratemart.operators.lookup import lookup
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.policy import CLOSING_DAY, OPENING_DAY
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable

log = logging.getLogger(__name__)

OUTLET_STATUS = MartTable(
    "outlet_status",
    f"""
    outlet_id bigint, was_active boolean, churned boolean, active boolean, first_sale_date date,
    first_sku string, first_seller_id bigint, skus_{CLOSING_DAY.year} array<string>
    """,
)


def get_purchase_years(sales: Rows, first_year: int, last_year: int) -> DataFrame:
    """Return the purchase `years`, sorted ascending, of each outlet with sales in the range."""
    return (
        with_copies(sales)
        .where(
            F.col("outlet_id").isNotNull()
            & in_years("sale_date", first_year, last_year)
        )
        .select("outlet_id", F.year("sale_date").alias("year"))
        .distinct()
        .groupBy("outlet_id")
        .agg(F.sort_array(F.collect_list("year")).alias("years"))
    )


def compute_cohort_retention(
    sales: Rows, first_year: int = OPENING_DAY.year, last_year: int = CLOSING_DAY.year
) -> DataFrame:
    """Compute yearly retention per cohort, where an outlet's cohort is the year of its first sale.

    The `candidates` for churn are the outlets with a purchase in the previous year.
    """
    # Pre-aggregate outlets with the same purchase years, as there are few distinct patterns.
    purchase_years = get_purchase_years(sales, first_year, last_year)
    pattern_counts = purchase_years.groupBy("years").agg(F.count("*").alias("outlets"))
    is_active = F.array_contains("years", F.col("sale_year"))
    was_active = F.array_contains("years", F.col("sale_year") - 1)
    is_new = F.col("sale_year") == F.col("cohort_year")
    return (
        pattern_counts.withColumn("cohort_year", F.array_min("years"))
        .withColumn("sale_year", F.explode(F.sequence("cohort_year", F.lit(last_year))))
        .groupBy("cohort_year", "sale_year")
        .agg(
            total("outlets").alias("cohort_size"),
            total("outlets", where=is_active).alias("active"),
            total("outlets", where=was_active).alias("candidates"),
            total("outlets", where=was_active & ~is_active).alias("churned"),
            total("outlets", where=is_active & ~was_active & ~is_new).alias("won_back"),
        )
        .withColumn("churn_rate", safe_divide("churned", "candidates"))
    )


def refresh_active_flags(
    outlets: DataFrame, sales: Rows, year: int = CLOSING_DAY.year
) -> DataFrame:
    """Return each outlet's year-end active flag, first-ever purchase and SKUs bought in `year`.

    An active outlet that was a customer for the whole year and bought nothing is deactivated.
    Outlets are never reactivated here: that is a decision for the sales force.
    """
    outlet_sales = with_copies(sales).where(F.col("outlet_id").isNotNull())
    first_sale = F.min(F.struct("sale_date", "line_id", "sku", "seller_id"))
    first_sales = outlet_sales.groupBy("outlet_id").agg(first_sale.alias("first"))
    assortments = (
        outlet_sales.where(in_years("sale_date", year))
        .select("outlet_id", "sku")
        .distinct()
        .groupBy("outlet_id")
        .agg(F.sort_array(F.collect_list("sku")).alias("skus"))
    )
    was_active = F.col("active")
    signed_up_before_year = (F.col("signup_date") < date(year, 1, 1)).eqNullSafe(True)
    is_churned = was_active & signed_up_before_year & F.col("skus").isNull()
    enriched_outlets = lookup(
        outlets.fillna({"active": True}), first_sales, "outlet_id"
    )
    return lookup(enriched_outlets, assortments, "outlet_id").select(
        "outlet_id",
        was_active.alias("was_active"),
        is_churned.alias("churned"),
        (was_active & ~is_churned).alias("active"),
        F.col("first.sale_date").alias("first_sale_date"),
        F.col("first.sku").alias("first_sku"),
        F.col("first.seller_id").alias("first_seller_id"),
        F.coalesce("skus", F.array()).alias(f"skus_{year}"),
    )


def outlet_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, churned and won-back customers per cohort and year."""
    return compute_cohort_retention(
        stage_valid_sales(RawTables(spark, data_dir).invoice_lines)
    )


def outlet_flag_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each customer's year-end status, deactivating those that churned."""
    raw = RawTables(spark, data_dir)
    refreshed = refresh_active_flags(raw.outlets, stage_valid_sales(raw.invoice_lines))
    published = OUTLET_STATUS.publish(refreshed, output_dir)
    inactive_counts = published.agg(
        F.count_if(~F.col("was_active")), F.count_if(~F.col("active"))
    ).first()
    log.info("outlet_status: %d outlets inactive before, %d after", *inactive_counts)
    return published
