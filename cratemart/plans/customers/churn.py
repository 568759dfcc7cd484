"""Churn risk, based on each customer's inactivity relative to its usual purchase interval."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import days_until, in_years
from cratemart.functions.numbers import cents_to_pesos, safe_divide, sum_columns, total
from cratemart.operators.dedupe import Rows
from cratemart.operators.ordering import top_per_group
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.policy import CLOSING_DAY
from cratemart.sources.raw import RawTables

# Inactivity thresholds per risk level, as multiples of a customer's mean gap between purchases.
HIGH_RISK_GAP_RATIO = Decimal("3")
MEDIUM_RISK_GAP_RATIO = Decimal("1.5")

CALLS_PER_SELLER = 5


def compute_purchase_frequency(sales: Rows, as_of: date) -> DataFrame:
    """Compute each outlet's recency, frequency, year-to-date net and last seller at `as_of`."""
    has_seller = F.col("seller_id").isNotNull()
    return (
        sales.where(F.col("outlet_id").isNotNull() & (F.col("sale_date") <= as_of))
        .select("line_id", "outlet_id", "sale_date", "seller_id", "net_cents")
        .groupBy("outlet_id", "sale_date")
        .agg(
            *sum_columns("net_cents"),
            F.max_by("seller_id", F.when(has_seller, F.col("line_id"))).alias(
                "seller_id"
            ),
        )
        .groupBy("outlet_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.max("sale_date").alias("last_purchase"),
            F.datediff(F.max("sale_date"), F.min("sale_date")).alias("days_spanned"),
            days_until(F.max("sale_date"), as_of).alias("days_silent"),
            cents_to_pesos(
                total("net_cents", where=in_years("sale_date", as_of.year))
            ).alias("year_net"),
            F.max_by("seller_id", F.when(has_seller, F.col("sale_date"))).alias(
                "seller_id"
            ),
        )
    )


def _is_inactive_for(gap_ratio: Decimal) -> Column:
    """Check whether an outlet has been inactive for at least `gap_ratio` times its mean gap.

    Avoids division so that floating-point error can't misclassify an outlet on the threshold.
    """
    gap_count = F.col("purchase_days") - 1
    return (gap_count > 0) & (
        F.col("days_silent") * gap_count >= F.col("days_spanned") * gap_ratio
    )


def score_churn_risk(sales: Rows, as_of: date = CLOSING_DAY) -> DataFrame:
    """Score each outlet by its days of inactivity divided by its mean gap between purchases.

    Outlets with a single purchase day have no mean gap and are 'unrated'.
    """
    mean_gap = safe_divide("days_spanned", F.col("purchase_days") - 1)
    risk_level = (
        F.when(mean_gap.isNull(), "unrated")
        .when(_is_inactive_for(HIGH_RISK_GAP_RATIO), "high")
        .when(_is_inactive_for(MEDIUM_RISK_GAP_RATIO), "medium")
        .otherwise("low")
    )
    return compute_purchase_frequency(sales, as_of).select(
        "outlet_id",
        "purchase_days",
        "last_purchase",
        "days_silent",
        mean_gap.alias("mean_gap"),
        safe_divide("days_silent", mean_gap).alias("risk_ratio"),
        risk_level.alias("risk_level"),
        F.col("year_net").alias(f"net_{as_of.year}"),
    )


def build_call_list(
    sales: Rows,
    outlets: DataFrame,
    as_of: date = CLOSING_DAY,
    calls: int = CALLS_PER_SELLER,
) -> DataFrame:
    """Return the top at-risk outlets last served by each seller, by year-to-date net revenue.

    Outlets flagged as inactive in the master table are excluded.
    """
    active_outlets = outlets.where(~F.col("active").eqNullSafe(False)).select(
        "outlet_id", F.col("name").alias("outlet_name")
    )
    at_risk_outlets = (
        compute_purchase_frequency(sales, as_of)
        .where(_is_inactive_for(MEDIUM_RISK_GAP_RATIO) & (F.col("year_net") > 0))
        .dropna(subset="seller_id")
        .join(active_outlets, "outlet_id")
    )
    order_by = [F.desc("year_net"), "outlet_id"]
    return top_per_group(
        at_risk_outlets, ["seller_id"], order_by, calls, "call_rank"
    ).select(
        "seller_id",
        "call_rank",
        "outlet_id",
        "outlet_name",
        "days_silent",
        F.col("year_net").alias(f"net_{as_of.year}"),
    )


def churn_risk(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Score each customer's churn risk from its inactivity and usual purchase interval."""
    return score_churn_risk(
        stage_valid_sales(RawTables(spark, data_dir).invoice_lines), as_of
    )


def seller_call_list(
    spark: SparkSession,
    data_dir: str,
    as_of: date = CLOSING_DAY,
    calls: int = CALLS_PER_SELLER,
) -> DataFrame:
    """List each seller's highest-value customers that are overdue for an order."""
    raw = RawTables(spark, data_dir)
    return build_call_list(
        stage_valid_sales(raw.invoice_lines), raw.outlets, as_of, calls
    )
