"""Revenue trends over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratemart.functions.dates import fiscal_year, month_start, month_starts
from cratemart.functions.numbers import (
    money_total,
    cents_to_pesos,
    safe_divide,
    sum_columns,
    total,
)
from cratemart.operators.dedupe import Rows
from cratemart.operators.lookup import lookup
from cratemart.plans.dimensions.calendar import build_calendar
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.policy import CLOSING_DAY, OPENING_DAY
from cratemart.sources.raw import RawTables


def compute_daily_net(sales: Rows) -> DataFrame:
    """Return the total `net` for each `calendar_date` with sales."""
    lines = sales.select(F.col("sale_date").alias("calendar_date"), "net_cents")
    return lines.groupBy("calendar_date").agg(
        cents_to_pesos(F.sum("net_cents")).alias("net")
    )


def deseasonalize_revenue(sales: Rows, calendar: DataFrame) -> DataFrame:
    """Compute booked and seasonally adjusted revenue for each fiscal quarter in the calendar."""
    adjusted_net = F.col("net").cast("double") / F.col("season_factor")
    return (
        lookup(calendar, compute_daily_net(sales), "calendar_date")
        .groupBy("fiscal_year", "fiscal_quarter")
        .agg(
            F.count("*").alias("day_count"),
            F.count_if(F.col("net").isNull()).alias("idle_days"),
            money_total("net").alias("net"),
            total(adjusted_net).alias("adjusted_net"),
        )
    )


def compute_monthly_product_trends(
    sales: Rows,
    products: DataFrame,
    first: date = OPENING_DAY,
    last: date = CLOSING_DAY,
) -> DataFrame:
    """Compute revenue trends per product and month in the range, including months with no sales."""
    monthly_sales = (
        sales.where(F.col("sale_date").between(first, last))
        .select("sku", month_start("sale_date"), "net_cents")
        .groupBy("sku", "month_start")
        .agg(*sum_columns("net_cents"))
    )
    month_spine = products.select(
        "sku", F.explode(month_starts(first, last)).alias("month_start")
    )
    # The month spine has no gaps, so row offsets are equivalent to month offsets.
    product_window = Window.partitionBy("sku").orderBy("month_start")
    fiscal_ytd_window = Window.partitionBy("sku", fiscal_year("month_start")).orderBy(
        "month_start"
    )
    rank_window = Window.partitionBy("month_start").orderBy(F.desc("net_cents"))
    prior_year_cents = F.lag("net_cents", 12).over(product_window)
    return lookup(
        month_spine, monthly_sales, ["sku", "month_start"], {"net_cents": 0}
    ).select(
        "sku",
        "month_start",
        cents_to_pesos("net_cents").alias("net"),
        cents_to_pesos(F.sum("net_cents").over(fiscal_ytd_window)).alias(
            "fiscal_ytd_net"
        ),
        cents_to_pesos(
            F.sum("net_cents").over(product_window.rowsBetween(-11, 0))
        ).alias("rolling_12_net"),
        cents_to_pesos(prior_year_cents).alias("prior_year_net"),
        safe_divide("net_cents", prior_year_cents).alias("yoy_ratio"),
        F.rank().over(rank_window).cast("bigint").alias("month_rank"),
    )


def fiscal_revenue_deseasonalized(
    spark: SparkSession,
    data_dir: str,
    first: date = OPENING_DAY,
    last: date = CLOSING_DAY,
) -> DataFrame:
    """Report revenue per fiscal quarter, as booked and adjusted for month and holiday effects."""
    raw = RawTables(spark, data_dir)
    calendar = build_calendar(raw.master_lists, first, last)
    return deseasonalize_revenue(stage_valid_sales(raw.invoice_lines), calendar)


def sales_time_intelligence(
    spark: SparkSession,
    data_dir: str,
    first: date = OPENING_DAY,
    last: date = CLOSING_DAY,
) -> DataFrame:
    """Report monthly product revenue with fiscal YTD, rolling 12 months, prior year and rank."""
    raw = RawTables(spark, data_dir)
    return compute_monthly_product_trends(
        stage_valid_sales(raw.invoice_lines), raw.products, first, last
    )
