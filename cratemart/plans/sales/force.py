"""Seller commissions and team sales rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import month_start
from cratemart.functions.numbers import money, cents_to_pesos, safe_divide, sum_columns
from cratemart.operators.dedupe import Rows
from cratemart.operators.hierarchy import roll_up
from cratemart.operators.lookup import lookup
from cratemart.plans.dimensions.sellers import job_profiles
from cratemart.plans.staging.feeds import stage_valid_sales, exclude_voided
from cratemart.sources.raw import RawTables


def compute_commissions(
    sales: Rows,
    invoice_headers: DataFrame,
    employees: DataFrame,
    master_lists: DataFrame,
) -> DataFrame:
    """Compute non-voided sales, target attainment and commission per seller and month.

    Any employee with sales and a known job is eligible, including former and non-sales staff.
    """
    lines = sales.select(
        "invoice_id", "seller_id", month_start("sale_date"), "net_cents"
    )
    monthly_sales = (
        exclude_voided(lines, invoice_headers)
        .groupBy("seller_id", "month_start")
        .agg(cents_to_pesos(F.sum("net_cents")).alias("net"))
    )
    seller_jobs = employees.select(F.col("employee_id").alias("seller_id"), "job_id")
    return (
        monthly_sales.join(seller_jobs, "seller_id")
        .join(job_profiles(master_lists).fillna({"commission_rate": 0}), "job_id")
        .select(
            "seller_id",
            "month_start",
            "seller_type",
            "net",
            safe_divide("net", "monthly_target").alias("attainment"),
            money(F.col("net") * F.col("commission_rate")).alias("commission"),
        )
    )


def roll_up_teams(employees: DataFrame, sales: Rows) -> DataFrame:
    """Return each employee's position in the reporting hierarchy, team size and team sales."""
    own_sales = (
        sales.select(F.col("seller_id").alias("employee_id"), "net_cents")
        .groupBy("employee_id")
        .agg(*sum_columns("net_cents"))
    )
    nodes = employees.select("employee_id", "reports_to", F.lit(1).alias("size"))
    nodes = lookup(nodes, own_sales, "employee_id", {"net_cents": 0})
    return roll_up(nodes, "employee_id", "reports_to", ["size", "net_cents"]).select(
        "employee_id",
        "root_id",
        "depth",
        "in_ring",
        "team_size",
        cents_to_pesos("net_cents").alias("own_net"),
        cents_to_pesos("team_net_cents").alias("team_net"),
    )


def seller_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's monthly sales against target, and the commission earned."""
    raw = RawTables(spark, data_dir)
    sales = stage_valid_sales(raw.invoice_lines)
    return compute_commissions(
        sales, raw.invoice_headers, raw.employees, raw.master_lists
    )


def org_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and headcount through the reporting hierarchy into team totals per manager."""
    raw = RawTables(spark, data_dir)
    return roll_up_teams(raw.employees, stage_valid_sales(raw.invoice_lines))
