"""Next year's sales, production and profit, projected from the last closed year."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratemart.functions.dates import (
    explode_year_months,
    in_years,
    seasonal_factor,
    seasonal_share,
)
from cratemart.functions.numbers import (
    clamp,
    cents_to_pesos,
    integer_divide,
    safe_divide,
    total,
)
from cratemart.operators.dedupe import Rows
from cratemart.operators.lookup import lookup
from cratemart.plans.staging.feeds import stage_stock_moves, stage_valid_sales
from cratemart.plans.staging.masters import (
    sum_by_outlet,
    with_cost,
    with_outlet,
    with_region,
)
from cratemart.policy import CLOSING_DAY, MONTH_FACTORS
from cratemart.sources.literal import create_literal_df
from cratemart.sources.raw import RawTables
from cratemart.sources.scratch import materialize
from cratemart.sources.sink import MartTable

FACT_PROJECTION = MartTable(
    "fact_projection",
    """
    month_start date, sku string, channel_id bigint, province_id bigint, projected_units double,
    projected_net double
    """,
)
FACT_PRODUCTION_PLAN = MartTable(
    "fact_production_plan",
    """
    sku string, month_start date, demand_units bigint, planned_units bigint,
    planned_cost decimal(18,2), planned_litres double
    """,
)
DIM_SCENARIO = MartTable(
    "dim_scenario",
    "scenario string, volume_factor double, price_factor double, cost_factor double",
)

# Scenario names with their volume, price and unit cost multipliers.
SCENARIOS = (
    ("pessimistic", 0.9, 0.98, 1.05),
    ("base", 1.0, 1.0, 1.0),
    ("optimistic", 1.1, 1.03, 0.98),
)


def project_sales(
    sales: Rows, outlets: DataFrame, base_year: int = CLOSING_DAY.year
) -> DataFrame:
    """Project next year's units and revenue per month, product, channel and province.

    Individual segments are too small for a reliable trend, so all use the base year's overall
    year-over-year unit growth. Annual totals are allocated to months by seasonal share.
    """
    segment_keys = ("sku", "channel_id", "province_id")
    is_base_year = F.col("in_base")
    recent_sales = sales.where(in_years("sale_date", base_year - 1, base_year)).select(
        in_years("sale_date", base_year).alias("in_base"),
        "outlet_id",
        "sku",
        "quantity",
        "net_cents",
    )
    recent_sales = sum_by_outlet(recent_sales, "quantity", "net_cents")
    segments = materialize(
        with_outlet(recent_sales, outlets, "channel_id", "province_id")
        .dropna(subset=list(segment_keys))
        .groupBy(*segment_keys)
        .agg(
            total("quantity", where=~is_base_year).alias("units_before"),
            total("quantity", where=is_base_year).alias("units"),
            cents_to_pesos(total("net_cents", where=is_base_year)).alias("net"),
        )
    )
    growth = segments.agg(
        F.coalesce(safe_divide(F.sum("units"), F.sum("units_before")), F.lit(1.0))
    )
    factor = F.col("growth") * seasonal_share("month_start")
    return (
        segments.where(F.col("units") > 0)
        .withColumn("growth", growth.scalar())
        .select("*", explode_year_months(base_year + 1))
        .withColumn("projected_units", F.col("units") * factor)
        .withColumn("projected_net", F.col("net").cast("double") * factor)
    )


def plan_production(
    sales: Rows, moves: Rows, products: DataFrame, base_year: int = CLOSING_DAY.year
) -> DataFrame:
    """Compute next year's demand and production net of stock on hand, per product and month.

    Demand is base-year units allocated by seasonal share, rounded up to a whole unit each month.
    Base-year closing stock across all depots is applied to the earliest months first.
    """
    units_sold = (
        sales.where(in_years("sale_date", base_year))
        .select("sku", "quantity")
        .groupBy("sku")
        .agg(F.sum("quantity").alias("sold"))
    )
    stock = (
        moves.where(F.col("move_date") <= date(base_year, 12, 31))
        .select("sku", (F.col("units_in") - F.col("units_out")).alias("change"))
        .groupBy("sku")
        .agg(F.greatest(F.sum("change"), F.lit(0)).alias("stock"))
    )
    catalogue = lookup(
        lookup(products, units_sold, "sku", {"sold": 0}), stock, "sku", {"stock": 0}
    )

    # Use decimals because floating-point error could add a unit when rounding up.
    weighted_units = F.col("sold") * seasonal_factor("month_start").cast("decimal(9,6)")
    total_weight = F.lit(sum(Decimal(str(factor)) for factor in MONTH_FACTORS))
    demand = integer_divide(weighted_units, total_weight) + (
        weighted_units % total_weight > 0
    ).cast("int")
    cumulative_demand = F.sum("demand_units").over(
        Window.partitionBy("sku").orderBy("month_start")
    )
    net_requirement = clamp(
        cumulative_demand - F.col("stock"), 0, F.col("demand_units")
    )
    return (
        catalogue.select("*", explode_year_months(base_year + 1))
        .withColumn("demand_units", demand)
        .withColumn("planned_units", net_requirement)
        .withColumn("planned_cost", F.col("planned_units") * F.col("unit_cost"))
        .withColumn("planned_litres", F.col("planned_units") * F.col("litres"))
    )


def build_scenarios(spark: SparkSession) -> DataFrame:
    """Build the planning scenario dimension."""
    return create_literal_df(spark, SCENARIOS, DIM_SCENARIO.columns)


def project_profit(
    sales: Rows,
    products: DataFrame,
    outlets: DataFrame,
    provinces: DataFrame,
    base_year: int = CLOSING_DAY.year,
) -> DataFrame:
    """Project next year's units, revenue, cost and gross margin per scenario, region and month."""
    base_sales = sales.where(in_years("sale_date", base_year)).select(
        "outlet_id", "sku", "quantity", "net_cents"
    )
    costed = with_cost(base_sales, products).drop("sku")
    outlet_sales = sum_by_outlet(costed, "quantity", "net_cents", "cost_cents")
    regions = (
        with_region(with_outlet(outlet_sales, outlets, "province_id"), provinces)
        .groupBy("region")
        .agg(
            total("quantity").alias("quantity"),
            (total("net_cents") / 100).alias("net"),
            (total("cost_cents") / 100).alias("cost"),
        )
    )
    scenarios = F.array(*(F.struct(*map(F.lit, scenario)) for scenario in SCENARIOS))
    volume_multiplier = F.col("volume_factor") * seasonal_share("month_start")
    revenue = F.col("net") * volume_multiplier * F.col("price_factor")
    cost = F.col("cost") * volume_multiplier * F.col("cost_factor")
    return (
        regions.select("*", F.inline(scenarios).alias(*DIM_SCENARIO.schema.names))
        .select("*", explode_year_months(base_year + 1))
        .select(
            "scenario",
            "region",
            "month_start",
            (F.col("quantity") * volume_multiplier).alias("units"),
            revenue.alias("revenue"),
            cost.alias("cost"),
            (revenue - cost).alias("margin"),
        )
    )


def sales_projection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_year: int = CLOSING_DAY.year,
) -> DataFrame:
    """Publish next year's projected sales by month, product, channel and province."""
    raw = RawTables(spark, data_dir)
    projection = project_sales(
        stage_valid_sales(raw.invoice_lines), raw.outlets, base_year
    )
    return FACT_PROJECTION.publish(projection, output_dir)


def production_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_year: int = CLOSING_DAY.year,
) -> DataFrame:
    """Publish next year's production plan per product and month, with cost and litres."""
    raw = RawTables(spark, data_dir)
    sales = stage_valid_sales(raw.invoice_lines)
    moves = stage_stock_moves(raw.stock_moves)
    plan = plan_production(sales, moves, raw.products, base_year)
    return FACT_PRODUCTION_PLAN.publish(plan, output_dir)


def scenario_pnl(
    spark: SparkSession, data_dir: str, base_year: int = CLOSING_DAY.year
) -> DataFrame:
    """Project next year's gross profit per region and month under three scenarios."""
    raw = RawTables(spark, data_dir)
    sales = stage_valid_sales(raw.invoice_lines)
    return project_profit(sales, raw.products, raw.outlets, raw.provinces, base_year)
