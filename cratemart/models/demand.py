"""Monthly demand forecast per product."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import explode_year_months
from cratemart.functions.numbers import safe_divide, total
from cratemart.operators.dedupe import Rows
from cratemart.operators.lookup import lookup
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.policy import CLOSING_DAY
from cratemart.sources.raw import RawTables
from cratemart.sources.scratch import materialize

log = logging.getLogger(__name__)

# Last year's weight in the product mix. It drops by 1 for each earlier year, to a minimum of 1.
LAST_YEAR_WEIGHT = 4

# Interpolation factor between last year's volume (0) and the linear trend (1).
TREND_DAMPING = 0.5


def monthly_units(sales: Rows, products: DataFrame, end_year: int) -> DataFrame:
    """Sum the `units` sold per listed product, `year` and `month`, through `end_year`."""
    period_cols = (
        F.year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
    )
    return (
        sales.where(F.col("sale_date") <= date(end_year, 12, 31))
        .select("sku", *period_cols, "quantity")
        .groupBy("sku", "year", "month")
        .agg(F.sum("quantity").alias("units"))
        .join(products, "sku", "left_semi")
    )


def forecast_year(monthly_df: DataFrame, products: DataFrame, year: int) -> DataFrame:
    """Compute `forecast_units` per product and month of `year`, using only earlier years.

    A single product's monthly sales are too noisy to extrapolate, so the forecast multiplies three
    aggregate estimates: total company volume with a damped trend, the month's seasonal share across
    all products, and the product's share of volume, weighted towards recent years.
    """
    history = monthly_df.where(F.col("year") < year)
    weighted = F.col("units") * F.greatest(
        F.col("year") - (year - LAST_YEAR_WEIGHT - 1), F.lit(1)
    )

    latest_units = F.max_by("units", "year")
    trend_units = F.coalesce(
        F.regr_intercept("units", F.col("year") - year), latest_units
    )
    volume = F.greatest(
        latest_units + TREND_DAMPING * (trend_units - latest_units), F.lit(0)
    )
    yearly_df = history.groupBy("year").agg(
        F.sum("units").alias("units"), F.sum(weighted).alias("weighted")
    )
    # Round to whole units so that floating-point summation order doesn't affect the result.
    scale = yearly_df.agg(
        safe_divide(safe_divide(F.round(volume), F.sum("units")), F.sum("weighted"))
    ).scalar()

    seasonality = history.groupBy("month").agg(F.sum("units").alias("month_weight"))
    product_mix = history.groupBy("sku").agg(F.sum(weighted).alias("product_weight"))
    grid = products.select("sku", explode_year_months(year)).withColumn(
        "month", F.month("month_start")
    )
    forecast = scale * F.col("month_weight") * F.col("product_weight")
    return lookup(lookup(grid, seasonality, "month"), product_mix, "sku").select(
        "sku", "month_start", F.coalesce(forecast, F.lit(0.0)).alias("forecast_units")
    )


def backtest_demand(
    sales: Rows, products: DataFrame, year: int = CLOSING_DAY.year
) -> DataFrame:
    """Return a past year's forecast with the actuals and a naive previous-year baseline."""
    monthly_df = materialize(monthly_units(sales, products, year))
    month_start = F.make_date(F.lit(year), "month", F.lit(1)).alias("month_start")
    actuals = monthly_df.groupBy("sku", month_start).agg(
        total("units", where=F.col("year") == year).alias("actual_units"),
        total("units", where=F.col("year") == year - 1).alias("naive_units"),
    )
    forecast = forecast_year(monthly_df, products, year)
    defaults = {"actual_units": 0, "naive_units": 0}
    comparison_df = lookup(forecast, actuals, ["sku", "month_start"], defaults)
    return comparison_df.select(*actuals.columns, "forecast_units")


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly demand per product and backtest the forecast on the last closed year."""
    raw = RawTables(spark, data_dir)
    backtest_df = materialize(
        backtest_demand(stage_valid_sales(raw.invoice_lines), raw.products)
    )
    actual = F.col("actual_units")
    errors = (
        F.abs(F.col("forecast_units") - actual),
        F.abs(F.col("naive_units") - actual),
    )
    log.info(
        "demand back-test: the forecast is off by %.0f units, repeating last year by %.0f",
        *backtest_df.agg(*map(total, errors)).first(),
    )
    return backtest_df
