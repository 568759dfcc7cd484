"""Price elasticity of demand, estimated from invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.numbers import (
    BASIS_POINTS,
    to_basis_points,
    to_cents,
    zero_if_null,
)
from cratemart.operators.dedupe import Rows
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.sources.raw import RawTables

MIN_SALES = 30


def fit_elasticities(sales: Rows, min_sales: int = MIN_SALES) -> DataFrame:
    """Fit a least-squares regression of log quantity on log net price for each product.

    A product needs at least `min_sales` sales and two distinct prices. If its quantity is constant,
    the elasticity is 0 and `r_squared` is null, as there is no variance to explain.
    """
    # Use ten-thousandths of a cent so that price comparisons are exact.
    net_price = to_cents("unit_price") * (
        BASIS_POINTS - zero_if_null(to_basis_points("discount_pct"))
    )
    log_quantity = F.log("quantity")
    log_price = F.log(F.col("paid") / (100 * BASIS_POINTS))
    quantity_varies = F.min("quantity") < F.max("quantity")
    slope = F.regr_slope(log_quantity, log_price)
    return (
        sales.where(F.col("sku").isNotNull() & (net_price > 0))
        .select("sku", "quantity", net_price.alias("paid"))
        .groupBy("sku")
        .agg(
            F.count("*").alias("line_count"),
            F.when(quantity_varies, slope).otherwise(0.0).alias("elasticity"),
            F.regr_intercept(log_quantity, log_price).alias("intercept"),
            F.when(quantity_varies, F.regr_r2(log_quantity, log_price)).alias(
                "r_squared"
            ),
            (F.min("paid") < F.max("paid")).alias("has_two_prices"),
        )
        .where(F.col("has_two_prices") & (F.col("line_count") >= min_sales))
        .drop("has_two_prices")
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each product's price elasticity of demand from the prices actually paid."""
    return fit_elasticities(stage_valid_sales(RawTables(spark, data_dir).invoice_lines))
