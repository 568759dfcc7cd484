"""Revenue and margin mix analysis against the prior year and the plan."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratemart.functions.dates import in_years
from cratemart.functions.numbers import (
    money_total,
    zero_if_null,
    cents_to_pesos,
    safe_divide,
    sum_columns,
    total,
)
from cratemart.operators.dedupe import Rows
from cratemart.operators.lookup import lookup
from cratemart.operators.stack import labelled, union_by_name
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.plans.staging.masters import (
    get_channels,
    sum_by_outlet,
    with_cost,
    with_outlet,
    with_region,
)
from cratemart.policy import CLOSING_DAY
from cratemart.sources.raw import RawTables


def decompose_margin_change(
    sales: Rows,
    products: DataFrame,
    outlets: DataFrame,
    provinces: DataFrame,
    year: int = CLOSING_DAY.year,
) -> DataFrame:
    """Decompose each region's year-over-year margin change into volume, price and mix effects.

    Volume is the change in units times prior-year margin per unit. Price is the change in net unit
    price times current units, for products sold in both years. Mix is the residual. `volume_trap`
    flags regions that sold more units at a lower margin rate. Products with unknown cost are excluded.
    """
    lines = sales.where(in_years("sale_date", year - 1, year)).select(
        "outlet_id",
        "sku",
        (F.year("sale_date") == year).alias("is_new"),
        "quantity",
        "net_cents",
    )
    by_province = (
        with_outlet(
            sum_by_outlet(lines, "quantity", "net_cents"), outlets, "province_id"
        )
        .groupBy("province_id", "sku", "is_new")
        .agg(F.sum("quantity").alias("units"), *sum_columns("net_cents"))
    )
    sales_with_cost = with_cost(with_region(by_province, provinces), products, "units")
    period_filters = {"old": ~F.col("is_new"), "new": F.col("is_new")}
    by_product = (
        sales_with_cost.dropna(subset="cost_cents")
        .withColumn("net", cents_to_pesos("net_cents"))
        .withColumn("margin", cents_to_pesos(F.col("net_cents") - F.col("cost_cents")))
        .groupBy("region", "sku")
        .agg(
            *(
                _aggregate_metrics(F.col, condition).alias(period)
                for period, condition in period_filters.items()
            )
        )
    )

    prior, current = F.col("old"), F.col("new")
    price_effect = current.units * (
        safe_divide(current.net, current.units) - safe_divide(prior.net, prior.units)
    )
    by_region = by_product.groupBy("region").agg(
        _aggregate_metrics(prior.getField).alias("old"),
        _aggregate_metrics(current.getField).alias("new"),
        total(price_effect).alias("price_effect"),
    )
    volume_effect = (current.units - prior.units) * safe_divide(
        prior.margin, prior.units
    )
    mix_effect = (
        (current.margin - prior.margin).cast("double")
        - volume_effect
        - F.col("price_effect")
    )
    # Cross-multiply so that rounding in a division can't make equal rates differ.
    rate_decreased = (
        (prior.net > 0)
        & (current.net > 0)
        & (current.margin * prior.net < prior.margin * current.net)
    )
    return by_region.where((prior.units > 0) & (current.units > 0)).select(
        "region",
        prior.units.alias(f"units_{year - 1}"),
        current.units.alias(f"units_{year}"),
        prior.margin.alias(f"margin_{year - 1}"),
        current.margin.alias(f"margin_{year}"),
        volume_effect.alias("volume_effect"),
        "price_effect",
        mix_effect.alias("mix_effect"),
        ((current.units > prior.units) & rate_decreased).alias("volume_trap"),
    )


def _aggregate_metrics(
    get_column: Callable[[str], Column], where: Column | None = None
) -> Column:
    return F.struct(
        total(get_column("units"), where).alias("units"),
        money_total(get_column("net"), where).alias("net"),
        money_total(get_column("margin"), where).alias("margin"),
    )


def compare_shares_with_plan(sales: Rows, raw: RawTables) -> DataFrame:
    """Compare actual revenue share with share of planned weight per province, channel and product.

    A sale with no matching member in one dimension still counts toward the other two.
    """
    dimensions = {
        "province": (raw.provinces, "province_id"),
        "channel": (get_channels(raw.master_lists), "channel_id"),
        "product": (raw.products, "sku"),
    }
    keys = {
        dimension: F.col(key).cast("string")
        for dimension, (_, key) in dimensions.items()
    }
    members = union_by_name(
        labelled(
            dim_df.select(keys[dimension].alias("member_key"), "weight"), axis=dimension
        )
        for dimension, (dim_df, _) in dimensions.items()
    )
    by_outlet = sum_by_outlet(
        sales.select("outlet_id", "sku", "net_cents"), "net_cents"
    )
    enriched_sales = with_outlet(by_outlet, raw.outlets, "province_id", "channel_id")
    member_keys = [key.alias(dimension) for dimension, key in keys.items()]
    revenue = (
        enriched_sales.groupBy("province_id", "channel_id", "sku")
        .agg(*sum_columns("net_cents"))
        .unpivot("net_cents", member_keys, "axis", "member_key")
        .groupBy("axis", "member_key")
        .agg(*sum_columns("net_cents"))
    )
    dimension_window = Window.partitionBy("axis")
    actual_share = safe_divide("net_cents", F.sum("net_cents").over(dimension_window))
    planned_share = safe_divide(
        zero_if_null("weight"), F.sum("weight").over(dimension_window)
    )
    return lookup(members, revenue, ["axis", "member_key"], {"net_cents": 0}).select(
        "axis",
        "member_key",
        cents_to_pesos("net_cents").alias("net"),
        actual_share.alias("actual_share"),
        planned_share.alias("planned_share"),
        safe_divide(actual_share, planned_share).alias("share_index"),
    )


def price_volume_mix(
    spark: SparkSession, data_dir: str, year: int = CLOSING_DAY.year
) -> DataFrame:
    """Attribute each region's margin change to volume, price and product mix."""
    raw = RawTables(spark, data_dir)
    sales = stage_valid_sales(raw.invoice_lines)
    return decompose_margin_change(
        sales, raw.products, raw.outlets, raw.provinces, year
    )


def market_share_vs_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the revenue share of each province, channel and product with its planned weight."""
    raw = RawTables(spark, data_dir)
    return compare_shares_with_plan(stage_valid_sales(raw.invoice_lines), raw)
