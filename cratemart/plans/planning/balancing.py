"""Balance plan shares to match the target province and channel weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import in_years
from cratemart.functions.numbers import zero_if_null, cents_to_pesos, sum_columns
from cratemart.operators.dedupe import Rows
from cratemart.operators.lookup import lookup
from cratemart.operators.raking import rake
from cratemart.operators.weights import with_share
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.plans.staging.masters import get_channels, sum_by_outlet, with_outlet
from cratemart.policy import CLOSING_DAY
from cratemart.sources.raw import RawTables
from cratemart.sources.scratch import materialize

# Added to every cell's sales share so that raking can also allocate to cells with no sales.
SEED_FLOOR = 0.0001

# Maps the key of each plan dimension to its target weight column.
_WEIGHT_COLUMNS = {"province_id": "province_weight", "channel_id": "channel_weight"}


def balance_plan(
    sales: Rows,
    outlets: DataFrame,
    provinces: DataFrame,
    channels: DataFrame,
    base_year: int = CLOSING_DAY.year,
) -> DataFrame:
    """Compute base-year revenue and plan share per province and channel with positive weights.

    Raking (iterative proportional fitting) scales the sales distribution by one factor per province
    and one per channel so that the marginal totals match the target weights.
    """
    provinces, channels = (
        dimension.where(F.col("weight") > 0).select(
            key, F.col("weight").alias(weight_col)
        )
        for dimension, (key, weight_col) in zip(
            (provinces, channels), _WEIGHT_COLUMNS.items()
        )
    )
    all_channels = channels.agg(F.collect_list(F.struct("*"))).scalar()
    grid = provinces.withColumn("channels", all_channels).select(
        "*", F.inline("channels")
    )

    base_sales = sales.where(in_years("sale_date", base_year)).select(
        "outlet_id", "net_cents"
    )
    outlet_sales = with_outlet(
        sum_by_outlet(base_sales, "net_cents"), outlets, *_WEIGHT_COLUMNS
    )
    cell_sales = outlet_sales.groupBy(*_WEIGHT_COLUMNS).agg(*sum_columns("net_cents"))
    cells = materialize(
        lookup(grid.drop("channels"), cell_sales, [*_WEIGHT_COLUMNS], {"net_cents": 0})
    )
    seeded = with_share(cells, "net_cents", "sales_share").select(
        *_WEIGHT_COLUMNS,
        *_WEIGHT_COLUMNS.values(),
        cents_to_pesos("net_cents").alias(f"net_{base_year}"),
        (zero_if_null("sales_share") + SEED_FLOOR).alias("plan_share"),
    )
    return rake(seeded, "plan_share", _WEIGHT_COLUMNS).drop(*_WEIGHT_COLUMNS.values())


def projection_balancing(
    spark: SparkSession, data_dir: str, base_year: int = CLOSING_DAY.year
) -> DataFrame:
    """Derive plan shares from base-year sales, balanced to the province and channel weights."""
    raw = RawTables(spark, data_dir)
    sales = stage_valid_sales(raw.invoice_lines)
    channels = get_channels(raw.master_lists)
    return balance_plan(sales, raw.outlets, raw.provinces, channels, base_year)
