"""Stock levels, valuation and stockouts per depot and product.

Stock is computed by move date rather than ingestion time, and can go negative when a receipt is
posted late.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratemart.functions.numbers import cents_to_pesos, sum_columns
from cratemart.operators.dedupe import Rows
from cratemart.operators.ordering import Blocks
from cratemart.operators.recurrence import linear_recurrence
from cratemart.plans.staging.feeds import stage_stock_moves
from cratemart.plans.staging.masters import with_cost
from cratemart.policy import CLOSING_DAY
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable

FACT_INVENTORY = MartTable(
    "fact_inventory",
    """
    depot_id bigint, sku string, move_date date, units_in bigint, units_out bigint,
    closing_stock bigint, stock_value decimal(18,2)
    """,
)

STOCK_POSITION_KEY = ("depot_id", "sku")


def compute_daily_stock(moves: Rows) -> DataFrame:
    """Compute units in, units out and `closing_stock` per depot, SKU and day with stock moves.

    Moves are pre-aggregated by day, so even a skewed window partition has at most one row per day.
    """
    window = Window.partitionBy(*STOCK_POSITION_KEY).orderBy("move_date")
    return (
        moves.select(*STOCK_POSITION_KEY, "move_date", "units_in", "units_out")
        .groupBy(*STOCK_POSITION_KEY, "move_date")
        .agg(*sum_columns("units_in", "units_out"))
        .withColumn(
            "closing_stock", F.sum(F.col("units_in") - F.col("units_out")).over(window)
        )
    )


def build_inventory(moves: Rows, products: DataFrame) -> DataFrame:
    """Value daily stock at the catalogue's standard cost."""
    valued = with_cost(compute_daily_stock(moves), products, units="closing_stock")
    return valued.withColumn("stock_value", cents_to_pesos("cost_cents"))


def find_stockout_periods(moves: Rows, as_of: date = CLOSING_DAY) -> DataFrame:
    """Find periods of consecutive days with closing stock <= 0 per depot and SKU, up to `as_of`."""
    window = Window.partitionBy(*STOCK_POSITION_KEY).orderBy("move_date")
    in_stock = F.col("closing_stock") > 0
    valid_to = F.coalesce(F.date_sub(F.lead("move_date").over(window), 1), F.lit(as_of))
    start = F.min("move_date")
    end = F.max("holds_until")
    return (
        compute_daily_stock(moves.where(F.col("move_date") <= as_of))
        # Gaps and islands: the running count of in-stock days is constant within a stockout.
        .withColumns(
            {"spell": F.count_if(in_stock).over(window), "holds_until": valid_to}
        )
        .where(~in_stock)
        .groupBy(*STOCK_POSITION_KEY, "spell")
        .agg(
            start.alias("start_date"),
            end.alias("end_date"),
            (F.datediff(end, start) + 1).alias("days_out"),
            F.min("closing_stock").alias("lowest_stock"),
            (end == as_of).alias("ongoing"),
        )
        .drop("spell")
    )


def compute_moving_average_cost(moves: Rows) -> DataFrame:
    """Compute the stock and moving average cost after each move, and the cost of units issued.

    Within a move, receipts are applied before issues. A receipt with a unit cost updates the
    weighted average, or resets it if there is no prior average or no positive stock on hand.
    """
    order_cols = ("move_date", "move_id")
    units_in = F.col("units_in")
    unit_cost = F.col("unit_cost").cast("double")
    is_costed = (units_in > 0) & unit_cost.isNotNull()
    deltas = moves.select(
        *STOCK_POSITION_KEY, *order_cols, "units_in", "units_out", "unit_cost"
    ).withColumns(
        {"change": units_in - F.col("units_out"), "receipts": is_costed.cast("int")}
    )
    running_totals = Blocks.by_range(deltas, STOCK_POSITION_KEY, order_cols).accumulate(
        "change", "receipts"
    )

    stock_before = F.col("running_change") - F.col("change")
    has_prior_average = F.col("running_receipts") > F.col("receipts")
    prior_units = F.when(
        has_prior_average & (stock_before > 0), stock_before
    ).otherwise(0)
    costed = linear_recurrence(
        Blocks(running_totals, STOCK_POSITION_KEY, order_cols),
        keep=F.when(is_costed, prior_units / (prior_units + units_in)).otherwise(1.0),
        add=F.when(
            is_costed, unit_cost * (units_in / (prior_units + units_in))
        ).otherwise(0.0),
        name="average",
    )
    average_cost = F.when(F.col("running_receipts") > 0, F.col("average"))
    return costed.select(
        "move_id",
        *STOCK_POSITION_KEY,
        "move_date",
        F.col("running_change").alias("stock_after"),
        average_cost.alias("average_cost"),
        (F.col("units_out") * average_cost).alias("issue_cost"),
    )


def fact_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily movements, closing stock and stock value per depot and product."""
    raw = RawTables(spark, data_dir)
    inventory = build_inventory(stage_stock_moves(raw.stock_moves), raw.products)
    return FACT_INVENTORY.publish(inventory, output_dir)


def stockout_spells(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Report continuous stockout periods per depot and product."""
    return find_stockout_periods(
        stage_stock_moves(RawTables(spark, data_dir).stock_moves), as_of
    )


def inventory_moving_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value stock and issues at moving average cost."""
    return compute_moving_average_cost(
        stage_stock_moves(RawTables(spark, data_dir).stock_moves)
    )
