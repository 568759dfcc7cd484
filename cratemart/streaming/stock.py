"""Streaming stock positions and alerts from stock movements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import days_until
from cratemart.functions.numbers import total
from cratemart.plans.staging.feeds import stage_stock_moves
from cratemart.policy import CLOSING_DAY
from cratemart.sources.changelog import Batch, ChangeLog
from cratemart.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

POSITION_COLUMNS = """
    depot_id bigint, sku string, stock bigint, last_move date, recent_out bigint,
    days_of_cover double, alert string
"""

# Demand lookback window, ending on the stock date. Stock covering less than a week is low.
RECENT_DAYS = 30
LOW_COVER_DAYS = 7


def rate_positions(changes: DataFrame) -> DataFrame:
    """Aggregate stock changes into positions, adding days of cover and an alert level."""
    stock = F.col("stock")
    recent_out = F.col("recent_out")
    days_of_cover = F.when(
        recent_out > 0, RECENT_DAYS * F.greatest(stock, F.lit(0)) / recent_out
    )
    alert = (
        F.when(stock <= 0, "out")
        .when(days_of_cover < LOW_COVER_DAYS, "low")
        .otherwise("ok")
    )
    return (
        changes.groupBy("depot_id", "sku")
        .agg(
            total(stock).alias("stock"),
            F.max("last_move").alias("last_move"),
            total(recent_out).alias("recent_out"),
        )
        .withColumns({"days_of_cover": days_of_cover, "alert": alert})
    )


def stream_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    today: date = CLOSING_DAY,
) -> DataFrame:
    """Maintain stock and days of cover per depot and product, flagging low stock and stockouts.

    Positions are as of `today`. Each as-of date has its own stream and table.
    """
    job = StreamJob(
        f"stock_positions_{today:%Y%m%d}", spark, data_dir, output_dir, pace
    )
    positions = ChangeLog(spark, job.path(job.name), POSITION_COLUMNS, rate_positions)

    def update_positions(moves: DataFrame, batch: Batch) -> None:
        is_recent = days_until("move_date", today) < RECENT_DAYS
        changes = moves.select(
            "depot_id",
            "sku",
            (F.col("units_in") - F.col("units_out")).alias("stock"),
            F.col("move_date").alias("last_move"),
            F.when(is_recent, F.col("units_out")).alias("recent_out"),
        )
        positions.append(rate_positions(changes), batch)

    feed = stage_stock_moves(job.feed("stock_moves")).where(F.col("move_date") <= today)
    moves = feed.rows.select(
        "move_id", "move_date", "depot_id", "sku", "units_in", "units_out"
    )
    job.run_on_new_rows(moves, "move_id", "move_date", update_positions)
    return positions.read()
