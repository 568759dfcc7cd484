"""Daily alerts for the action centre."""

import posixpath
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import days_until
from cratemart.operators.dedupe import Rows, with_copies
from cratemart.operators.stack import labelled, union_by_name
from cratemart.plans.staging.feeds import (
    stage_stock_moves,
    get_open_invoices,
    stage_trips,
    stage_valid_sales,
)
from cratemart.policy import CLOSING_DAY
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import resolve_output_dir, write_parquet

# Alert when the days since the last sale are in this range. Beyond it, the customer counts as lost.
INACTIVE_FROM_DAYS = 90
LOST_AFTER_DAYS = 365

PAYMENT_GRACE_DAYS = 30
MIN_STOP_RATE = Decimal("0.85")


def _alert_columns(
    subject_col: str, measure: Column, sku: Column | None = None
) -> list[Column]:
    return [
        F.col(subject_col).alias("subject_id"),
        (F.lit("") if sku is None else sku).alias("sku"),
        measure.cast("bigint").alias("measure"),
    ]


def find_inactive_outlets(sales: Rows, today: date) -> DataFrame:
    """Return outlets that are inactive but not yet lost, with the days since their last sale."""
    days_inactive = days_until("last_sale", today)
    return (
        with_copies(sales)
        .where(F.col("sale_date").between(today - timedelta(LOST_AFTER_DAYS), today))
        .groupBy("outlet_id")
        .agg(F.max("sale_date").alias("last_sale"))
        .where(days_inactive >= INACTIVE_FROM_DAYS)
        .select(*_alert_columns("outlet_id", days_inactive))
    )


def find_overdue_outlets(invoice_headers: DataFrame, today: date) -> DataFrame:
    """Return outlets with unpaid invoices past the grace period, and their invoice counts."""
    return (
        get_open_invoices(invoice_headers, today, "outlet_id", "due_on")
        .where(days_until("due_on", today) > PAYMENT_GRACE_DAYS)
        .groupBy("outlet_id")
        .agg(F.count("*").alias("invoices"))
        .select(*_alert_columns("outlet_id", F.col("invoices")))
    )


def find_stockouts(stock_moves: Rows, today: date) -> DataFrame:
    """Return the depot and SKU pairs that are out of stock, with their recorded stock balance."""
    return (
        stock_moves.where(F.col("move_date") <= today)
        .select(
            "depot_id", "sku", (F.col("units_in") - F.col("units_out")).alias("change")
        )
        .groupBy("depot_id", "sku")
        .agg(F.sum("change").alias("stock"))
        .where(F.col("stock") <= 0)
        .select(*_alert_columns("depot_id", F.col("stock"), sku=F.col("sku")))
    )


def find_underperforming_routes(trips: Rows, today: date) -> DataFrame:
    """Return routes below `MIN_STOP_RATE` for the year to date, with their missed stop counts."""
    is_year_to_date = F.col("trip_date").between(date(today.year, 1, 1), today)
    return (
        trips.where(is_year_to_date & F.col("stops_plausible"))
        .select("route_id", "stops_planned", "stops_done")
        .groupBy("route_id")
        .agg(F.sum("stops_planned").alias("planned"), F.sum("stops_done").alias("done"))
        .where(F.col("done") < F.col("planned") * MIN_STOP_RATE)
        .select(*_alert_columns("route_id", F.col("planned") - F.col("done")))
    )


def build_alerts(
    sales: Rows,
    invoice_headers: DataFrame,
    stock_moves: Rows,
    trips: Rows,
    today: date = CLOSING_DAY,
) -> DataFrame:
    """Union all four alert types. `subject_id` identifies the affected outlet, depot or route."""
    alerts_by_type = {
        "silent_outlet": find_inactive_outlets(sales, today),
        "overdue_outlet": find_overdue_outlets(invoice_headers, today),
        "out_of_stock": find_stockouts(stock_moves, today),
        "failing_route": find_underperforming_routes(trips, today),
    }
    alerts = union_by_name(
        labelled(df, alert_type=alert_type) for alert_type, df in alerts_by_type.items()
    )
    return alerts.where(F.col("subject_id").isNotNull())


def action_center_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = CLOSING_DAY,
) -> DataFrame:
    """Write the day's customer, stock and route alerts, leaving other date partitions unchanged."""
    raw = RawTables(spark, data_dir)
    sales = stage_valid_sales(raw.invoice_lines)
    stock_moves = stage_stock_moves(raw.stock_moves)
    alerts = build_alerts(
        sales, raw.invoice_headers, stock_moves, stage_trips(raw.trips), today
    )
    path = posixpath.join(
        resolve_output_dir(spark, output_dir), "alerts", f"alert_date={today}"
    )
    write_parquet(alerts, path)
    return spark.read.schema(alerts.schema).parquet(path)
