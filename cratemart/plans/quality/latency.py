"""Ingestion latency metrics for the source feeds."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratemart.functions.dates import month_start
from cratemart.functions.numbers import safe_divide, total
from cratemart.operators.dedupe import Feed, Rows
from cratemart.operators.stack import labelled, union_by_name
from cratemart.sources.raw import RawTables
from cratemart.sources.schemas import EVENT_FEEDS

# Feeds required for the financial close. Field observations don't block it, so are excluded.
MONITORED_FEEDS = ("invoice_lines", "stock_moves", "trips", "office_records")

MAX_ON_TIME_LAG_DAYS = 1
LAG_QUANTILE = Decimal("0.95")


def select_arrival_times(feed_name: str, rows: Rows, date_col: str) -> DataFrame:
    """Select each row's business date (`day`) and `received_at`, labelled with the feed name."""
    return labelled(
        rows.select(F.col(date_col).alias("day"), "received_at"), feed=feed_name
    )


def measure_latency(arrival_times: DataFrame) -> DataFrame:
    """Compute lag statistics per feed and business month from `select_arrival_times` output.

    Lags are whole days, so their histogram is small and gives an exact quantile.
    """
    lag, row_count = F.col("lag"), F.col("rows")
    histogram = (
        arrival_times.withColumn(
            "lag", F.datediff(F.col("received_at").cast("date"), "day")
        )
        .groupBy("feed", month_start("day"), "lag")
        .agg(
            F.count("*").alias("rows"),
            F.max("received_at").alias("last_received"),
            F.max("day").alias("newest_date"),
        )
    )
    window = Window.partitionBy("feed", "month_start")
    reaches_quantile = (
        F.sum(row_count).over(window.orderBy(lag))
        >= F.sum(row_count).over(window) * LAG_QUANTILE
    )
    return (
        histogram.withColumn("covering_lag", F.when(reaches_quantile, lag))
        .groupBy("feed", "month_start")
        .agg(
            total(row_count).alias("row_count"),
            total(row_count, where=lag > MAX_ON_TIME_LAG_DAYS).alias("late_rows"),
            safe_divide(total(lag * row_count), total(row_count)).alias("mean_lag"),
            F.min("covering_lag").alias("p95_lag"),
            F.max(lag).alias("max_lag"),
            F.max("last_received").alias("last_received"),
            F.max("newest_date").alias("newest_date"),
        )
    )


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion latency per feed after deduplicating redelivered rows."""
    raw = RawTables(spark, data_dir)
    feeds = (
        select_arrival_times(name, Feed(raw.read(name), key), date_col)
        for name, (key, date_col) in EVENT_FEEDS.items()
        if name in MONITORED_FEEDS
    )
    return measure_latency(union_by_name(feeds))
