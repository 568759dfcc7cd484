"""Streaming jobs over invoice lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratemart.functions.dates import days_until, month_start
from cratemart.functions.numbers import money, cents_to_pesos, sum_columns, total
from cratemart.operators.stack import labelled
from cratemart.plans.sales.facts import FACT_SALES, SALES_QUARANTINE
from cratemart.plans.sales.refresh import append_new_sales
from cratemart.plans.staging.feeds import get_rejected_lines, stage_valid_sales
from cratemart.plans.staging.masters import with_outlet, with_region
from cratemart.policy import CLOSING_DAY
from cratemart.session import run_concurrently
from cratemart.sources.changelog import Batch, ChangeLog
from cratemart.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

DAILY_TOTAL_COLUMNS = """
    sale_date date, region string, line_count bigint, units bigint, net decimal(18,2),
    late_lines bigint, late_net decimal(18,2)
"""
SESSION_COLUMNS = """
    outlet_id bigint, first_sale date, last_sale date, line_count bigint, net decimal(18,2)
"""

# Sales received more than this many days after the sale date count as late.
ALLOWED_LATENESS_DAYS = 7

# A purchase session ends when a customer is inactive for more than this many days.
SESSION_GAP_DAYS = 60


def stream_sales_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Write each line once to the sales fact or quarantine table, and summarize both by month."""
    job = StreamJob("sales_ingest", spark, data_dir, output_dir, pace)

    # Both writes skip lines that are already stored, so replays are idempotent without a batch ID.
    def ingest(lines: DataFrame, _batch: Batch | None = None) -> None:
        def quarantine() -> None:
            rejected = SALES_QUARANTINE.unstored(
                get_rejected_lines(lines), "line_id", job.output_dir
            )
            SALES_QUARANTINE.append(rejected, job.output_dir)

        run_concurrently(
            spark, lambda: append_new_sales(lines, job.raw, job.output_dir), quarantine
        )

    job.run(job.feed("invoice_lines"), ingest)
    if not SALES_QUARANTINE.exists(spark, job.output_dir):
        ingest(job.raw.invoice_lines.limit(0))

    month = month_start("sale_date")
    loaded = labelled(
        FACT_SALES.read(spark, job.output_dir).select(month, "net"), outcome="loaded"
    )
    quarantined = SALES_QUARANTINE.read(spark, job.output_dir)
    quarantined = quarantined.select(month, F.col("reason").alias("outcome"))
    return (
        loaded.unionByName(quarantined, allowMissingColumns=True)
        .groupBy("month_start", "outcome")
        .agg(F.count("*").alias("line_count"), money(F.sum("net")).alias("net"))
    )


def daily_region_totals(
    sales: DataFrame, outlets: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Aggregate sales by day and region, with separate totals for late-arriving lines."""
    is_late = (
        F.datediff(F.col("received_at").cast("date"), "sale_date")
        > ALLOWED_LATENESS_DAYS
    )
    metrics = {
        "line_count": F.count_if(~is_late),
        "units": total("quantity", where=~is_late),
        "net": total("net_cents", where=~is_late),
        "late_lines": F.count_if(is_late),
        "late_net": total("net_cents", where=is_late),
    }
    daily = sales.groupBy("outlet_id", "sale_date").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    return (
        with_region(with_outlet(daily, outlets, "province_id"), provinces)
        .groupBy("sale_date", "region")
        .agg(*sum_columns(*metrics))
        .withColumns({amount: cents_to_pesos(amount) for amount in ("net", "late_net")})
    )


def _merge_totals(parts: DataFrame) -> DataFrame:
    group_keys = ("sale_date", "region")
    return parts.groupBy(*group_keys).agg(
        *sum_columns(*parts.drop(*group_keys).columns)
    )


def stream_daily_region_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily sales totals per region, counting late-arriving lines separately."""
    job = StreamJob("daily_region_sales", spark, data_dir, output_dir, pace)
    totals = ChangeLog(spark, job.path(job.name), DAILY_TOTAL_COLUMNS, _merge_totals)

    def update_totals(sales: DataFrame, batch: Batch) -> None:
        totals.append(
            daily_region_totals(sales, job.raw.outlets, job.raw.provinces), batch
        )

    sales = stage_valid_sales(job.feed("invoice_lines")).rows.select(
        "line_id", "sale_date", "received_at", "outlet_id", "quantity", "net_cents"
    )
    job.run_on_new_rows(sales, "line_id", "sale_date", update_totals)
    return totals.read()


def join_spells(spells: DataFrame) -> DataFrame:
    """Merge each outlet's sessions that overlap or are at most `SESSION_GAP_DAYS` apart."""
    window = Window.partitionBy("outlet_id").orderBy("first_sale", "last_sale")
    previous_end = F.max("last_sale").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn("pause", F.datediff("first_sale", previous_end))
        .withColumn(
            "pauses", F.count_if(F.col("pause") > SESSION_GAP_DAYS).over(window)
        )
        .groupBy("outlet_id", "pauses")
        .agg(
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
            F.sum("line_count").alias("line_count"),
            F.sum("net").alias("net"),
        )
        .drop("pauses")
    )


def stream_outlet_silence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    today: date = CLOSING_DAY,
) -> DataFrame:
    """Sessionize each customer's purchases and flag the sessions closed by inactivity."""
    job = StreamJob("buying_spells", spark, data_dir, output_dir, pace)
    sessions = ChangeLog(spark, job.path(job.name), SESSION_COLUMNS, join_spells)

    def update_sessions(sales: DataFrame, batch: Batch) -> None:
        # Pre-aggregate into single-day sessions, so even the largest account has one row per day.
        daily = sales.groupBy("outlet_id", F.col("sale_date").alias("first_sale")).agg(
            F.count("*").alias("line_count"),
            cents_to_pesos(F.sum("net_cents")).alias("net"),
        )
        sessions.append(
            join_spells(daily.withColumn("last_sale", F.col("first_sale"))), batch
        )

    sales = stage_valid_sales(job.feed("invoice_lines")).where(
        F.col("outlet_id").isNotNull()
    )
    lines = sales.rows.select("line_id", "sale_date", "outlet_id", "net_cents")
    job.run_on_new_rows(lines, "line_id", "sale_date", update_sessions)

    has_later_session = F.col("last_sale") < F.max("last_sale").over(
        Window.partitionBy("outlet_id")
    )
    is_expired = days_until("last_sale", today) > SESSION_GAP_DAYS
    return sessions.read().withColumn("went_silent", has_later_session | is_expired)
