"""Accounts receivable: invoice ageing and month-end balance history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import days_until
from cratemart.functions.numbers import (
    zero_if_null,
    cents_to_pesos,
    safe_divide,
    sum_columns,
    total,
)
from cratemart.operators.dedupe import Rows
from cratemart.operators.lookup import lookup
from cratemart.plans.staging.feeds import (
    get_current_invoices,
    get_open_invoices,
    payable_cents,
    stage_valid_sales,
)
from cratemart.policy import CLOSING_DAY, ISSUED, OPENING_DAY, PAID
from cratemart.sources.raw import RawTables
from cratemart.sources.spine import build_month_spine

CREDIT_PAYMENT_TYPE = "Crédito"


def _sum_by_invoice(sales: Rows, amount: Column, name: str) -> DataFrame:
    return (
        sales.select("invoice_id", amount.alias(name))
        .groupBy("invoice_id")
        .agg(*sum_columns(name))
    )


def build_invoice_ageing(
    invoice_headers: DataFrame, sales: Rows, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Return invoices outstanding on `as_of`, with their tax-inclusive amount and ageing bucket."""
    invoices = get_open_invoices(
        invoice_headers, as_of, "outlet_id", "created_on", "due_on"
    )
    unpaid = invoices.where(F.col("created_on") <= as_of)
    days_overdue = days_until("due_on", as_of)
    bucket = (
        F.when(days_overdue.isNull(), "no_due_date")
        .when(days_overdue <= 0, "current")
        .when(days_overdue <= 30, "1-30")
        .when(days_overdue <= 60, "31-60")
        .when(days_overdue <= 90, "61-90")
        .otherwise("over_90")
    )
    invoice_totals = _sum_by_invoice(sales, payable_cents(), "due_cents")
    return lookup(unpaid, invoice_totals, "invoice_id").select(
        "invoice_id",
        "outlet_id",
        "due_on",
        days_overdue.alias("days_overdue"),
        bucket.alias("bucket"),
        cents_to_pesos(zero_if_null("due_cents")).alias("amount_due"),
    )


def build_receivables_history(
    invoice_headers: DataFrame,
    sales: Rows,
    first: date = OPENING_DAY,
    last: date = CLOSING_DAY,
) -> DataFrame:
    """Compute open and overdue credit sales at each month end in the date range.

    Mean days to pay covers the invoices settled in that month. A paid invoice whose payment date
    is null or precedes its creation date is treated as settled on its creation date.
    """
    month = F.col("month_start")
    is_open = F.col("settled_in").isNull() | (month < F.col("settled_in"))
    is_overdue = is_open & (month >= F.col("overdue_from"))
    is_settled = month == F.col("settled_in")

    start_date = F.greatest("created_in", F.lit(first.replace(day=1)))
    end_date = F.least("settled_in", F.lit(last))
    vintage_months = (
        _aggregate_credit_vintages(invoice_headers, sales)
        .where(start_date <= end_date)
        .withColumn(
            "month_start",
            F.explode(F.sequence(start_date, end_date, F.expr("interval 1 month"))),
        )
    )
    return (
        build_month_spine(invoice_headers.sparkSession, first, last)
        .join(vintage_months, "month_start", "left")
        .groupBy(F.last_day(month).alias("month_end"))
        .agg(
            total("invoices", where=is_open).alias("open_invoices"),
            cents_to_pesos(total("net_cents", where=is_open)).alias("open_net"),
            cents_to_pesos(total("net_cents", where=is_overdue)).alias("overdue_net"),
            total("invoices", where=is_settled).alias("settled_invoices"),
            total("days_to_pay", where=is_settled).alias("days_to_pay"),
        )
        .withColumn("mean_days_to_pay", safe_divide("days_to_pay", "settled_invoices"))
        .drop("days_to_pay")
    )


def _aggregate_credit_vintages(invoice_headers: DataFrame, sales: Rows) -> DataFrame:
    """Aggregate credit invoices by creation month, first overdue month and settlement month.

    Invoices in a group have the same status at every month end. Exploding groups rather than
    invoices into months bounds the row count by the date range instead of the invoice volume.
    """
    date_cols = ("created_on", "due_on", "paid_on")
    invoices = get_current_invoices(
        invoice_headers, "payment_type", "status", *date_cols
    ).where(
        (F.col("payment_type") == CREDIT_PAYMENT_TYPE)
        & F.col("status").isin(ISSUED, PAID)
    )
    settled_on = F.when(F.col("status") == PAID, F.greatest("paid_on", "created_on"))
    return (
        lookup(
            invoices,
            _sum_by_invoice(sales, F.col("net_cents"), "net_cents"),
            "invoice_id",
        )
        .groupBy(
            F.trunc("created_on", "month").alias("created_in"),
            F.trunc(F.date_add("due_on", 1), "month").alias("overdue_from"),
            F.trunc(settled_on, "month").alias("settled_in"),
        )
        .agg(
            F.count("*").alias("invoices"),
            *sum_columns("net_cents"),
            F.sum(F.datediff(settled_on, "created_on")).alias("days_to_pay"),
        )
    )


def invoice_ageing(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """List invoices unpaid on `as_of` (year end by default) with amount due and days overdue."""
    raw = RawTables(spark, data_dir)
    return build_invoice_ageing(
        raw.invoice_headers, stage_valid_sales(raw.invoice_lines), as_of
    )


def receivables_month_end(
    spark: SparkSession,
    data_dir: str,
    first: date = OPENING_DAY,
    last: date = CLOSING_DAY,
) -> DataFrame:
    """Rebuild month-end snapshots of open and overdue receivables."""
    raw = RawTables(spark, data_dir)
    return build_receivables_history(
        raw.invoice_headers, stage_valid_sales(raw.invoice_lines), first, last
    )
