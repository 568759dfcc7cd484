"""Depot sales by sale type, payment type and payment means."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratemart.functions.dates import month_start
from cratemart.functions.numbers import cents_to_pesos, safe_divide, sum_columns, total
from cratemart.operators.dedupe import Rows, with_copies
from cratemart.plans.staging.feeds import stage_valid_sales, with_non_voided_invoice
from cratemart.policy import ISSUED, UNKNOWN
from cratemart.sources.raw import RawTables

_PAYMENT_MIX_COLUMNS = ["sale_type", "payment_type", "payment_means"]


def build_payment_mix(sales: Rows, invoice_headers: DataFrame) -> DataFrame:
    """Aggregate sales, unpaid net and net share by month, depot, sale type and payment type/means.

    Voided invoices are excluded. Null labels, including from missing headers, become 'Unknown'.
    """
    line_cols = ("sale_type", "quantity", "net_cents")
    lines = with_copies(sales).select(
        "line_id", "invoice_id", month_start("sale_date"), "depot_id", *line_cols
    )
    group_cols = ("month_start", "depot_id", *_PAYMENT_MIX_COLUMNS)
    payment_cols = ("payment_type", "payment_means")
    by_invoice = (
        with_non_voided_invoice(lines, invoice_headers, *payment_cols, part_as="part")
        .fillna(UNKNOWN, _PAYMENT_MIX_COLUMNS)
        .groupBy(*group_cols, "invoice_id", "part")
        .agg(
            F.count("*").alias("line_count"),
            *sum_columns("quantity", "net_cents"),
            total("net_cents", where=F.col("status") == ISSUED).alias("unpaid_cents"),
        )
    )
    # An unsalted invoice has one row per group, so only the few salted ones need a distinct count.
    invoice_id = F.col("invoice_id")
    is_unsalted = F.col("part") == 0
    invoice_count = F.count(F.when(is_unsalted, invoice_id)) + F.count_distinct(
        F.when(~is_unsalted, invoice_id)
    )
    depot_net = F.sum("net").over(Window.partitionBy("month_start", "depot_id"))
    return (
        by_invoice.groupBy(*group_cols)
        .agg(
            total("line_count").alias("line_count"),
            invoice_count.alias("invoice_count"),
            total("quantity").alias("units"),
            cents_to_pesos(total("net_cents")).alias("net"),
            cents_to_pesos(total("unpaid_cents")).alias("unpaid_net"),
        )
        .withColumn("net_share", safe_divide("net", depot_net))
    )


def sales_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each depot's monthly sales down by sale type, payment type and payment means."""
    raw = RawTables(spark, data_dir)
    return build_payment_mix(stage_valid_sales(raw.invoice_lines), raw.invoice_headers)
