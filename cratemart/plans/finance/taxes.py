"""Monthly statement of sales tax (ITBIS) and excise tax (ISC)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import month_start
from cratemart.functions.numbers import zero_if_null, cents_to_pesos, sum_columns, total
from cratemart.operators.dedupe import Rows, with_copies
from cratemart.plans.staging.feeds import (
    stage_sales_and_returns,
    with_non_voided_invoice,
)
from cratemart.policy import SALES_TAX_RATE
from cratemart.sources.raw import RawTables


def build_tax_statement(lines: Rows, invoice_headers: DataFrame) -> DataFrame:
    """Compute taxable base and tax for sales and returns, and net tax due, by month, tax and rate.

    Voided invoices are excluded; lines without a matching header are included.
    """
    taxable_lines = with_copies(lines).select(
        "line_id",
        "invoice_id",
        month_start("sale_date"),
        zero_if_null("isc_pct").alias("isc_rate"),
        (F.col("quantity") < 0).alias("is_return"),
        "net_cents",
        "isc_cents",
        "itbis_cents",
    )
    taxes = {
        "ITBIS": (F.lit(SALES_TAX_RATE), "itbis_cents"),
        "ISC": (F.col("isc_rate"), "isc_cents"),
    }
    tax_structs = (
        F.struct(
            F.lit(tax),
            rate.cast("decimal(5,4)").alias("rate"),
            F.col(amount_col).alias("amount"),
        )
        for tax, (rate, amount_col) in taxes.items()
    )
    is_return = F.col("is_return")
    return (
        with_non_voided_invoice(taxable_lines, invoice_headers)
        .groupBy("month_start", "isc_rate", "is_return")
        .agg(
            F.count("*").alias("line_count"),
            *sum_columns("net_cents", "isc_cents", "itbis_cents"),
        )
        .select("*", F.inline(F.array(*tax_structs)).alias("tax", "rate", "tax_cents"))
        .groupBy("month_start", "tax", "rate")
        .agg(
            *sum_columns("line_count"),
            cents_to_pesos(total("net_cents", where=~is_return)).alias("sales_base"),
            cents_to_pesos(total("tax_cents", where=~is_return)).alias("sales_tax"),
            cents_to_pesos(-total("net_cents", where=is_return)).alias("returns_base"),
            cents_to_pesos(-total("tax_cents", where=is_return)).alias("returns_tax"),
            cents_to_pesos(total("tax_cents")).alias("tax_due"),
        )
    )


def tax_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales tax and excise by rate, net of returns and excluding voided invoices."""
    raw = RawTables(spark, data_dir)
    return build_tax_statement(
        stage_sales_and_returns(raw.invoice_lines), raw.invoice_headers
    )
