"""Profit and loss (P&L) statement per depot, from gross revenue to operating margin."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import in_years, month_start
from cratemart.functions.numbers import (
    to_cents,
    money,
    cents_to_pesos,
    sum_columns,
    total,
)
from cratemart.operators.dedupe import Rows
from cratemart.operators.stack import union_by_name
from cratemart.plans.finance.assets import compute_monthly_depreciation
from cratemart.plans.finance.payroll import get_latest_payslips
from cratemart.plans.staging.feeds import (
    stage_office_records,
    stage_trips,
    stage_valid_sales,
    exclude_voided,
)
from cratemart.plans.staging.masters import with_cost
from cratemart.policy import CLOSING_DAY
from cratemart.sources.raw import RawTables

_COST_CENTRE_MONTH_KEY = ("depot_id", "month_start")
_PNL_ITEMS = ("gross", "net", "goods", "fuel", "incidents", "wages", "depreciation")


def build_depot_pnl(
    sales: Rows, raw: RawTables, year: int = CLOSING_DAY.year
) -> DataFrame:
    """Compute revenue, costs by category and three margins per depot and month of `year`.

    Gross margin is net revenue minus cost of goods sold. Contribution also deducts fuel and
    incidents, and operating margin further deducts wages and depreciation. Voided invoices are
    excluded, unknown costs default to 0, and amounts without a depot get a null `depot_id`.
    """

    def select_costs(
        rows: Rows, date_col: str, amount_col: str, item: str
    ) -> DataFrame:
        year_rows = rows.where(in_years(date_col, year))
        return year_rows.select(
            "depot_id", month_start(date_col), to_cents(amount_col).alias(item)
        )

    payslips = get_latest_payslips(stage_office_records(raw.office_records, "payslip"))
    journals = (
        _aggregate_monthly_sales(sales.where(in_years("sale_date", year)), raw),
        select_costs(stage_trips(raw.trips), "trip_date", "fuel_cost", "fuel"),
        select_costs(
            stage_office_records(raw.office_records, "incident"),
            "record_date",
            "cost",
            "incidents",
        ),
        select_costs(payslips, "month_start", "gross_pay", "wages"),
        select_costs(
            compute_monthly_depreciation(raw.vehicles, year),
            "month_start",
            "charge",
            "depreciation",
        ),
    )

    def subtract_costs(base_col: str, *cost_cols: str) -> Column:
        return money(F.col(base_col) - sum(map(F.col, cost_cols)))

    return (
        union_by_name(journals, fill_missing=True)
        .groupBy(*_COST_CENTRE_MONTH_KEY)
        .agg(*(cents_to_pesos(total(item)).alias(item) for item in _PNL_ITEMS))
        .withColumn("gross_margin", subtract_costs("net", "goods"))
        .withColumn("contribution", subtract_costs("gross_margin", "fuel", "incidents"))
        .withColumn(
            "operating_margin", subtract_costs("contribution", "wages", "depreciation")
        )
    )


def _aggregate_monthly_sales(sales: Rows, raw: RawTables) -> DataFrame:
    amount_cols = ("gross_cents", "net_cents")
    key_cols = ("invoice_id", "depot_id", "sku")
    lines = sales.select(*key_cols, month_start("sale_date"), "quantity", *amount_cols)
    return (
        with_cost(exclude_voided(lines, raw.invoice_headers), raw.products)
        .groupBy(*_COST_CENTRE_MONTH_KEY)
        .agg(*sum_columns(*amount_cols, "cost_cents"))
        .toDF(*_COST_CENTRE_MONTH_KEY, "gross", "net", "goods")
    )


def depot_pnl(
    spark: SparkSession, data_dir: str, year: int = CLOSING_DAY.year
) -> DataFrame:
    """Report each depot's monthly profit after goods, fuel, incidents, wages and depreciation."""
    raw = RawTables(spark, data_dir)
    return build_depot_pnl(stage_valid_sales(raw.invoice_lines), raw, year)
