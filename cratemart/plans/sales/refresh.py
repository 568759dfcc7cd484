"""Incremental loads of new and late-arriving lines into the sales fact table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import month_start
from cratemart.functions.numbers import money_total
from cratemart.operators.idsets import build_id_bitmap, semi_join_ids
from cratemart.operators.lookup import lookup
from cratemart.plans.sales.facts import FACT_SALES, build_sales_fact
from cratemart.plans.staging.feeds import (
    AMOUNT_COLUMNS,
    received_before,
    stage_valid_sales,
)
from cratemart.sources.raw import RawTables
from cratemart.sources.scratch import materialize, scratch_table
from cratemart.sources.sink import resolve_output_dir

log = logging.getLogger(__name__)


def append_new_sales(
    invoice_lines: DataFrame, raw: RawTables, output_dir: str
) -> list[date]:
    """Append valid sales that are not yet in the fact table, and return the affected months.

    Existing files are not rewritten, so a line keeps the invoice status it was loaded with until
    `fact_sales` rebuilds the table; `dim_invoice` has the current status.
    """
    sales = FACT_SALES.unstored(
        stage_valid_sales(invoice_lines).rows, "line_id", output_dir
    )

    def append_facts(lines: DataFrame, headers: DataFrame) -> list[date]:
        facts = build_sales_fact(lines, headers, raw.outlets, raw.products)
        return [
            date(year, month, 1) for year, month in FACT_SALES.append(facts, output_dir)
        ]

    if not FACT_SALES.exists(raw.spark, output_dir):
        return append_facts(sales, raw.invoice_headers)
    # Materialize the inputs, since `build_sales_fact` reads them several times to size its tasks.
    # Otherwise each pass would rescan the fact table or the headers of already loaded invoices.
    required_cols = {*FACT_SALES.schema.names, *AMOUNT_COLUMNS.values()}
    with (
        scratch_table(
            sales.select([name for name in sales.columns if name in required_cols])
        ) as new_sales,
        scratch_table(build_id_bitmap(new_sales, [], "invoice_id")) as invoice_bitmap,
        scratch_table(
            semi_join_ids(
                _read_statuses_in_range(new_sales, raw), "invoice_id", invoice_bitmap
            )
        ) as headers,
    ):
        return append_facts(new_sales, headers)


def _read_statuses_in_range(sales: DataFrame, raw: RawTables) -> DataFrame:
    """Read `status` for all revisions in the sales' invoice ID range, skipping files outside it."""
    min_id, max_id = sales.agg(F.min("invoice_id"), F.max("invoice_id")).first()
    revisions = raw.invoice_headers.select("invoice_id", "revision", "status")
    return revisions.where(F.col("invoice_id").between(min_id, max_id))


def sales_late_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_before: date = date(2025, 12, 1),
) -> DataFrame:
    """Run the initial load, append late-arriving sales, and return monthly totals before and after.

    Both totals are computed from the stored fact table, so a rerun reports no change. Months with
    no new lines keep their files and are aggregated only once.
    """
    raw = RawTables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)

    def aggregate_by_month(facts: DataFrame, suffix: str) -> DataFrame:
        return facts.groupBy(month_start("sale_date")).agg(
            F.count("*").alias(f"lines_{suffix}"),
            money_total("net").alias(f"net_{suffix}"),
        )

    is_initial_load = received_before(first_load_before)
    append_new_sales(raw.invoice_lines.where(is_initial_load), raw, output_dir)
    before = materialize(
        aggregate_by_month(FACT_SALES.read(spark, output_dir), "before")
    )
    # Materialize because Spark can't skip files by `received_at`, so each pass would be a full scan.
    late_lines = materialize(raw.invoice_lines.where(~is_initial_load))
    refreshed_months = append_new_sales(late_lines, raw, output_dir)
    log.info("fact_sales: %d months gained lines", len(refreshed_months))
    refreshed_facts = FACT_SALES.read_periods(
        spark, output_dir, [(day.year, day.month) for day in refreshed_months]
    )
    is_refreshed = F.col("month_start").isin(refreshed_months)
    after = aggregate_by_month(refreshed_facts, "after").union(
        before.where(~is_refreshed.eqNullSafe(True))
    )
    monthly_totals = lookup(
        after, before, "month_start", {"lines_before": 0, "net_before": 0}
    )
    return monthly_totals.select(
        *before.columns, "lines_after", "net_after", is_refreshed.alias("refreshed")
    )
