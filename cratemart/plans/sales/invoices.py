"""Invoice totals, current-state upserts and conformance to the billing schema."""

import logging
import posixpath
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratemart.functions.numbers import zero_if_null, cents_to_pesos, sum_columns
from cratemart.operators.conform import conform_to_schema, warn_unconvertible
from cratemart.operators.dedupe import Rows
from cratemart.plans.staging.feeds import (
    AMOUNT_COLUMNS,
    amounts_in_pesos,
    get_current_invoices,
    payable_cents,
    received_before,
    stage_valid_sales,
)
from cratemart.sources.changelog import FIRST_VERSION, Batch, ChangeLog
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable, resolve_output_dir

log = logging.getLogger(__name__)

DIM_INVOICE = MartTable(
    "dim_invoice",
    """
    invoice_id bigint, outlet_id bigint, payment_type string, payment_means string, status string,
    created_on date, due_on date, paid_on date, line_count bigint, gross decimal(18,2),
    discount decimal(18,2), net decimal(18,2), isc decimal(18,2), itbis decimal(18,2),
    payable decimal(18,2)
    """,
)

INVOICE_STATE_SCHEMA = """
    invoice_id bigint, revision int, outlet_id bigint, status string, payment_means string,
    due_on date, paid_on date, inserted_in bigint, updated_in bigint
"""

BILLING_SCHEMA = """
    invoice_id string, outlet_id string, route_code string, status string, revision tinyint,
    created_on date, due_on date, printed_on date, line_count int, total_payable float,
    currency string, notes string, recurring boolean, audited boolean
"""
BILLING_DEFAULTS = {"currency": "DOP"}


def build_invoices(invoice_headers: DataFrame, sales: Rows) -> DataFrame:
    """Return one row per invoice found in the headers or the sales, with a `has_header` flag.

    Header fields come from the highest revision. Invoices without sales have totals of 0.
    """
    amount_cols = AMOUNT_COLUMNS.values()
    totals = (
        sales.select("invoice_id", *amount_cols)
        .groupBy("invoice_id")
        .agg(F.count("*").alias("line_count"), *sum_columns(*amount_cols))
    )
    payment_cols = ("payment_type", "payment_means", "created_on", "due_on", "paid_on")
    headers = get_current_invoices(
        invoice_headers, "outlet_id", "status", *payment_cols
    )
    return (
        headers.withColumn("has_header", F.lit(True))
        .join(totals, "invoice_id", "full")
        .fillna({"has_header": False})
        .withColumns(
            {name: zero_if_null(name) for name in ("line_count", *amount_cols)}
        )
        .withColumns(amounts_in_pesos())
        .withColumn(
            "discount", cents_to_pesos(F.col("gross_cents") - F.col("net_cents"))
        )
        .withColumn("payable", cents_to_pesos(payable_cents()))
    )


def get_invoice_changelog(spark: SparkSession, output_dir: str) -> ChangeLog:
    """Return the changelog of each invoice's state and its insert and last-update batch numbers."""
    path = posixpath.join(output_dir, "invoice_states")
    return ChangeLog(spark, path, INVOICE_STATE_SCHEMA, _get_latest_revisions)


def merge_revisions(states: ChangeLog, revisions: DataFrame, batch: Batch) -> None:
    """Upsert invoices. Only a higher revision overwrites an existing row, including with nulls."""
    audit_cols = dict.fromkeys(("inserted_in", "updated_in"), F.lit(batch.number))
    states.append(_get_latest_revisions(revisions.withColumns(audit_cols)), batch)


def _get_latest_revisions(states: DataFrame) -> DataFrame:
    state_cols = (
        "revision",
        "outlet_id",
        "status",
        "payment_means",
        "due_on",
        "paid_on",
    )
    # Break revision ties by earliest batch, so a duplicate row doesn't count as an update.
    latest = F.max_by(
        F.struct(*state_cols, "updated_in"), F.struct("revision", -F.col("updated_in"))
    )
    return (
        states.groupBy("invoice_id")
        .agg(latest.alias("winner"), F.min("inserted_in").alias("inserted_in"))
        .select("invoice_id", "winner.*", "inserted_in")
    )


def dim_invoice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each invoice's current header with its line totals."""
    raw = RawTables(spark, data_dir)
    return publish_invoices(
        raw.invoice_headers, stage_valid_sales(raw.invoice_lines), output_dir
    )


def publish_invoices(
    invoice_headers: DataFrame, sales: Rows, output_dir: str | None
) -> DataFrame:
    """Write the invoices that have a header, and warn about excluded orphan sales lines."""
    observation = Observation()
    orphan_line_count = F.sum(F.when(~F.col("has_header"), F.col("line_count"))).alias(
        "lines"
    )
    invoices = build_invoices(invoice_headers, sales).observe(
        observation, orphan_line_count
    )
    published = DIM_INVOICE.publish(invoices.where("has_header"), output_dir)
    if observation.get["lines"]:
        log.warning(
            "dim_invoice: %d sales have no invoice header", observation.get["lines"]
        )
    return published


def invoice_status_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_before: date = date(2025, 1, 1),
) -> DataFrame:
    """Load the initial revisions, upsert later ones, and return each invoice with its merge action."""
    revisions = RawTables(spark, data_dir).invoice_headers
    states = get_invoice_changelog(spark, resolve_output_dir(spark, output_dir))
    is_initial_load = received_before(first_load_before)
    for batch_df in (
        revisions.where(is_initial_load),
        revisions.where(~is_initial_load),
    ):
        merge_revisions(states, batch_df, states.next_batch())
    action = (
        F.when(F.col("inserted_in") > FIRST_VERSION, "inserted")
        .when(F.col("updated_in") > FIRST_VERSION, "updated")
        .otherwise("kept")
    )
    return (
        states.read()
        .withColumn("merge_action", action)
        .drop("inserted_in", "updated_in")
    )


def invoice_schema_conform(
    spark: SparkSession,
    data_dir: str,
    columns: str = BILLING_SCHEMA,
    defaults: Mapping[str, object] = BILLING_DEFAULTS,
) -> DataFrame:
    """Conform every row of the raw invoice feed to the billing schema.

    Pass DDL as `columns` to override the schema, and `defaults` for columns missing from the feed.
    """
    revisions = RawTables(spark, data_dir).invoice_headers
    schema = StructType.fromDDL(columns)
    warn_unconvertible(revisions, schema, "invoice_headers")
    return conform_to_schema(revisions, schema, defaults)
