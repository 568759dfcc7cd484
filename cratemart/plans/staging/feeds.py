"""Staging transformations that turn the raw feeds into business records."""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratemart.functions.numbers import (
    apply_rate,
    to_cents,
    zero_if_null,
    cents_to_pesos,
)
from cratemart.operators.dedupe import Feed, get_latest_records
from cratemart.operators.lookup import (
    find_hot_keys,
    misses,
    salted_lookup,
    estimate_partition_count,
)
from cratemart.policy import CLOSING_DAY, ISSUED, PAID, SALES_TAX_RATE, VOIDED
from cratemart.sources.scratch import materialize

# Maps each sale amount column in the stored tables to its equivalent column in cents.
AMOUNT_COLUMNS = {name: f"{name}_cents" for name in ("gross", "net", "isc", "itbis")}


def _sale_validation_rules() -> dict[str, Column]:
    """Return the conditions a valid sale line must satisfy, keyed by rejection reason."""
    discount = F.col("discount_pct")
    return {
        "bad_quantity": F.col("quantity") > 0,
        "bad_price": F.col("unit_price") > 0,
        "bad_discount": discount.isNull() | discount.between(0, 1),
    }


def received_before(cutoff_date: date) -> Column:
    """Return a predicate matching feed rows received before the start of `cutoff_date`."""
    return F.col("received_at") < F.lit(cutoff_date).cast("timestamp_ntz")


def stage_invoice_lines(invoice_lines: DataFrame) -> Feed:
    """Stage all invoice lines without validating them."""
    return Feed(invoice_lines, "line_id")


def stage_valid_sales(invoice_lines: DataFrame) -> Feed:
    """Stage lines with a positive quantity and price and a valid discount, and add their amounts.

    `net_cents` is `gross_cents` minus the discount. Excise tax (`isc_cents`) and sales tax
    (`itbis_cents`) both apply to the net. All amounts are whole cents, as on the printed invoice.
    """
    return _with_amounts(
        stage_invoice_lines(invoice_lines).where(
            reduce(and_, _sale_validation_rules().values())
        )
    )


def stage_sales_and_returns(invoice_lines: DataFrame) -> Feed:
    """Like `stage_valid_sales`, but include returns, which have negative quantities and amounts."""
    rules = _sale_validation_rules() | {"bad_quantity": F.col("quantity") != 0}
    return _with_amounts(
        stage_invoice_lines(invoice_lines).where(reduce(and_, rules.values()))
    )


def _with_amounts(lines: Feed) -> Feed:
    discount, excise = (
        zero_if_null(F.col(rate_col).cast("double"))
        for rate_col in ("discount_pct", "isc_pct")
    )
    return (
        lines.derive(gross_cents=F.col("quantity") * to_cents("unit_price"))
        .derive(net_cents=apply_rate("gross_cents", 1 - discount))
        .derive(
            isc_cents=apply_rate("net_cents", excise),
            itbis_cents=apply_rate("net_cents", F.lit(SALES_TAX_RATE)),
        )
    )


def payable_cents() -> Column:
    """Return the amount payable for a sale or invoice: net plus excise and sales tax."""
    return F.col("net_cents") + F.col("isc_cents") + F.col("itbis_cents")


def amounts_in_pesos() -> dict[str, Column]:
    """Return expressions that convert sale or invoice amounts from cents to pesos for storage."""
    return {
        name: cents_to_pesos(cents_col) for name, cents_col in AMOUNT_COLUMNS.items()
    }


def with_cents(stored_sales: DataFrame) -> DataFrame:
    """Add cent amounts to stored sales so builders can use them like `stage_valid_sales` output."""
    return stored_sales.withColumns(
        {
            cents_col: (F.col(name) * 100).cast("bigint")
            for name, cents_col in AMOUNT_COLUMNS.items()
        }
    )


def get_rejected_lines(invoice_lines: DataFrame) -> DataFrame:
    """Return the distinct lines that fail validation, with the first failed rule as `reason`."""
    failure_reasons = (
        F.when(~rule.eqNullSafe(True), reason)
        for reason, rule in _sale_validation_rules().items()
    )
    flagged_df = invoice_lines.withColumn("reason", F.coalesce(*failure_reasons))
    return flagged_df.where(F.col("reason").isNotNull()).distinct()


def get_current_invoices(invoice_headers: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `invoice_id` with the given columns from its latest revision."""
    revisions = invoice_headers.select("invoice_id", "revision", *columns)
    return _get_latest_per_invoice(revisions, "revision").drop("revision")


def _get_latest_per_invoice(revisions: DataFrame, version_col: str) -> DataFrame:
    """Return the latest record per invoice, repartitioning large inputs to parallelize the sort."""
    if estimated_partitions := estimate_partition_count(revisions):
        # Repartitioning shuffles every row, so deduplicate hot keys separately first to avoid skew.
        invoice_id = F.col("invoice_id")
        is_hot_key = (
            invoice_id.isin(*find_hot_keys(revisions, "invoice_id"))
            | invoice_id.isNull()
        )
        hot_df = get_latest_records(
            revisions.where(is_hot_key), ["invoice_id"], version_col
        )
        remaining_df = revisions.where(~is_hot_key.eqNullSafe(True))
        # With fewer partitions than the session setting, a join on invoice_id would shuffle again.
        shuffle_partitions = int(
            revisions.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        revisions = remaining_df.unionByName(hot_df).repartition(
            max(estimated_partitions, shuffle_partitions), invoice_id
        )
    return get_latest_records(revisions, ["invoice_id"], version_col)


def get_open_invoices(
    invoice_headers: DataFrame, as_of: date, *columns: str
) -> DataFrame:
    """Return `invoice_id` and the given columns for invoices that were open on `as_of`.

    On or after the closing day, all received revisions apply. Earlier dates use point-in-time
    state: the first revision is effective from `created_on`, a payment from `paid_on` and any
    other change from `received_at`. If no revision is effective yet, the first one is missing
    and the invoice is treated as open.
    """
    if as_of >= CLOSING_DAY:
        current_df = get_current_invoices(invoice_headers, "status", *columns)
        return current_df.where(F.col("status") == ISSUED).drop("status")
    revision = F.col("revision")
    status = F.col("status")
    event_date = F.when(revision == 1, F.col("created_on")).when(
        status == PAID, F.col("paid_on")
    )
    is_effective = F.coalesce(event_date, F.col("received_at").cast("date")) <= as_of
    revisions = invoice_headers.where(F.col("created_on") <= as_of).select(
        "invoice_id",
        *columns,
        (~is_effective | (status == ISSUED)).alias("is_open"),
        F.struct(
            is_effective, F.when(is_effective, revision).otherwise(-revision)
        ).alias("precedence"),
    )
    as_of_df = _get_latest_per_invoice(revisions, "precedence")
    return as_of_df.where("is_open").select("invoice_id", *columns)


def with_invoice(
    lines: DataFrame,
    invoice_headers: DataFrame,
    *columns: str,
    part_as: str | None = None,
) -> DataFrame:
    """Deduplicate lines and add columns from their latest invoice revision in a single shuffle.

    Very large invoices are salted across tasks. `part_as` names an output column for the salt,
    which is 0 for unsalted invoices. Grouping by invoice and salt needs no additional shuffle.
    """
    invoices = get_current_invoices(invoice_headers, *columns)
    hot_keys = find_hot_keys(lines, "invoice_id")
    return salted_lookup(
        lines,
        invoices,
        "invoice_id",
        hot_keys,
        "line_id",
        drop_copies=True,
        salt_as=part_as,
    )


def with_non_voided_invoice(
    lines: DataFrame,
    invoice_headers: DataFrame,
    *columns: str,
    part_as: str | None = None,
) -> DataFrame:
    """Like `with_invoice`, but also add `status` and drop the lines of voided invoices."""
    joined_df = with_invoice(
        lines, invoice_headers, "status", *columns, part_as=part_as
    )
    return joined_df.where(~F.col("status").eqNullSafe(VOIDED))


def exclude_voided(df: DataFrame, invoice_headers: DataFrame) -> DataFrame:
    """Drop rows whose latest invoice revision is voided. Rows without a header are kept."""
    is_voided = F.max_by(F.col("status") == VOIDED, "revision").alias("is_voided")
    voided_df = invoice_headers.groupBy("invoice_id").agg(is_voided).where("is_voided")
    return misses(df, materialize(voided_df), "invoice_id")


def stage_stock_moves(stock_moves: DataFrame) -> Feed:
    """Stage stock movements, replacing null unit counts with 0."""
    units = {
        name: zero_if_null(name).cast("bigint") for name in ("units_in", "units_out")
    }
    return Feed(stock_moves, "move_id").derive(**units)


def stage_trips(trips: DataFrame) -> Feed:
    """Stage delivery trips with validity flags for stop counts and for distance and fuel."""
    return Feed(trips, "trip_id").derive(
        stops_plausible=F.col("stops_done")
        .between(0, F.col("stops_planned"))
        .eqNullSafe(True),
        fuel_metered=(
            (F.col("distance_km") > 0) & (F.col("fuel_gallons") > 0)
        ).eqNullSafe(True),
    )


def stage_office_records(
    office_records: DataFrame, kind: str, *, with_blanks: bool = False
) -> Feed:
    """Stage back-office records of one kind, flattening that kind's struct into columns.

    Records with a null struct are dropped unless `with_blanks` is set.
    """
    records = Feed(office_records, "record_id").where(F.col("kind") == kind)
    if not with_blanks:
        records = records.where(F.col(kind).isNotNull())
    fields = office_records.schema[kind].dataType.names
    return records.derive(**{field: F.col(kind)[field] for field in fields})
