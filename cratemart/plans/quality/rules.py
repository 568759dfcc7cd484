"""Completeness, range and consistency rules."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.numbers import safe_divide
from cratemart.operators.lookup import find_hot_keys, salted_lookup
from cratemart.operators.stack import labelled, union_by_name
from cratemart.plans.staging.feeds import get_current_invoices
from cratemart.policy import PAID
from cratemart.sources.raw import RawTables

REQUIRED_LINE_COLUMNS = ("outlet_id", "sku", "quantity", "unit_price")

# The country's bounding box, which must contain every outlet and depot.
LATITUDE_BOUNDS = (18.0, 19.8)
LONGITUDE_BOUNDS = (-71.5, -68.5)


def count_rule_failures(
    df: DataFrame, failure_conditions: dict[str, Column]
) -> DataFrame:
    """Compute checked rows, failed rows and pass rate per rule in a single pass.

    A row fails only if the rule's condition is true, so a null result counts as a pass.
    """
    counts = (
        F.count_if(condition).alias(rule)
        for rule, condition in failure_conditions.items()
    )
    return (
        df.agg(F.count("*").alias("checked"), *counts)
        .unpivot("checked", [*failure_conditions], "rule_name", "failed")
        .select(
            "rule_name",
            "checked",
            "failed",
            safe_divide(F.col("checked") - F.col("failed"), "checked").alias(
                "pass_rate"
            ),
        )
    )


def check_lines(invoice_lines: DataFrame) -> DataFrame:
    """Check that invoice lines are complete, in range and not received before their sale date."""
    return count_rule_failures(
        invoice_lines,
        {
            "incomplete": reduce(or_, map(F.isnull, REQUIRED_LINE_COLUMNS)),
            "quantity": F.col("quantity") <= 0,
            "price": F.col("unit_price") <= 0,
            "discount": ~F.col("discount_pct").between(0, 1),
            "early": F.col("received_at").cast("date") < F.col("sale_date"),
        },
    )


def check_lines_against_headers(
    invoice_lines: DataFrame, invoice_headers: DataFrame
) -> DataFrame:
    """Check that each line's date and outlet match its current invoice header."""
    headers = get_current_invoices(invoice_headers, "created_on", "outlet_id")
    headers = headers.withColumnRenamed("outlet_id", "billed_outlet")
    hot_keys = find_hot_keys(invoice_lines, "invoice_id")
    joined = salted_lookup(
        invoice_lines, headers, "invoice_id", hot_keys, spread_by="line_id"
    )
    date_mismatch = F.col("sale_date") != F.col("created_on")
    outlet_mismatch = F.col("outlet_id") != F.col("billed_outlet")
    return count_rule_failures(
        joined, {"header_mismatch": date_mismatch | outlet_mismatch}
    )


def check_headers(invoice_headers: DataFrame) -> DataFrame:
    """Check that due and payment dates don't precede creation, and paid invoices have `paid_on`."""
    return count_rule_failures(
        invoice_headers,
        {
            "dates": F.least("due_on", "paid_on") < F.col("created_on"),
            "paid_undated": (F.col("status") == PAID) & F.col("paid_on").isNull(),
        },
    )


def check_trips(trips: DataFrame) -> DataFrame:
    """Check that trips have a positive distance and no more stops than planned."""
    return count_rule_failures(
        trips,
        {
            "stops": F.col("stops_done") > F.col("stops_planned"),
            "distance": F.col("distance_km") <= 0,
        },
    )


def check_coordinates(locations: DataFrame) -> DataFrame:
    """Check that coordinates are non-null and within the country's bounding box."""
    valid_latitude = F.col("latitude").between(*LATITUDE_BOUNDS)
    valid_longitude = F.col("longitude").between(*LONGITUDE_BOUNDS)
    return count_rule_failures(
        locations, {"coordinates": ~(valid_latitude & valid_longitude).eqNullSafe(True)}
    )


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the completeness, range and consistency rules on feeds and master data."""
    raw = RawTables(spark, data_dir)
    results = (
        ("invoice_lines", check_lines(raw.invoice_lines)),
        (
            "invoice_lines",
            check_lines_against_headers(raw.invoice_lines, raw.invoice_headers),
        ),
        ("invoice_headers", check_headers(raw.invoice_headers)),
        ("trips", check_trips(raw.trips)),
        ("outlets", check_coordinates(raw.outlets)),
        ("depots", check_coordinates(raw.depots)),
    )
    return union_by_name(
        labelled(result, table_name=table) for table, result in results
    )
