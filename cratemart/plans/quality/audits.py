"""Audits of excise rates, discounts and individual invoices."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratemart.functions.dates import in_years
from cratemart.functions.draws import uniform_hash
from cratemart.functions.numbers import apply_rate, zero_if_null, cents_to_pesos, total
from cratemart.functions.text import recode
from cratemart.operators.dedupe import Rows
from cratemart.operators.lookup import enrich, lookup
from cratemart.operators.ordering import top_per_group
from cratemart.plans.dimensions.product import (
    EXCISE_KEY,
    get_excise_rates,
    with_excise_key,
)
from cratemart.plans.staging.feeds import stage_invoice_lines, stage_valid_sales
from cratemart.plans.staging.masters import normalise_segment
from cratemart.policy import CLOSING_DAY, DEFAULT_SEGMENT, SEED
from cratemart.sources.raw import RawTables

RATE_TYPE = "decimal(5,4)"

# Maximum allowed discount per customer segment.
DISCOUNT_CEILINGS = {
    "A": Decimal("0.15"),
    "B": Decimal("0.10"),
    "C+": Decimal("0.07"),
    "C-": Decimal("0.05"),
    "D": Decimal("0.02"),
    "E": Decimal("0.00"),
}

INVOICES_PER_AUDIT = 3


def audit_excise(
    products: DataFrame,
    master_lists: DataFrame,
    lines: Rows,
    year: int = CLOSING_DAY.year,
) -> DataFrame:
    """Compare each product's matching excise rates with each other and with the invoiced rates.

    The product dimension silently takes the first match. This audit returns one row per match,
    or a single row with a rate of 0 for an unmatched product.
    """
    matches = enrich(
        with_excise_key(products),
        get_excise_rates(master_lists),
        EXCISE_KEY,
        on_duplicate="fan_out",
    ).select(
        "sku", "entry_id", zero_if_null("isc_rate").cast(RATE_TYPE).alias("isc_rate")
    )
    charged_rates = (
        lines.where(in_years("sale_date", year))
        .select("sku", zero_if_null("isc_pct").alias("charged_rate"))
        .groupBy("sku", "charged_rate")
        .agg(F.count("*").alias("lines"))
    )
    rate_mismatch = F.col("charged_rate") != F.col("isc_rate")
    sku_window = Window.partitionBy("sku")
    has_conflict = F.min("isc_rate").over(sku_window) != F.max("isc_rate").over(
        sku_window
    )
    return (
        matches.join(charged_rates, "sku", "left")
        .groupBy(*matches.columns)
        .agg(total("lines", where=rate_mismatch).alias("lines_differing"))
        .select(
            "sku",
            "entry_id",
            F.count("entry_id").over(sku_window).alias("match_count"),
            "isc_rate",
            has_conflict.alias("conflicting"),
            "lines_differing",
        )
    )


def audit_discounts(sales: Rows, outlets: DataFrame) -> DataFrame:
    """Return sales whose discount exceeds the customer's ceiling, with the excess amount.

    Walk-ins and customers without a valid segment fall back to `DEFAULT_SEGMENT`.
    """
    segments = outlets.select("outlet_id", normalise_segment().alias("segment"))
    discounted = sales.where(
        F.col("discount_pct") > min(DISCOUNT_CEILINGS.values())
    ).select(
        "line_id", "sale_date", "outlet_id", "seller_id", "discount_pct", "gross_cents"
    )
    excess_pct = F.col("discount_pct") - F.col("ceiling_pct")
    return (
        lookup(discounted, segments, "outlet_id", {"segment": DEFAULT_SEGMENT})
        .withColumn("ceiling_pct", recode("segment", DISCOUNT_CEILINGS).cast(RATE_TYPE))
        .where(excess_pct > 0)
        .select(
            "line_id",
            "sale_date",
            "outlet_id",
            "seller_id",
            "segment",
            "discount_pct",
            "ceiling_pct",
            cents_to_pesos(apply_rate("gross_cents", excess_pct)).alias(
                "excess_amount"
            ),
        )
    )


def sample_invoices(
    invoice_lines: DataFrame, size: int = INVOICES_PER_AUDIT, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of up to `size` invoices per seller and year."""
    group_cols = ["seller_id", "sale_year"]
    invoices = (
        invoice_lines.where(F.col("seller_id").isNotNull())
        .select("seller_id", F.year("sale_date").alias("sale_year"), "invoice_id")
        .distinct()
    )
    populations = invoices.groupBy(*group_cols).agg(F.count("*").alias("population"))
    hash_order = [
        uniform_hash("audit", *group_cols, "invoice_id", seed=seed),
        "invoice_id",
    ]
    sampled = top_per_group(invoices, group_cols, hash_order, size, "slot")
    return sampled.join(populations, group_cols).select(
        *group_cols, "slot", "invoice_id", "population"
    )


def excise_match_audit(
    spark: SparkSession, data_dir: str, year: int = CLOSING_DAY.year
) -> DataFrame:
    """Report missing, duplicate and conflicting excise rates, and lines charged at another rate."""
    raw = RawTables(spark, data_dir)
    return audit_excise(
        raw.products, raw.master_lists, stage_invoice_lines(raw.invoice_lines), year
    )


def discount_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales whose discount exceeds the ceiling of the customer's segment."""
    raw = RawTables(spark, data_dir)
    return audit_discounts(stage_valid_sales(raw.invoice_lines), raw.outlets)


def invoice_audit_sample(
    spark: SparkSession, data_dir: str, size: int = INVOICES_PER_AUDIT, seed: int = SEED
) -> DataFrame:
    """Draw a deterministic sample of invoices per seller and year for manual audit."""
    return sample_invoices(RawTables(spark, data_dir).invoice_lines, size, seed)
