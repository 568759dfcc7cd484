"""Sales fact tables at invoice line grain."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import date_key
from cratemart.functions.numbers import cents_to_pesos
from cratemart.operators.dedupe import Rows, with_copies
from cratemart.operators.lookup import lookup
from cratemart.plans.staging.feeds import (
    AMOUNT_COLUMNS,
    amounts_in_pesos,
    stage_invoice_lines,
    get_rejected_lines,
    stage_valid_sales,
    with_invoice,
)
from cratemart.plans.staging.masters import (
    get_list_entries,
    with_channel,
    with_cost,
    with_outlet,
)
from cratemart.policy import FLAT_NET_RATE, NO_PROMOTION, SALES_TAX_RATE, UNKNOWN
from cratemart.session import run_concurrently
from cratemart.sources.raw import RawTables
from cratemart.sources.schemas import RAW_SCHEMAS
from cratemart.sources.sink import (
    MONTH_PARTITIONS,
    YEAR_PARTITIONS,
    MartTable,
    resolve_output_dir,
)

log = logging.getLogger(__name__)

SALES_FACT_BASIC = MartTable(
    "sales_fact_basic",
    """
    line_id bigint, sale_date date, sku string, unit_price decimal(12,2), quantity int,
    gross decimal(18,2), itbis decimal(24,4), net decimal(24,4)
    """,
)
FACT_SALES = MartTable(
    "fact_sales",
    """
    line_id bigint, invoice_id bigint, sale_date date, time_id int, outlet_id bigint,
    seller_id bigint, depot_id bigint, route_id bigint, sku string, promo_id bigint,
    channel_id bigint, province_id bigint, invoice_status string, quantity int,
    gross decimal(18,2), discount decimal(18,2), net decimal(18,2), isc decimal(18,2),
    itbis decimal(18,2), cost decimal(18,2), margin decimal(18,2)
    """,
    folders=MONTH_PARTITIONS,
    dated_by="sale_date",
)
SALES_QUARANTINE = MartTable(
    "sales_quarantine",
    f"{RAW_SCHEMAS['invoice_lines']}, reason string",
    folders=YEAR_PARTITIONS,
    dated_by="sale_date",
    may_be_empty=True,
)
SALES_EXTRACT = MartTable(
    "sales_star_extract",
    """
    line_id bigint, sale_date date, outlet_name string, province_name string, region string,
    channel string, product_name string, category string, seller_name string, depot_name string,
    promotion string, quantity int, net decimal(18,2)
    """,
    folders=YEAR_PARTITIONS,
    dated_by="sale_date",
)


def build_basic_sales(lines: Rows) -> DataFrame:
    """Compute list-price amounts for all lines, valid or not, with tax on gross and a flat discount.

    Amounts are exact, not rounded to cents. Returned goods have negative amounts.
    """
    gross = F.col("quantity") * F.col("unit_price")
    return lines.select(
        "line_id", "sale_date", "sku", "unit_price", "quantity"
    ).withColumns(
        {"gross": gross, "itbis": gross * SALES_TAX_RATE, "net": gross * FLAT_NET_RATE}
    )


def build_sales_fact(
    sales: Rows, invoice_headers: DataFrame, outlets: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich each sale with its province, channel, invoice status, taxes, cost and margin.

    Voided invoices are included. Rows with no matching outlet, header or product are kept with nulls.
    """
    foreign_keys = (
        "invoice_id",
        "outlet_id",
        "seller_id",
        "depot_id",
        "route_id",
        "sku",
        "promo_id",
    )
    lines = with_copies(sales).select(
        "line_id", "sale_date", *foreign_keys, "quantity", *AMOUNT_COLUMNS.values()
    )
    facts = with_invoice(lines, invoice_headers, "status")
    facts = with_cost(
        with_outlet(facts, outlets, "channel_id", "province_id"), products
    )
    return facts.withColumns(
        {
            **amounts_in_pesos(),
            "invoice_status": F.col("status"),
            "time_id": date_key("sale_date"),
            "discount": cents_to_pesos(F.col("gross_cents") - F.col("net_cents")),
            "cost": cents_to_pesos("cost_cents"),
            "margin": cents_to_pesos(F.col("net_cents") - F.col("cost_cents")),
        }
    )


def build_star_extract(sales: Rows, raw: RawTables) -> DataFrame:
    """Denormalize sales by resolving dimension IDs to names, using 'Unknown' for missing names."""

    def select_dimension(
        df: DataFrame, join_key: str, name_alias: str, *extra_cols: str
    ) -> DataFrame:
        return df.select(join_key, F.col("name").alias(name_alias), *extra_cols)

    sellers = raw.employees.withColumnsRenamed(
        {"employee_id": "seller_id", "full_name": "name"}
    )
    promotions = get_list_entries(raw.master_lists, "promotion").withColumnRenamed(
        "entry_id", "promo_id"
    )
    dimensions = (
        select_dimension(
            raw.outlets, "outlet_id", "outlet_name", "province_id", "channel_id"
        ),
        select_dimension(sellers, "seller_id", "seller_name"),
        select_dimension(raw.provinces, "province_id", "province_name", "region"),
        select_dimension(raw.products, "sku", "product_name", "category"),
        select_dimension(raw.depots, "depot_id", "depot_name"),
        select_dimension(promotions, "promo_id", "promotion"),
    )
    foreign_keys = ("outlet_id", "seller_id", "sku", "depot_id", "promo_id")
    extract = sales.select(
        "line_id",
        "sale_date",
        *foreign_keys,
        "quantity",
        cents_to_pesos("net_cents").alias("net"),
    )
    for dim_df in dimensions:
        extract = lookup(extract, dim_df, dim_df.columns[0])
    promotion = F.when(F.col("promo_id").isNull(), NO_PROMOTION).otherwise(
        F.col("promotion")
    )
    return (
        with_channel(extract, raw.master_lists)
        .withColumn("promotion", promotion)
        .fillna(UNKNOWN)
    )


def sales_fact_basic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every invoice line with its gross amount, sales tax and flat-rate net amount."""
    lines = stage_invoice_lines(RawTables(spark, data_dir).invoice_lines)
    return SALES_FACT_BASIC.publish(build_basic_sales(lines), output_dir)


def fact_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full sales fact table, partitioned by year and month; quarantine invalid lines."""
    raw = RawTables(spark, data_dir)
    lines = raw.invoice_lines
    output_dir = resolve_output_dir(spark, output_dir)

    def write_sales() -> int:
        facts = build_sales_fact(
            stage_valid_sales(lines), raw.invoice_headers, raw.outlets, raw.products
        )
        return FACT_SALES.write(facts, output_dir)

    # Counting Parquet rows is cheap because it reads no column data.
    written_count, quarantined_count, input_count = run_concurrently(
        spark,
        write_sales,
        lambda: SALES_QUARANTINE.write(get_rejected_lines(lines), output_dir),
        lines.count,
    )
    log.info(
        "fact_sales: %d lines read, %d repeated, %d quarantined, %d written",
        input_count,
        input_count - quarantined_count - written_count,
        quarantined_count,
        written_count,
    )
    return FACT_SALES.read(spark, output_dir)


def sales_star_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalized sales table that a dashboard can load without joins."""
    raw = RawTables(spark, data_dir)
    extract = build_star_extract(stage_valid_sales(raw.invoice_lines), raw)
    return SALES_EXTRACT.publish(extract, output_dir)
