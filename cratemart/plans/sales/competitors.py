"""Validation of competitor price observations and comparison with the company's own prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import month_start
from cratemart.functions.numbers import to_cents, safe_divide, sum_columns
from cratemart.functions.text import normalize_label
from cratemart.operators.checks import warn_each
from cratemart.operators.dedupe import Feed, Rows
from cratemart.operators.lookup import lookup
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.plans.staging.masters import sum_by_outlet, with_outlet
from cratemart.sources.raw import RawTables
from cratemart.sources.scratch import materialize
from cratemart.sources.sink import YEAR_PARTITIONS, MartTable, resolve_output_dir

COMPETITOR_PRICES = MartTable(
    "rival_prices",
    """
    price_id bigint, seen_on date, province_id bigint, brand string, category string,
    litres double, price decimal(12,2), rejected_as string
    """,
    folders=YEAR_PARTITIONS,
    dated_by="seen_on",
)
FACT_COMPETITOR_PRICE = MartTable(
    "fact_competitor_price",
    """
    month_start date, province_id bigint, sku string, units bigint, own_price double, basis string,
    rival_brands bigint, observations bigint, competitor_price double, price_gap double,
    price_index double, price_position string
    """,
)

# Maximum relative difference from the competitor price that still counts as parity.
PARITY_BAND = 0.05

# A price at or above this multiple of the year's typical unit price is treated as a case price.
CASE_PRICE_FACTOR = 4

# Join key for comparable products: same category and size.
_PRODUCT_MATCH_KEY = ("category", "litres")


def validate_competitor_prices(observations: Rows, products: DataFrame) -> DataFrame:
    """Normalise the labels of each price observation and set `rejected_as` on invalid rows."""
    labels = (normalize_label(label).alias(label) for label in ("brand", "category"))
    prices = observations.select(
        "price_id", "seen_on", "province_id", *labels, "litres", "price"
    )
    for label in ("brand", "category"):
        own_labels = products.select(
            normalize_label(label).alias(label), F.lit(True).alias(f"own_{label}")
        )
        prices = lookup(prices, own_labels.distinct(), label)
    reject_reason = (
        F.when(F.col("brand").isNull(), "no_brand")
        .when(F.col("own_brand"), "own_brand")
        .when(F.col("own_category").isNull(), "unlisted_category")
        .when(~(F.col("litres") > 0).eqNullSafe(True), "bad_size")
        .when(~(F.col("price") > 0).eqNullSafe(True), "bad_price")
    )
    prices = materialize(
        prices.withColumns({"flaw": reject_reason, "seen_in": F.year("seen_on")})
    )
    # Use the geometric mean so that a few case prices barely affect the baseline.
    baseline = prices.where(F.col("flaw").isNull()).groupBy(
        "seen_in", *_PRODUCT_MATCH_KEY
    )
    baseline = baseline.agg(F.exp(F.avg(F.log("price"))).alias("usual"))
    is_case_price = F.round(safe_divide("price", "usual"), 6) >= CASE_PRICE_FACTOR
    return lookup(prices, baseline, ["seen_in", *_PRODUCT_MATCH_KEY]).withColumn(
        "rejected_as", F.coalesce("flaw", F.when(is_case_price, "case_price"))
    )


def compute_own_prices(
    sales: Rows, products: DataFrame, outlets: DataFrame
) -> DataFrame:
    """Compute `units` and mean net `own_price` per month, province and SKU, dropping no sales."""
    lines = sales.select(
        month_start("sale_date"), "outlet_id", "sku", "quantity", "net_cents"
    )
    prices = (
        with_outlet(
            sum_by_outlet(lines, "quantity", "net_cents"), outlets, "province_id"
        )
        .groupBy("month_start", "province_id", "sku")
        .agg(F.sum("quantity").alias("units"), *sum_columns("net_cents"))
        .withColumn("own_price", safe_divide("net_cents", "units") / 100)
    )
    product_attrs = products.select(
        "sku", normalize_label("category").alias("category"), "litres"
    )
    return lookup(prices, product_attrs, "sku")


def compare_with_competitors(
    own_prices: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compare own prices with the monthly mean competitor price for the same category and size.

    The `basis` is 'province' if that province has valid observations, falling back to 'country'.
    """
    valid = observations.where(F.col("rejected_as").isNull()).select(
        "*", month_start("seen_on")
    )
    for basis, geo_cols in (("province", ["province_id"]), ("country", [])):
        join_keys = ["month_start", *_PRODUCT_MATCH_KEY, *geo_cols]
        stats = F.struct(
            F.lit(basis).alias("basis"),
            F.count_distinct("brand").alias("rival_brands"),
            F.count("*").alias("observations"),
            (safe_divide(F.sum(to_cents("price")), F.count("*")) / 100).alias(
                "competitor_price"
            ),
        )
        own_prices = lookup(
            own_prices, valid.groupBy(*join_keys).agg(stats.alias(basis)), join_keys
        )
    price_index = safe_divide("own_price", "competitor_price")
    position = (
        F.when(price_index.isNull(), "uncontested")
        .when(F.round(F.abs(price_index - 1), 6) <= PARITY_BAND, "level")
        .when(price_index > 1, "dearer")
        .otherwise("cheaper")
    )
    return (
        own_prices.withColumn("rivals", F.coalesce("province", "country"))
        .select("*", "rivals.*")
        .fillna(0, ["rival_brands", "observations"])
        .withColumn("price_gap", F.col("own_price") - F.col("competitor_price"))
        .withColumns({"price_index": price_index, "price_position": position})
    )


def publish_price_comparison(
    sales: Rows, raw: RawTables, output_dir: str | None
) -> DataFrame:
    """Publish the validated observations and the price comparison, warning about rejected rows."""
    output_dir = resolve_output_dir(raw.spark, output_dir)
    validated = validate_competitor_prices(
        Feed(raw.competitor_prices, "price_id"), raw.products
    )
    validated = COMPETITOR_PRICES.publish(validated, output_dir)
    reject_counts = (
        validated.dropna(subset="rejected_as").groupBy("rejected_as").count()
    )
    warn_each(reject_counts, "{count} competitor prices are rejected as {rejected_as}")
    comparison = compare_with_competitors(
        compute_own_prices(sales, raw.products, raw.outlets), validated
    )
    return FACT_COMPETITOR_PRICE.publish(comparison, output_dir)


def competitor_price_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish own and competitor prices per product, province and month."""
    raw = RawTables(spark, data_dir)
    return publish_price_comparison(
        stage_valid_sales(raw.invoice_lines), raw, output_dir
    )
