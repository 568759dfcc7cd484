"""Dashboard measures, pre-aggregated for every combination of dimensions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratemart.functions.numbers import to_cents, cents_to_pesos, sum_columns, total
from cratemart.operators.cube import cube_count_distinct
from cratemart.operators.dedupe import Rows, with_copies
from cratemart.operators.lookup import lookup
from cratemart.operators.stack import union_by_name
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.plans.staging.masters import get_channels, with_channel, with_region
from cratemart.policy import UNKNOWN
from cratemart.sources.raw import RawTables
from cratemart.sources.scratch import materialize

CUBE_DIMENSIONS = ("sale_year", "region", "channel", "category")

# Dimension keys, ordered from highest to lowest cardinality within an invoice or outlet.
# Labels are encoded as integers to reduce shuffle size, then decoded in the final cube.
_KEYS_BY_CARDINALITY = ("category_no", "sale_year", "region_no", "channel_no")
_UNKNOWN_LABEL_CODE = 0


def build_sales_cube(sales: Rows, raw: RawTables) -> DataFrame:
    """Build a cube with one row per dimension combination and subtotal, where null means "all".

    Margin only includes products with a known cost. Invoice and outlet counts are exact distinct
    counts, so unlike the other measures they are not additive across rows.
    """
    year = F.year("sale_date").alias("sale_year")
    label_lookups = {
        "category": _build_label_lookup(raw.products, "category"),
        "region": _build_label_lookup(raw.provinces, "region"),
        "channel": _build_label_lookup(get_channels(raw.master_lists), "channel"),
    }
    products = raw.products.select(
        "sku", "category", to_cents("unit_cost").alias("unit_cents")
    )
    outlets = with_channel(with_region(raw.outlets, raw.provinces), raw.master_lists)
    for label_col in ("region", "channel"):
        outlets = lookup(outlets, label_lookups[label_col], label_col)

    def with_product_attributes(df: DataFrame) -> DataFrame:
        return lookup(
            df,
            _encode_labels(products, "category"),
            "sku",
            {"category_no": _UNKNOWN_LABEL_CODE},
        )

    def with_outlet_attributes(df: DataFrame) -> DataFrame:
        defaults = dict.fromkeys(("region_no", "channel_no"), _UNKNOWN_LABEL_CODE)
        return lookup(df, outlets.select("outlet_id", *defaults), "outlet_id", defaults)

    lines = with_product_attributes(
        sales.select("outlet_id", year, "sku", "quantity", "net_cents")
    )
    sum_exprs = sum_columns("quantity", "net_cents", "margin_cents")
    margin = F.col("net_cents") - F.col("quantity") * F.col("unit_cents")
    # Pre-aggregate to avoid join skew: even the largest outlet has one row per year and category.
    by_outlet = lines.withColumn("margin_cents", margin).groupBy(
        "outlet_id", *_KEYS_BY_CARDINALITY[:2]
    )
    # Materialize because two measures read different columns, so Spark would aggregate twice.
    by_outlet = materialize(with_outlet_attributes(by_outlet.agg(*sum_exprs)))
    # Duplicates don't affect a distinct count, and a second scan is cheaper than deduplicating.
    invoice_lines = with_product_attributes(
        with_copies(sales).select("invoice_id", "outlet_id", year, "sku")
    )
    measures = (
        by_outlet.groupBy(*_KEYS_BY_CARDINALITY)
        .agg(*sum_exprs)
        .cube(*_KEYS_BY_CARDINALITY)
        .agg(*sum_exprs),
        cube_count_distinct(
            with_outlet_attributes(invoice_lines),
            _KEYS_BY_CARDINALITY,
            "invoice_id",
            "invoice_count",
        ),
        cube_count_distinct(
            by_outlet, _KEYS_BY_CARDINALITY, "outlet_id", "outlet_count"
        ),
    )
    totals = {
        "units": total("quantity"),
        "net": cents_to_pesos(total("net_cents")),
        "margin": cents_to_pesos(total("margin_cents")),
        "invoice_count": total("invoice_count"),
        "outlet_count": total("outlet_count"),
    }
    grouped = union_by_name(measures, fill_missing=True).groupBy(*_KEYS_BY_CARDINALITY)
    cube = grouped.agg(*(expr.alias(name) for name, expr in totals.items()))
    for label_col, label_lookup in label_lookups.items():
        cube = _decode_labels(cube, label_lookup, label_col)
    return cube.select(*CUBE_DIMENSIONS, *totals)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute sales by year, region, channel and category, with all subtotals."""
    raw = RawTables(spark, data_dir)
    return build_sales_cube(stage_valid_sales(raw.invoice_lines), raw)


def _encode_labels(dim_df: DataFrame, label_col: str) -> DataFrame:
    """Add an integer code per label, `<label_col>_no`, to a small table; null maps to 'Unknown'."""
    rank = F.dense_rank().over(Window.partitionBy(F.lit(0)).orderBy(label_col))
    code = F.when(F.col(label_col) != UNKNOWN, rank).otherwise(_UNKNOWN_LABEL_CODE)
    return dim_df.withColumn(f"{label_col}_no", code)


def _build_label_lookup(dim_df: DataFrame, label_col: str) -> DataFrame:
    """Return the distinct known labels of a small table with their integer codes."""
    return (
        _encode_labels(dim_df.select(label_col), label_col)
        .where(F.col(label_col) != UNKNOWN)
        .distinct()
    )


def _decode_labels(
    cube: DataFrame, label_lookup: DataFrame, label_col: str
) -> DataFrame:
    """Add the label for each code. Subtotal rows have a null code and get a null label."""
    decoded = F.when(
        F.col(f"{label_col}_no") == _UNKNOWN_LABEL_CODE, UNKNOWN
    ).otherwise(F.col(label_col))
    return lookup(cube, label_lookup, f"{label_col}_no").withColumn(label_col, decoded)
