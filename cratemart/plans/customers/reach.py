"""Product reach: approximate distinct customer counts per product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import month_start
from cratemart.operators.dedupe import Rows
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable

REACH_SUMMARIES = MartTable(
    "reach_summaries", "sku string, month_start date, line_count bigint, outlets binary"
)

# HyperLogLog with 2^14 registers: about 8 KB per sketch and a standard error under 1%.
HLL_LG_CONFIG_K = 14


def build_reach_sketches(sales: Rows) -> DataFrame:
    """Build a line count and a mergeable HyperLogLog sketch of outlets per product and month."""
    return (
        sales.where(F.col("sku").isNotNull() & F.col("outlet_id").isNotNull())
        .select("sku", month_start("sale_date"), "outlet_id")
        .groupBy("sku", "month_start")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("outlet_id", HLL_LG_CONFIG_K).alias("outlets"),
        )
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Roll sketches up to line counts and outlet estimates per product by month, year and 'all'."""
    month, year = (
        F.date_format("month_start", pattern) for pattern in ("yyyy-MM", "yyyy")
    )
    return (
        sketches.withColumn("period", F.explode(F.array(month, year, F.lit("all"))))
        .groupBy("sku", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("outlets")).alias("outlets_reached"),
        )
    )


def outlet_reach_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly sketches of each product's customers, and estimate its reach from them."""
    sales = stage_valid_sales(RawTables(spark, data_dir).invoice_lines)
    return estimate_reach_by_period(
        REACH_SUMMARIES.publish(build_reach_sketches(sales), output_dir)
    )
