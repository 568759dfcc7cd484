"""Tests for the physical plan properties that jobs need to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from cratemart.catalog import JOBS
from cratemart.operators.dedupe import Feed, get_latest_records
from cratemart.operators.lookup import find_hot_keys, lookup, misses, salted_lookup
from cratemart.plans.sales.facts import build_sales_fact, build_star_extract
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.sources.raw import RawTables
from cratemart.sources.scratch import materialize
from tests.support import get_final_plan, collect_sorted_rows


@pytest.fixture
def touchy_about_skew(configure):
    """Use Spark's default AQE skew handling, with size thresholds lowered to a few kilobytes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )


@pytest.mark.usefixtures("touchy_about_skew")
@pytest.mark.parametrize("join", [lookup, misses])
@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_triggers_aqe_skew_join(spark, join, hot_key):
    ids_df = spark.range(90_000, numPartitions=8)
    join_key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id")).alias("key")
    skewed_df = ids_df.select(join_key, F.xxhash64("id").alias("payload"))
    revisions_df = ids_df.select(F.col("id").alias("key"), F.lit(1).alias("revision"))
    latest_df = materialize(
        get_latest_records(revisions_df.where("key % 2 = 1"), ["key"], "revision")
    )
    assert "skew=true" in get_final_plan(join(skewed_df, latest_df, "key"))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key", [1, None])
def test_salting_balances_partitions_without_changing_results(spark, hot_key):
    join_key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(60_000, numPartitions=8).select(join_key, "id")
    lookup_df = spark.range(1, 60_000, 2).selectExpr("id AS key", "-id AS name")
    joined_df = salted_lookup(
        skewed_df, lookup_df, "key", find_hot_keys(skewed_df, "key"), spread_by="id"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.5 * 60_000 / 8
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lookup(skewed_df, lookup_df, "key")
    )


@pytest.mark.parametrize("builder", ["fact", "extract"])
def test_largest_outlet_triggers_aqe_skew_join(spark, datasets, configure, builder):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "12k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    raw = RawTables(spark, datasets["sf0.1"])
    sales = stage_valid_sales(raw.invoice_lines)
    if builder == "fact":
        df = build_sales_fact(sales, raw.invoice_headers, raw.outlets, raw.products)
    else:
        df = build_star_extract(sales, raw)
    plan = get_final_plan(df.agg(F.max(F.hash(*df.columns))))
    assert re.search(r"Join\(skew=true\) \[outlet_id", plan)


def test_sales_fact_shuffles_once_before_output_partitioning(spark, datasets):
    raw = RawTables(spark, datasets["sf0.001"])
    sales = stage_valid_sales(raw.invoice_lines)
    plan = get_final_plan(
        build_sales_fact(sales, raw.invoice_headers, raw.outlets, raw.products)
    )
    plan_above_scan = plan[: plan.index("FileScan parquet [line_id")]
    assert plan_above_scan.count("Exchange") == 1


@pytest.mark.parametrize(
    "name", ["scenario_pnl", "price_volume_mix", "ticket_percentiles_approx"]
)
def test_report_aggregates_by_outlet_before_outlet_join(spark, datasets, name):
    plan = get_final_plan(JOBS[name](spark, datasets["sf0.001"]))
    plan_below_join = plan[plan.index("Join [outlet_id") :]
    assert re.search(r"keys=\[[^\]]*outlet_id.*partial_sum", plan_below_join)


def test_cube_shuffles_each_cell_set_once_without_label_columns(spark, datasets):
    plan = get_final_plan(JOBS["sales_cube"](spark, datasets["messy"]))
    collected_structs = re.findall(r"partial_collect_set\(struct\(([^)]*)\)", plan)
    assert len(collected_structs) == 2
    assert not re.search(r"(region|channel|category)#", "".join(collected_structs))
    assert "hashpartitioning(_cells" not in plan


def test_cube_distinct_counts_skip_redundant_deduplication(spark, datasets):
    assert "line_id" not in get_final_plan(JOBS["sales_cube"](spark, datasets["messy"]))


def test_anti_join_is_not_pushed_below_aggregation(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    counts_df = spark.range(100).selectExpr("id AS key").groupBy("key").count()
    plan = get_final_plan(
        misses(counts_df, spark.range(5).selectExpr("id * 2 AS key"), "key")
    )
    assert plan.index("Join") < plan.index("partial_count")


def test_deduplication_uses_partial_aggregation_before_shuffle(spark):
    plan = get_final_plan(
        Feed(spark.range(100).selectExpr("id % 2 AS key"), "key").select()
    )
    assert re.search(r"Exchange hashpartitioning\(key.*\n.*HashAggregate", plan)


def test_report_scan_uses_predicate_pushdown_and_column_pruning(
    spark, datasets, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_final_plan(JOBS["scenario_pnl"](spark, datasets["sf0.001"]))
    (scan,) = [line for line in plan.splitlines() if "invoice_lines.parquet" in line]
    assert "GreaterThanOrEqual(sale_date,2025-01-01)" in scan
    assert "GreaterThan(quantity,0)" in scan
    scanned_columns = re.findall(r"(\w+):", scan.split("ReadSchema: ")[1])
    assert (
        scanned_columns
        == "line_id sale_date outlet_id sku quantity unit_price discount_pct".split()
    )


def test_incident_summary_prunes_description_field(spark, datasets, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_final_plan(JOBS["incident_summary"](spark, datasets["sf0.001"]))
    assert "severity:string" in plan
    assert "description" not in plan
