"""Scalability tests: partition counts grow with the input and per-row cost stays low."""

import re
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cratemart.functions.numbers import cents_to_pesos
from cratemart.operators.lookup import find_hot_keys
from cratemart.plans import mart
from cratemart.plans.finance import ledger
from cratemart.plans.finance.taxes import build_tax_statement
from cratemart.plans.sales.payments import build_payment_mix
from cratemart.plans.staging.feeds import (
    get_current_invoices,
    get_open_invoices,
    stage_sales_and_returns,
    stage_valid_sales,
)
from cratemart.sources.literal import create_literal_df
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable
from tests.support import (
    get_final_plan,
    get_parquet_mtimes,
    collect_sorted_rows,
    make_sale,
)

MAY = date(2025, 5, 1)


@pytest.fixture(autouse=True)
def one_shuffle_partition(configure):
    configure({"spark.sql.shuffle.partitions": "1"})


@pytest.fixture
def lines(spark):
    """Return 800,000 ten-peso lines plus duplicates. Invoice 0 has half; the rest have two each."""
    ids_df = spark.range(800_000).union(spark.range(0, 800_000, 100))
    return ids_df.selectExpr(
        "id AS line_id",
        "if(id < 400000, id DIV 2 + 1, 0) AS invoice_id",
        "7L AS depot_id",
        "'Directa' AS sale_type",
        "1 AS quantity",
        "10.00 AS unit_price",
        "0.0000 AS discount_pct",
        "0.1000 AS isc_pct",
    ).withColumn("sale_date", F.lit(MAY))


@pytest.fixture
def headers(spark):
    """Return headers for invoices 0 (open), 1 (paid) and 2 (voided) only."""
    revisions = [
        (0, 1, "Emitida"),
        (1, 1, "Emitida"),
        (1, 2, "Pagada"),
        (2, 1, "Anulada"),
    ]
    df = create_literal_df(
        spark, revisions, "invoice_id bigint, revision int, status string"
    )
    return df.withColumns(
        {"payment_type": F.lit("Contado"), "payment_means": F.lit("Cheque")}
    )


def count_invoice_partitions(plan):
    """Return the number of shuffle partitions used to join lines to their headers."""
    return int(
        re.search(r"hashpartitioning\(invoice_id#\w+, \w+#\d+, (\d+)\)", plan)[1]
    )


def test_payment_mix_repartitions_lines_and_counts_skewed_invoice_once(lines, headers):
    assert 0 in find_hot_keys(lines, "invoice_id")
    mix_df = build_payment_mix(stage_valid_sales(lines), headers).drop("net_share")
    plan = get_final_plan(mix_df)
    assert count_invoice_partitions(plan) >= 3
    assert not re.search(r"hashpartitioning\(month_start[^)]*, invoice_id#", plan)
    assert collect_sorted_rows(mix_df) == [
        (
            MAY,
            7,
            "Directa",
            "Contado",
            "Cheque",
            400_002,
            2,
            400_002,
            4_000_020,
            4_000_000,
        ),
        (
            MAY,
            7,
            "Directa",
            "Unknown",
            "Unknown",
            399_996,
            199_998,
            399_996,
            3_999_960,
            0,
        ),
    ]


def test_tax_statement_repartitions_lines_and_taxes_each_once(lines, headers):
    lines = lines.withColumn(
        "quantity", F.when(F.col("line_id") % 8 == 7, -1).otherwise(1)
    )
    statement_df = build_tax_statement(stage_sales_and_returns(lines), headers)
    assert count_invoice_partitions(get_final_plan(statement_df)) >= 3
    assert collect_sorted_rows(statement_df.drop("sales_tax", "returns_tax")) == [
        (MAY, "ISC", Decimal("0.1"), 799_998, 6_999_980, 1_000_000, 599_998),
        (
            MAY,
            "ITBIS",
            Decimal("0.18"),
            799_998,
            6_999_980,
            1_000_000,
            Decimal("1079996.40"),
        ),
    ]


def test_tax_statement_repartitions_headers_and_uses_latest_revision(spark, lines):
    headers_df = spark.range(750_000).selectExpr(
        "id DIV 3 AS invoice_id",
        "int(id % 3 + 1) AS revision",
        "if(id % 6 IN (1, 5), 'Anulada', 'Emitida') AS status",
    )
    statement_df = build_tax_statement(stage_sales_and_returns(lines), headers_df)
    partition_match = re.search(
        r"hashpartitioning\(invoice_id#\w+, (\d+)\)", get_final_plan(statement_df)
    )
    assert int(partition_match[1]) >= 3
    assert collect_sorted_rows(statement_df) == [
        (MAY, "ISC", Decimal("0.1"), 600_000, 6_000_000, 600_000, 0, 0, 600_000),
        (MAY, "ITBIS", Decimal("0.18"), 600_000, 6_000_000, 1_080_000, 0, 0, 1_080_000),
    ]


@pytest.mark.parametrize("hot_key", [0, None])
def test_skewed_revisions_are_partially_aggregated_before_shuffle(
    spark, monkeypatch, hot_key
):
    monkeypatch.setattr("cratemart.operators.lookup.ROWS_PER_TASK", 10_000)
    invoice_id = F.when(F.col("id") < 20_000, F.expr("id DIV 2 + 1")).otherwise(hot_key)
    headers_df = spark.range(30_000).withColumns(
        {"invoice_id": invoice_id, "revision": F.col("id"), "outlet_id": -F.col("id")}
    )
    current_df = get_current_invoices(headers_df, "outlet_id")
    plan = get_final_plan(current_df)
    assert "partial_max_by" in plan[plan.rindex("Exchange") :]
    assert current_df.rdd.getNumPartitions() >= 3
    assert current_df.count() == 10_001
    assert dict(current_df.collect()) == {n: 1 - 2 * n for n in range(1, 10_001)} | {
        hot_key: -29_999
    }


@pytest.mark.parametrize("day", [MAY, date(2026, 6, 1)])
def test_open_invoices_are_independent_of_partitioning(
    spark, datasets, monkeypatch, day
):
    headers_df = RawTables(spark, datasets["messy"]).invoice_headers
    single_partition_rows = collect_sorted_rows(
        get_open_invoices(headers_df, day, "due_on")
    )
    assert single_partition_rows

    monkeypatch.setattr(
        "cratemart.operators.lookup.ROWS_PER_TASK", headers_df.count() // 12
    )
    repartitioned_df = get_open_invoices(headers_df, day, "due_on")
    assert repartitioned_df.rdd.getNumPartitions() >= 3
    assert collect_sorted_rows(repartitioned_df) == single_partition_rows


def test_fact_mart_increases_shuffle_partitions_only_during_build(
    spark, data_dir, monkeypatch
):
    partition_counts = set()

    def fail_write(table, df, output_dir):
        partition_counts.add(int(spark.conf.get("spark.sql.shuffle.partitions")))
        raise OSError("disk full")

    monkeypatch.setattr("cratemart.operators.lookup.ROWS_PER_TASK", 2)
    monkeypatch.setattr(MartTable, "write", fail_write)
    with pytest.raises(OSError, match="disk full"):
        mart.fact_mart_build(
            spark, data_dir(invoice_lines=[make_sale(n, MAY) for n in range(6)])
        )
    assert min(partition_counts) >= 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_invoice_balance_is_validated_before_exploding_into_postings(
    spark, data_dir, monkeypatch
):
    raw = RawTables(spark, data_dir(invoice_lines=[make_sale(4, MAY)]))
    inputs = (stage_valid_sales(raw.invoice_lines), raw.invoice_headers, raw.products)
    plan = get_final_plan(ledger.post_invoices(*inputs))
    assert plan.index("Generate inline") < plan.index("Window [")

    monkeypatch.setattr(ledger, "payable_cents", lambda: F.col("net_cents"))
    with pytest.raises(PySparkException, match="invoice_id 4 doesn't balance"):
        ledger.post_invoices(*inputs).collect()


def test_parquet_dictionary_encodes_labels_but_not_high_cardinality_amounts(
    spark, output_dir
):
    df = spark.range(100_000, numPartitions=1).select(
        F.lit("Directa").alias("label"), cents_to_pesos(F.expr("id DIV 2")).alias("net")
    )
    MartTable("amounts", "label string, net decimal(18,2)").write(df, output_dir)
    (file,) = get_parquet_mtimes(output_dir)
    label_metadata, net_metadata = map(
        pq.read_metadata(file).row_group(0).column, (0, 1)
    )
    assert label_metadata.has_dictionary_page
    assert not net_metadata.has_dictionary_page


def test_cents_to_pesos_is_exact_at_all_magnitudes(spark):
    amounts = [
        sign * (10**n - offset)
        for n in range(18)
        for offset in (0, 1)
        for sign in (1, -1)
    ]
    amounts += [10**18 - 1, 1 - 10**18]
    df = create_literal_df(
        spark, [(amount,) for amount in (*amounts, None)], "amount bigint"
    )
    converted_df = df.select("amount", cents_to_pesos("amount").alias("pesos"))
    assert dict(converted_df.dtypes)["pesos"] == "decimal(18,2)"
    expected = {amount: Decimal(amount) / 100 for amount in amounts} | {None: None}
    assert dict(converted_df.collect()) == expected
