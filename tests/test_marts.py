"""Tests for the multi-table mart builds and the CLI."""

import inspect
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from cratemart.catalog import JOBS
from cratemart.cli import main
from cratemart.plans import mart
from cratemart.plans.quality.links import MART_ORPHANS, mart_link_check
from cratemart.sources.sink import REPLACED
from tests.support import (
    assert_same,
    get_parquet_mtimes,
    collect_sorted_rows,
    make_sale,
)

DEPENDENCIES = {
    "warehouse": ["plant"],
    "job": ["department"],
    "depot": ["geography", "plant"],
    "employee": ["job", "depot"],
    "seller": ["employee"],
    "outlet": ["geography", "channel", "cluster"],
    "vehicle": ["depot"],
    "route": ["vehicle", "seller"],
}


@pytest.mark.parametrize("dataset", ["sf0.01", "messy", "empty"])
def test_dimension_mart_matches_standalone_jobs(spark, datasets, output_dir, dataset):
    manifest = mart.dimension_mart_build(spark, datasets[dataset], output_dir).collect()
    order = {row.table_name.removeprefix("dim_"): row.build_order for row in manifest}
    assert sorted(order.values()) == [*range(1, 17)]
    assert all(
        order[dep] < order[table]
        for table in DEPENDENCIES
        for dep in DEPENDENCIES[table]
    )
    for name, row_count, _ in manifest:
        stored_df = spark.read.parquet(f"{output_dir}/{name}")
        assert stored_df.count() == row_count
        if name in JOBS:
            assert_same(stored_df, JOBS[name](spark, datasets[dataset]).toArrow())


def test_rerun_completes_partially_failed_build(
    spark, data_dir, output_dir, monkeypatch, caplog
):
    input_dir = data_dir(
        depots=[
            {"depot_id": 9},
            {"depot_id": 4, "name": "Planta Sur", "latitude": 18.5},
        ],
        products=[{"sku": "A", "weight": 0.2}] * 2,
    )
    with monkeypatch.context() as patch:
        patch.setattr(mart.fleet, "build_vehicles", lambda vehicles, depots: vehicles)
        with pytest.raises(ValueError, match="missing declared columns"):
            mart.dimension_mart_build(spark, input_dir, output_dir)
    assert not Path(output_dir, "dim_route").exists()

    mart.dimension_mart_build(spark, input_dir, output_dir)
    completed_tables = {
        marker.parent.name for marker in Path(output_dir).glob("*/_SUCCESS")
    }
    assert len(completed_tables) == 16
    assert {path.name for path in Path(output_dir).iterdir()} == completed_tables | {
        REPLACED
    }
    (warehouse,) = mart.sites.DIM_WAREHOUSE.read(spark, output_dir).collect()
    assert (warehouse.plant_id, warehouse.latitude, warehouse.capacity_pallets) == (
        4,
        18.5,
        45000,
    )
    assert warehouse.warehouse_name == "Almacén Central - Planta Sur"
    assert "products has the sku A 2 times" in caplog.text
    assert "the weights of products sum to 0.4" in caplog.text


def test_write_failure_propagates(spark, datasets, tmp_path):
    existing_file = tmp_path / "file"
    existing_file.write_text("not a folder")
    with pytest.raises(Py4JJavaError, match="Mkdirs failed|not a directory"):
        mart.demo_mart_build(spark, datasets["sf0.001"], str(existing_file))


@pytest.mark.parametrize("dataset", ["messy", "empty"])
def test_fact_mart_matches_standalone_jobs(spark, datasets, output_dir, dataset):
    manifest = mart.fact_mart_build(spark, datasets[dataset], output_dir).collect()
    assert sum(row.table_name.startswith("fact_") for row in manifest) == 14
    sales_derived_tables = {
        "dim_invoice": "dim_invoice",
        "fact_ledger": "ledger_postings",
        "fact_projection": "sales_projection",
        "fact_production_plan": "production_plan",
        "fact_competitor_price": "competitor_price_fact",
    }
    for table, job in sales_derived_tables.items():
        expected = JOBS[job](spark, datasets[dataset]).toArrow()
        assert_same(spark.read.parquet(f"{output_dir}/{table}"), expected)


def test_link_check_builds_missing_tables_and_counts_orphan_rows(
    spark, data_dir, output_dir, caplog
):
    sale_date = date(2025, 5, 1)
    lines = [
        make_sale(n, sale_date, sku=sku)
        for n, sku in enumerate(["A", "a", "a", "Z", None])
    ]
    JOBS["fact_sales"](spark, data_dir(invoice_lines=lines), output_dir)
    mtimes_before = get_parquet_mtimes(output_dir)

    input_dir = data_dir(invoice_lines=lines[:1], products=[{"sku": "A"}])
    link_stats = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(mart_link_check(spark, input_dir, output_dir))
    }
    assert len(link_stats) == 32
    assert link_stats["fact_sales", "sku"] == (5, 1, 3, 2, False)
    assert link_stats["fact_sales", "sale_date"] == (5, 0, 0, 0, True)
    assert link_stats["production_plan", "month_start"] == (12, 0, 12, 12, False)
    assert link_stats["dim_route", "seller_id"] == (0, 0, 0, 0, True)
    orphans_df = MART_ORPHANS.read(spark, output_dir).where("column_name = 'sku'")
    assert collect_sorted_rows(orphans_df) == [
        ("fact_sales", "sku", "Z", 1),
        ("fact_sales", "sku", "a", 2),
    ]
    assert "fact_sales.sku has 3 orphan rows" in caplog.text
    assert mtimes_before.items() < get_parquet_mtimes(output_dir).items()


def test_attribute_totals_include_null_groups(report):
    sale_date = date(2025, 5, 1)
    actual = report(
        "star_attribute_build",
        products=[
            {"sku": "A", "litres": 0.7},
            {"sku": "B", "litres": 0.695},
            {"sku": "C"},
        ],
        invoice_lines=[
            make_sale(n, sale_date, sku=sku) for n, sku in enumerate("AABz")
        ],
        employees=[{"employee_id": 1, "job_id": 9, "province_id": 5}],
        provinces=[{"province_id": 5, "name": "Salinas"}],
    )
    assert {
        row[1:] for row in actual if row[1] in ("litres", "job_id", "province_id")
    } == {
        ("litres", "0.70", 2, 30),
        ("litres", None, 1, 0),
        ("job_id", None, 1, 0),
        ("province_id", "5", 1, 0),
    }


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, job in JOBS.items():
        output_marker = (
            " *" if "output_dir" in inspect.signature(job).parameters else ""
        )
        assert (
            f"| `{name}`{output_marker} | {inspect.getdoc(job).splitlines()[0]} |"
            in readme
        )


def test_cli_forwards_job_specific_options(spark, datasets, output_dir, capsys):
    report_path = f"{output_dir}/report"
    date_args = ["--first", "2024-02-01", "--last", "2024-02-29"]
    output_args = ["--output-dir", output_dir, "--save", report_path]
    main(["demo_mart_build", datasets["sf0.001"], *output_args, *date_args])
    assert "dim_calendar" in capsys.readouterr().out
    report_df = spark.read.parquet(report_path).select("table_name", "row_count")
    assert ("dim_calendar", 29) in collect_sorted_rows(report_df)
    assert Path(output_dir, "fact_sales", "_SUCCESS").exists()
