"""Tests for published and incremental tables: file layout, idempotency and failure recovery."""

import logging
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cratemart.catalog import JOBS
from cratemart.cli import main
from cratemart.plans.customers.alerts import action_center_alerts
from cratemart.plans.customers.churn import churn_risk, score_churn_risk
from cratemart.plans.quality.gate import strict_cast_gate
from cratemart.plans.quality.keys import ORPHAN_VALUES, DUPLICATE_KEYS
from cratemart.plans.sales.facts import FACT_SALES, SALES_QUARANTINE, fact_sales
from cratemart.plans.sales.invoices import (
    dim_invoice,
    get_invoice_changelog,
    merge_revisions,
)
from cratemart.plans.sales.refresh import append_new_sales, sales_late_refresh
from cratemart.plans.staging.feeds import with_cents
from cratemart.plans.staging.snapshot import feed_staging
from cratemart.session import get_shared_dir
from cratemart.sources.changelog import COMPACTION_FAN_IN, Batch, ChangeLog
from cratemart.sources.files import SharedPath
from cratemart.sources.literal import collect_bounded
from cratemart.sources.raw import RawTables
from cratemart.sources.scratch import materialize
from cratemart.sources.sink import REPLACED, MartTable, write_parquet
from cratemart.sqlspec import get_sql
from cratemart.streaming.sales import stream_sales_ingest
from tests.support import (
    assert_same,
    make_header,
    get_parquet_mtimes,
    query_arrow,
    collect_sorted_rows,
    make_sale,
)

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 1)
NOON = datetime(2024, 1, 31, 12)


@pytest.mark.parametrize(
    "name",
    [
        "demo_mart_build",
        "fact_sales",
        "sales_star_extract",
        "invoice_status_merge",
        "action_center_alerts",
    ],
)
def test_job_is_idempotent_and_writes_zstd_files(spark, datasets, output_dir, name):
    first_run_rows = collect_sorted_rows(
        JOBS[name](spark, datasets["sf0.001"], output_dir)
    )
    assert (
        collect_sorted_rows(JOBS[name](spark, datasets["sf0.001"], output_dir))
        == first_run_rows
    )
    footers = [pq.read_metadata(path) for path in get_parquet_mtimes(output_dir)]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_every_line_is_loaded_or_quarantined(spark, data_dir, output_dir, caplog):
    caplog.set_level(logging.INFO, "cratemart")
    lines = [
        *[make_sale(1, JANUARY)] * 2,
        make_sale(2, FEBRUARY, discount_pct=Decimal(1)),
        *[make_sale(3, JANUARY, quantity=None, unit_price=None)] * 3,
        make_sale(4, JANUARY, unit_price=Decimal(0), discount_pct=Decimal(2)),
        make_sale(5, JANUARY, discount_pct=Decimal("1.0001")),
    ]
    fact_df = fact_sales(spark, data_dir(invoice_lines=lines), output_dir)
    assert collect_sorted_rows(fact_df.select("line_id", "net")) == [(1, 10), (2, 0)]
    quarantine_df = SALES_QUARANTINE.read(spark, output_dir).select("line_id", "reason")
    assert collect_sorted_rows(quarantine_df) == [
        (3, "bad_quantity"),
        (4, "bad_price"),
        (5, "bad_discount"),
    ]
    assert "8 lines read, 3 repeated, 3 quarantined, 2 written" in caplog.text
    assert Path(output_dir, "fact_sales", "year=2024", "month=2").is_dir()


def test_fact_rebuild_drops_stale_partitions(spark, data_dir, output_dir, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    fact_sales(spark, data_dir(invoice_lines=[make_sale(1, JANUARY)]), output_dir)
    rebuilt_df = fact_sales(
        spark, data_dir(invoice_lines=[make_sale(2, FEBRUARY)]), output_dir
    )
    assert collect_sorted_rows(rebuilt_df.select("line_id")) == [(2,)]


def test_cast_overflow_leaves_stored_table_unchanged(spark, output_dir):
    table = MartTable("numbers", "id tinyint")
    stored_df = table.publish(spark.range(2), output_dir)
    with pytest.raises(PySparkException, match="id is no tinyint: 128"):
        table.publish(spark.range(129), output_dir)
    assert collect_sorted_rows(table.read(spark, output_dir)) == [(0,), (1,)]
    assert collect_sorted_rows(
        table.publish(stored_df.where("id > 0"), output_dir)
    ) == [(1,)]


def test_write_parquet_preserves_table_on_failure_and_archives_it_on_overwrite(
    spark, output_dir
):
    path = f"{output_dir}/numbers/"
    write_parquet(spark.range(1), path)
    with pytest.raises(PySparkException, match="executor trouble"):
        write_parquet(
            spark.range(1).select(F.raise_error("executor trouble").cast("long")), path
        )
    assert collect_sorted_rows(spark.read.parquet(path)) == [(0,)]

    write_parquet(spark.read.parquet(path).selectExpr("id + 1 AS id"), path)
    assert collect_sorted_rows(spark.read.parquet(path)) == [(1,)]
    (archived_path,) = Path(output_dir, REPLACED, "numbers").iterdir()
    assert collect_sorted_rows(spark.read.parquet(str(archived_path))) == [(0,)]
    assert {entry.name for entry in Path(output_dir).iterdir()} == {"numbers", REPLACED}


def test_save_refuses_to_overwrite_non_table_directory(data_dir, capsys):
    input_dir = data_dir()
    files_before = sorted(Path(input_dir).iterdir())
    with pytest.raises(SystemExit):
        main(["headcount_plan", input_dir, "--save", input_dir])
    assert "exists and is no saved table" in capsys.readouterr().err
    assert sorted(Path(input_dir).iterdir()) == files_before


def test_churn_risk_from_stored_fact_matches_result_from_raw_data(spark, datasets):
    from_fact_df = score_churn_risk(with_cents(fact_sales(spark, datasets["messy"])))
    assert collect_sorted_rows(from_fact_df) == collect_sorted_rows(
        churn_risk(spark, datasets["messy"])
    )


@pytest.mark.usefixtures("as_if_large")
def test_staged_tables_are_deduplicated_and_produce_same_reports(
    spark, datasets, output_dir
):
    feed_staging(spark, datasets["messy"], output_dir)
    staged_dir = f"{output_dir}/staged"
    assert set(
        query_arrow(staged_dir, get_sql("feed_staging"))["copies"].to_pylist()
    ) == {0}
    for name in ("depot_pnl", "feed_latency", "dim_invoice", "stream_stock_alerts"):
        assert_same(
            JOBS[name](spark, staged_dir), query_arrow(datasets["messy"], get_sql(name))
        )

    files = sorted(get_parquet_mtimes(f"{staged_dir}/invoice_lines.parquet"))
    sale_dates = [
        day for file in files for day in pq.read_table(file)["sale_date"].to_pylist()
    ]
    assert len(files) > 1
    assert sale_dates == sorted(sale_dates)
    with pytest.raises(ValueError, match="overwrite its own input"):
        feed_staging(spark, f"file://{staged_dir}/", output_dir)


def test_logs_warning_for_sales_without_header(spark, data_dir, caplog):
    lines = [
        make_sale(1, JANUARY),
        make_sale(2, JANUARY, invoice_id=9),
        make_sale(3, JANUARY, invoice_id=9),
    ]
    headers = [make_header(1, 1, "Emitida", NOON)]
    dim_invoice(spark, data_dir(invoice_lines=lines, invoice_headers=headers))
    assert "2 sales have no invoice header" in caplog.text


def test_refresh_appends_files_only_to_partitions_with_new_lines(
    spark, data_dir, output_dir
):
    def append_lines(*lines):
        raw = RawTables(spark, data_dir(invoice_lines=lines))
        return [
            month.month
            for month in append_new_sales(raw.invoice_lines, raw, output_dir)
        ]

    assert (
        append_lines(),
        append_lines(make_sale(1, JANUARY), make_sale(2, FEBRUARY)),
    ) == ([], [1, 2])
    mtimes_before = get_parquet_mtimes(output_dir)
    assert (
        append_lines(),
        append_lines(
            make_sale(1, JANUARY), make_sale(3, FEBRUARY), make_sale(3, FEBRUARY)
        ),
    ) == ([], [2])
    mtimes_after = get_parquet_mtimes(output_dir)
    assert mtimes_before.items() < mtimes_after.items()
    assert [file.parts[-2] for file in mtimes_after.keys() - mtimes_before.keys()] == [
        "month=2"
    ]
    assert collect_sorted_rows(
        FACT_SALES.read(spark, output_dir).select("line_id")
    ) == [(1,), (2,), (3,)]


@pytest.mark.parametrize("keep_current", [sales_late_refresh, stream_sales_ingest])
def test_late_arriving_line_is_appended_to_fact_after_full_load(
    spark, data_dir, output_dir, keep_current
):
    lines = [
        make_sale(1, JANUARY),
        make_sale(2, FEBRUARY),
        make_sale(9, FEBRUARY, quantity=0),
    ]
    fact_sales(spark, data_dir(invoice_lines=lines), output_dir)
    mtimes_before = get_parquet_mtimes(output_dir)
    late_sale = make_sale(3, JANUARY, received_at=datetime(2026, 1, 5))
    input_dir = data_dir(
        invoice_lines=[*lines, late_sale],
        invoice_headers=[make_header(3, 1, "Pagada", NOON)],
    )
    keep_current(spark, input_dir, output_dir)
    assert collect_sorted_rows(
        FACT_SALES.read(spark, output_dir)
    ) == collect_sorted_rows(fact_sales(spark, input_dir))
    changed_files = get_parquet_mtimes(output_dir).items() ^ mtimes_before.items()
    assert [file.parts[-2] for file, _ in changed_files] == ["month=1"]


def test_repeated_refresh_modifies_no_files_and_reports_no_change(
    spark, data_dir, output_dir
):
    late_sale = make_sale(2, JANUARY, received_at=datetime(2025, 12, 1))
    input_dir = data_dir(invoice_lines=[make_sale(1, JANUARY), late_sale])
    month = date(2024, 1, 1)
    assert collect_sorted_rows(sales_late_refresh(spark, input_dir, output_dir)) == [
        (month, 1, 10, 2, 20, True)
    ]
    mtimes = get_parquet_mtimes(output_dir)
    assert collect_sorted_rows(sales_late_refresh(spark, input_dir, output_dir)) == [
        (month, 2, 20, 2, 20, False)
    ]
    assert get_parquet_mtimes(output_dir) == mtimes
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in mtimes
    } == {"ZSTD"}


def test_refresh_matches_full_load_on_edge_cases(spark, data_dir, output_dir):
    late_arrival = {"received_at": datetime(2026, 1, 5)}
    lines = [
        make_sale(1, JANUARY),
        make_sale(2, FEBRUARY, invoice_id=70),
        make_sale(1, JANUARY, **late_arrival),
        *[make_sale(3, FEBRUARY, invoice_id=70, **late_arrival)] * 2,
        make_sale(4, FEBRUARY, invoice_id=-5, **late_arrival),
        make_sale(5, FEBRUARY, invoice_id=None, **late_arrival),
        make_sale(None, FEBRUARY, invoice_id=8, **late_arrival),
        make_sale(6, JANUARY, quantity=None, **late_arrival),
        make_sale(7, date(2026, 1, 2), **late_arrival),
    ]
    revisions = [
        (70, 2, "Pagada"),
        (70, 1, "Emitida"),
        (-5, 1, "Anulada"),
        (None, 1, "Pagada"),
    ]
    headers = [make_header(*revision, NOON) for revision in revisions * 2]
    input_dir = data_dir(invoice_lines=lines, invoice_headers=headers)
    assert collect_sorted_rows(sales_late_refresh(spark, input_dir, output_dir)) == [
        (date(2024, 1, 1), 1, 10, 1, 10, False),
        (FEBRUARY, 1, 10, 5, 50, True),
        (date(2026, 1, 1), 0, 0, 1, 10, True),
    ]
    assert collect_sorted_rows(
        FACT_SALES.read(spark, output_dir)
    ) == collect_sorted_rows(fact_sales(spark, input_dir))


def test_refresh_does_not_rescan_unchanged_partitions(spark, data_dir, output_dir):
    lines = [
        make_sale(1, JANUARY),
        make_sale(2, FEBRUARY, received_at=datetime(2026, 1, 5)),
    ]
    summary_df = sales_late_refresh(spark, data_dir(invoice_lines=lines), output_dir)
    (january_file,) = get_parquet_mtimes(
        Path(output_dir, "fact_sales", "year=2024", "month=1")
    )
    # Deliberately corrupt the file so that any further read of it fails.
    january_file.write_bytes(b"")
    assert collect_sorted_rows(summary_df.select("lines_before", "lines_after")) == [
        (0, 1),
        (1, 1),
    ]


def test_fact_append_scans_lines_twice_and_headers_once(spark, data_dir, output_dir):
    def with_read_counter(df):
        read_count = spark.sparkContext.accumulator(0)
        count_udf = F.udf(
            lambda: read_count.add(1) or True, "boolean"
        ).asNondeterministic()
        return df.where(count_udf()), read_count

    def list_scratch_dirs():
        return set(Path(get_shared_dir(spark)).glob("cratemart-scratch-*"))

    fact_sales(spark, data_dir(invoice_lines=[make_sale(1, JANUARY)]), output_dir)
    paid_headers = [make_header(2, 1, "Pagada", NOON)]
    raw = RawTables(
        spark,
        data_dir(invoice_lines=[make_sale(2, JANUARY)], invoice_headers=paid_headers),
    )
    lines_df, line_reads = with_read_counter(raw.invoice_lines)
    headers_df, header_reads = with_read_counter(raw.invoice_headers)
    master_tables = {"outlets": raw.outlets, "products": raw.products}
    instrumented_raw = SimpleNamespace(
        spark=spark, invoice_headers=headers_df, **master_tables
    )
    dirs_before = list_scratch_dirs()
    assert append_new_sales(lines_df, instrumented_raw, output_dir) == [
        date(2024, 1, 1)
    ]
    assert (line_reads.value, header_reads.value) == (2, 1)
    assert list_scratch_dirs() == dirs_before


def test_append_completes_partial_load(spark, data_dir, output_dir):
    raw = RawTables(
        spark, data_dir(invoice_lines=[make_sale(1, JANUARY), make_sale(2, FEBRUARY)])
    )
    append_new_sales(
        raw.invoice_lines.where(F.col("sale_date") == JANUARY), raw, output_dir
    )
    assert append_new_sales(raw.invoice_lines, raw, output_dir) == [FEBRUARY]
    assert collect_sorted_rows(
        FACT_SALES.read(spark, output_dir).select("line_id")
    ) == [(1,), (2,)]


@pytest.fixture
def merge(spark, data_dir, output_dir):
    """Provide a helper that upserts (invoice_id, revision, status) tuples.

    The helper returns the stored invoice states in the same format.
    """
    changelog = get_invoice_changelog(spark, output_dir)

    def run_merge(*revisions, transform=lambda df: df):
        input_dir = data_dir(
            invoice_headers=[make_header(*revision, NOON) for revision in revisions]
        )
        updates_df = transform(RawTables(spark, input_dir).invoice_headers)
        merge_revisions(changelog, updates_df, changelog.next_batch())
        return collect_sorted_rows(
            changelog.read().select("invoice_id", "revision", "status")
        )

    return run_merge


def test_single_row_merge_writes_one_row(merge, output_dir):
    merge(*((invoice_id, 2, "Emitida") for invoice_id in range(500)))
    mtimes_before = get_parquet_mtimes(output_dir)
    assert merge((1, 3, "Pagada"))[:2] == [(0, 2, "Emitida"), (1, 3, "Pagada")]
    changed_files = get_parquet_mtimes(output_dir).items() ^ mtimes_before.items()
    assert [pq.read_metadata(file).num_rows for file, _ in changed_files] == [1]


def test_compaction_limits_file_count_and_keeps_recent_snapshot_readable(
    spark, output_dir
):
    changelog = ChangeLog(
        spark, output_dir, "id bigint", lambda df: df.selectExpr("sum(id) AS id")
    )
    snapshot_df = changelog.changes()
    num_batches = 3 * COMPACTION_FAN_IN + 1
    for version in range(num_batches):
        snapshot_df = changelog.read()
        changelog.append(spark.range(1, 2, numPartitions=1), Batch(version))
    assert collect_sorted_rows(snapshot_df) == [(num_batches - 1,)]
    assert collect_sorted_rows(changelog.changes()) == [
        (1,),
        *[(COMPACTION_FAN_IN,)] * 3,
    ]
    assert len([*Path(output_dir).rglob("_batch.*")]) == 2 * COMPACTION_FAN_IN + 1


def test_orphaned_segment_from_another_run_is_archived(spark, output_dir):
    spark.range(7, 8).write.parquet(f"{output_dir}/level-0/slot-0")
    changelog = ChangeLog(spark, output_dir, "id bigint", lambda df: df)
    changelog.append(spark.range(1), Batch(0))
    assert collect_sorted_rows(changelog.read()) == [(0,)]
    (archived_path,) = Path(output_dir, "level-0", REPLACED, "slot-0").iterdir()
    assert collect_sorted_rows(spark.read.parquet(str(archived_path))) == [(7,)]


@pytest.mark.parametrize("version", [0, 3], ids=["started over", "skipped one"])
def test_out_of_order_batch_is_rejected(spark, merge, data_dir, output_dir, version):
    merge((1, 1, "Emitida"))
    merge((1, 2, "Pagada"))
    revisions_df = RawTables(spark, data_dir()).invoice_headers
    with pytest.raises(ValueError, match=f"expects version 2, not {version}"):
        merge_revisions(
            get_invoice_changelog(spark, output_dir), revisions_df, Batch(version)
        )


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(merge, monkeypatch):
    rows_before = merge((1, 1, "Emitida"))

    def raise_disk_full(*_):
        raise OSError("disk full")

    with pytest.raises(PySparkException, match="executor trouble"):
        failing_col = F.raise_error("executor trouble").cast("string")
        merge(
            (1, 2, "Pagada"), transform=lambda df: df.withColumn("status", failing_col)
        )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(SharedPath, "touch", raise_disk_full)
        merge((1, 2, "Pagada"), (7_000_000, 1, "Emitida"))
    assert merge() == rows_before
    assert merge((1, 2, "Pagada")) == [(1, 2, "Pagada")]


def test_alerts_from_other_days_are_preserved(spark, datasets, output_dir):
    action_center_alerts(spark, datasets["messy"], output_dir, today=date(2025, 12, 30))
    mtimes_before = get_parquet_mtimes(output_dir)
    action_center_alerts(spark, datasets["messy"], output_dir)
    assert mtimes_before.items() < get_parquet_mtimes(output_dir).items()


def test_strict_cast_gate_writes_only_valid_tables(spark, data_dir, output_dir, caplog):
    input_dir = data_dir(
        vehicles=[
            {
                "vehicle_id": 1,
                "model_year": " 2019",
                "has_gps": "True",
                "cost": Decimal(5),
            }
        ],
        trips=[{"trip_id": 1, "stops_done": 65535}],
    )
    strict_cast_gate(spark, input_dir, output_dir)
    published_df = spark.read.parquet(f"{output_dir}/compact/vehicles")
    vehicles_df = published_df.select("model_year", "has_gps", "cost")
    assert [dtype for _, dtype in vehicles_df.dtypes] == [
        "smallint",
        "boolean",
        "float",
    ]
    assert collect_sorted_rows(vehicles_df) == [(2019, True, 5.0)]
    assert not Path(output_dir, "compact", "trips").exists()
    assert "trips is refused: 1 values of stops_done are no smallint" in caplog.text


def test_key_reports_store_duplicate_and_orphan_values(spark, data_dir, output_dir):
    input_dir = data_dir(
        vehicles=[{"vehicle_id": n, "plate": "AB", "depot_id": 9} for n in range(3)]
    )
    JOBS["key_uniqueness_report"](spark, input_dir, output_dir)
    JOBS["foreign_key_report"](spark, input_dir, output_dir)
    assert collect_sorted_rows(DUPLICATE_KEYS.read(spark, output_dir)) == [
        ("vehicles", "plate", "AB", 3, 3)
    ]
    assert collect_sorted_rows(ORPHAN_VALUES.read(spark, output_dir)) == [
        ("vehicles", "depot_id", "9", 3)
    ]


def test_scratch_tables_are_written_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={"spark.master": master}))


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert len(collect_bounded(spark.range(3), 3)) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3)
