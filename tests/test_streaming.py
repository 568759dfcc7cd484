"""Streaming jobs match the batch results regardless of micro-batch boundaries and restarts."""

import itertools
import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cratemart.catalog import SUBJECTS
from cratemart.sources import changelog
from cratemart.sources.files import SharedPath
from cratemart.sqlspec import get_sql
from cratemart.streaming.invoices import stream_open_invoices
from cratemart.streaming.matching import stream_line_header_match
from cratemart.streaming.runner import Pace, StreamJob
from cratemart.streaming.sales import stream_outlet_silence
from tests.messy import generate_messy_tables
from tests.support import (
    assert_same,
    make_header,
    query_arrow,
    collect_sorted_rows,
    make_sale,
    write_file,
)

PARAMETRIZE_STREAM_JOBS = pytest.mark.parametrize(
    "job", SUBJECTS["Streams"], ids=lambda job: job.__name__
)
STREAMING_TABLES = ("invoice_lines", "invoice_headers", "stock_moves")


class LandingZone:
    """An input directory that receives source files incrementally."""

    def __init__(self, folder):
        self.folder = str(folder)
        self._numbers = itertools.count()

    def deliver(self, **tables):
        for table, rows in tables.items():
            file_name = f"{next(self._numbers)}.parquet"
            write_file(Path(self.folder, f"{table}.parquet", file_name), table, rows)

    def deliver_messy(self, chunk_index, num_chunks):
        tables = generate_messy_tables(seed=11)
        self.deliver(
            **{
                table: tables.pop(table)[chunk_index::num_chunks]
                for table in STREAMING_TABLES
            }
        )
        if chunk_index == 0:
            self.deliver(**tables)

    def assert_caught_up(self, job, result_df):
        assert_same(result_df, query_arrow(self.folder, get_sql(job.__name__)))


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(tmp_path / "landing")


@PARAMETRIZE_STREAM_JOBS
def test_results_are_independent_of_restarts_and_batch_boundaries(
    spark, landing, output_dir, job
):
    for chunk_indices in ([0], [1, 2], [], [1]):
        for chunk_index in chunk_indices:
            landing.deliver_messy(chunk_index, 3)
        result_df = job(spark, landing.folder, output_dir, Pace(files_per_batch=1))
        landing.assert_caught_up(job, result_df)


def _inject_failure_after(func):
    def call_and_fail(*args, **kwargs):
        func(*args, **kwargs)
        raise OSError("power cut")

    return call_and_fail


@PARAMETRIZE_STREAM_JOBS
def test_interrupted_batch_is_replayed_without_duplicates(
    spark, landing, output_dir, monkeypatch, job
):
    landing.deliver_messy(0, 2)
    job(spark, landing.folder, output_dir)
    landing.deliver_messy(1, 2)

    with monkeypatch.context() as after_first_write:
        for target, attr_name in (
            (changelog, "write_parquet"),
            (SharedPath, "move_to"),
        ):
            after_first_write.setattr(
                target, attr_name, _inject_failure_after(getattr(target, attr_name))
            )
        with pytest.raises(StreamingQueryException, match="power cut"):
            job(spark, landing.folder, output_dir)

    original_run = StreamJob.run

    def run_and_fail(self, stream_df, batch_handler):
        original_run(self, stream_df, _inject_failure_after(batch_handler))

    with monkeypatch.context() as after_all_writes:
        after_all_writes.setattr(StreamJob, "run", run_and_fail)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job(spark, landing.folder, output_dir)

    landing.assert_caught_up(job, job(spark, landing.folder, output_dir))


def test_table_rejects_stream_with_missing_checkpoint(
    spark, landing, output_dir, tmp_path
):
    landing.deliver_messy(0, 2)
    stream_open_invoices(spark, landing.folder, output_dir)
    restored_dir = shutil.copytree(
        output_dir, tmp_path / "restored", ignore=lambda *_: ["checkpoint"]
    )
    landing.deliver_messy(1, 2)
    with pytest.raises(StreamingQueryException, match="belongs to stream"):
        stream_open_invoices(spark, landing.folder, restored_dir)


def test_late_sale_merges_two_sessions(spark, landing, output_dir):
    def ingest_and_get_sessions(*day_offsets):
        start_date = date(2025, 7, 1)
        landing.deliver(
            invoice_lines=[
                make_sale(n, start_date + timedelta(n), outlet_id=1)
                for n in day_offsets
            ]
        )
        result_df = stream_outlet_silence(spark, landing.folder, output_dir)
        return [
            (line_count, is_inactive)
            for *_, line_count, _, is_inactive in collect_sorted_rows(result_df)
        ]

    assert ingest_and_get_sessions(0, 60, 123) == [(2, True), (1, False)]
    assert ingest_and_get_sessions(63) == [(4, False)]


def test_higher_revision_retracts_invoice_from_previous_outlet(
    spark, landing, output_dir
):
    def ingest_and_get_counts(*revisions):
        headers = [
            make_header(
                invoice_id,
                revision,
                status,
                datetime(2025, 1, 1),
                outlet_id=outlet_id,
                due_on=due_on,
            )
            for invoice_id, revision, status, outlet_id, due_on in revisions
        ]
        landing.deliver(invoice_headers=headers)
        return collect_sorted_rows(
            stream_open_invoices(spark, landing.folder, output_dir)
        )

    earlier_due = date(2025, 2, 1)
    later_due = date(2025, 3, 1)
    new_outlet_id = 3_000_000
    issued = ingest_and_get_counts(
        (1, 1, "Emitida", 7, earlier_due), (2, 2, "Emitida", 7, later_due)
    )
    assert issued == [(7, 2, 2, 0, 0, earlier_due)]
    paid_and_stale = ingest_and_get_counts(
        (1, 2, "Pagada", 7, earlier_due), (2, 1, "Anulada", 7, later_due)
    )
    assert paid_and_stale == [(7, 2, 1, 1, 0, later_due)]
    reassigned = ingest_and_get_counts(
        (1, 3, "Anulada", new_outlet_id, None), (2, 3, "Pagada", None, None)
    )
    assert reassigned == [(new_outlet_id, 1, 0, 0, 1, None)]


@pytest.mark.parametrize("ahead", ["invoice_lines", "invoice_headers"])
def test_header_match_window_is_plus_or_minus_24_hours_inclusive(
    spark, landing, output_dir, ahead
):
    issued_at = datetime(2025, 4, 6, 2, 30)
    one_day = timedelta(hours=24)
    epsilon = timedelta(microseconds=1)
    lines = [
        make_sale(n, issued_at.date(), invoice_id=1, received_at=issued_at + offset)
        for n, offset in enumerate(
            [-one_day - epsilon, -one_day, epsilon, one_day, one_day + epsilon]
        )
    ]
    tables = {
        "invoice_lines": lines,
        "invoice_headers": [make_header(1, 1, "Emitida", issued_at)],
    }
    landing.deliver(
        **{table: rows if table == ahead else [] for table, rows in tables.items()}
    )
    stream_line_header_match(spark, landing.folder, output_dir)
    landing.deliver(**tables)
    unmatched_df = stream_line_header_match(spark, landing.folder, output_dir)
    assert collect_sorted_rows(unmatched_df.select("line_id")) == [(0,), (4,)]
