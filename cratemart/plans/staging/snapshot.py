"""A snapshot of the raw tables that saves downstream jobs the cost of duplicate and late rows."""

import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cratemart.operators.dedupe import Feed
from cratemart.session import run_concurrently
from cratemart.sources.files import SharedPath
from cratemart.sources.literal import create_literal_df
from cratemart.sources.raw import RawTables
from cratemart.sources.schemas import EVENT_FEEDS, RAW_SCHEMAS
from cratemart.sources.sink import resolve_output_dir, write_parquet


def deduplicate_and_sort(raw: RawTables, table: str) -> DataFrame:
    """Deduplicate and sort a feed. Other tables are returned unchanged.

    Event feeds are sorted by business date and key, and invoice headers by invoice and revision.
    This lets reports skip files from other years and keeps an invoice's lines together.
    """
    df = raw.read(table)
    if table in EVENT_FEEDS:
        key_col, date_col = EVENT_FEEDS[table]
        df = Feed(df, key_col).select()
        sort_cols = (date_col, key_col)
    elif table == "invoice_headers":
        df = df.distinct()
        sort_cols = ("invoice_id", "revision")
    else:
        return df
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def feed_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the raw tables to speed up downstream jobs.

    The copy is written to `staged` under the output directory. It is marked as deduplicated, so
    jobs reading it skip the deduplication shuffle, and raw files must not be added to it. Results
    match those on the raw tables, except for reports that count raw rows.
    """
    raw = RawTables(spark, data_dir)
    staged = RawTables(
        spark, posixpath.join(resolve_output_dir(spark, output_dir), "staged")
    )
    if SharedPath(spark, staged.data_dir).uri() == SharedPath(spark, data_dir).uri():
        raise ValueError(f"staging would overwrite its own input in {data_dir}")

    def stage_table(table: str) -> tuple[str, int, int]:
        row_count = write_parquet(deduplicate_and_sort(raw, table), staged.path(table))
        return table, row_count, raw.read(table).count() - row_count

    table_stats = run_concurrently(
        spark, *(partial(stage_table, table) for table in RAW_SCHEMAS)
    )
    staged.staged_marker.touch()
    return create_literal_df(
        spark, table_stats, "table_name string, row_count bigint, copies bigint"
    )
