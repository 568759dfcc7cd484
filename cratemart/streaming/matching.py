"""Streaming reconciliation of invoice lines and headers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.sources.changelog import Batch, ChangeLog
from cratemart.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

HEADER_TIME_SCHEMA = "invoice_id bigint, first_at timestamp_ntz, last_at timestamp_ntz"
UNMATCHED_SCHEMA = (
    "line_id bigint, invoice_id bigint, sale_date date, received_at timestamp_ntz"
)

# Maximum time a header may arrive before or after its line. `_get_daily_time_bounds` requires
# at least 12 hours.
MATCH_WINDOW = timedelta(hours=24)


def _get_daily_time_bounds(times: DataFrame) -> DataFrame:
    """Return the earliest and latest header arrival time per invoice and day.

    A line within `MATCH_WINDOW` of any header on a day is also within it of one of these bounds.
    """
    grouped = times.groupBy("invoice_id", F.col("first_at").cast("date").alias("day"))
    return grouped.agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )


def find_unmatched_lines(lines: DataFrame, header_times: DataFrame) -> DataFrame:
    """Return the distinct lines with no header for their invoice within `MATCH_WINDOW`.

    Header times are exploded to each month their window overlaps, and the month is part of the
    join key. Each line is therefore compared with at most about a month of daily bounds,
    regardless of how many headers the invoice has.
    """

    def to_month(timestamp: Column) -> Column:
        return F.trunc(timestamp.cast("date"), "month")

    received = F.col("received_at")
    first = F.col("first_at")
    last = F.col("last_at")
    months = F.array_distinct(
        F.array(to_month(first - MATCH_WINDOW), to_month(last + MATCH_WINDOW))
    )
    headers_by_month = header_times.select(
        F.col("invoice_id").alias("header_of"),
        F.explode(months).alias("month"),
        first,
        last,
    )
    window_bounds = (received - MATCH_WINDOW, received + MATCH_WINDOW)
    join_conditions = [
        F.col("invoice_id") == F.col("header_of"),
        to_month(received) == F.col("month"),
        first.between(*window_bounds) | last.between(*window_bounds),
    ]
    return lines.join(headers_by_month, join_conditions, "left_anti").distinct()


def stream_line_header_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of lines whose invoice header did not arrive within a day of them.

    Either stream may run ahead. A line is stored unless it matches a header in the same
    micro-batch. Lines matched by headers from other batches are removed on read or compaction.
    """
    job = StreamJob("unmatched_lines", spark, data_dir, output_dir, pace)
    times_path = job.path("streams", job.name, "header_times")
    header_times = ChangeLog(
        spark, times_path, HEADER_TIME_SCHEMA, _get_daily_time_bounds
    )

    def drop_matched_lines(pending_lines: DataFrame) -> DataFrame:
        return find_unmatched_lines(pending_lines, header_times.changes())

    unmatched = ChangeLog(
        spark, job.path(job.name), UNMATCHED_SCHEMA, drop_matched_lines
    )
    is_line = F.col("line_id").isNotNull()

    def match_batch(batch_df: DataFrame, batch: Batch) -> None:
        time_columns = dict.fromkeys(("first_at", "last_at"), F.col("received_at"))
        time_bounds = _get_daily_time_bounds(
            batch_df.where(~is_line).withColumns(time_columns)
        )
        header_times.append(time_bounds, batch)
        unmatched.append(
            find_unmatched_lines(batch_df.where(is_line), time_bounds), batch
        )

    lines = job.feed("invoice_lines").select(
        "line_id", "invoice_id", "sale_date", "received_at"
    )
    headers = job.feed("invoice_headers").select("invoice_id", "received_at")
    job.run(lines.unionByName(headers, allowMissingColumns=True), match_batch)
    return unmatched.read()
