"""Micro-batch runner for Structured Streaming jobs."""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.operators.dedupe import Feed
from cratemart.operators.idsets import build_id_bitmap, id_union, anti_join_ids
from cratemart.sources.changelog import Batch, ChangeLog
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import resolve_output_dir

_SEEN_KEY_SCHEMA = "month_no int, word bigint, bits bigint"

BatchHandler = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class Pace:
    """Maximum files per micro-batch and the trigger interval, e.g. '1 minute'.

    Without an interval, the job processes all available files and then stops.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


class StreamJob:
    """A streaming job with its source tables, output directory and own checkpoint under it."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        pace: Pace,
    ):
        self.name = name
        self.raw = RawTables(spark, data_dir)
        self.output_dir = resolve_output_dir(spark, output_dir)
        self.pace = pace

    def feed(self, table: str) -> DataFrame:
        """Read a raw table as a stream."""
        return self.raw.stream(table, self.pace.files_per_batch)

    def path(self, *segments: str) -> str:
        """Return a path under the output directory."""
        return posixpath.join(self.output_dir, *segments)

    def run(self, stream: DataFrame, handler: BatchHandler) -> None:
        """Call `handler` on each micro-batch, resuming from the output directory's checkpoint."""
        interval = self.pace.interval

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stable for the life of the checkpoint, so tables can distinguish
            # a restart from a new query.
            query_id = self.raw.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, Batch(batch_id, query_id))

        (
            stream.writeStream.foreachBatch(handle_batch)
            .option("checkpointLocation", self.path("streams", self.name, "checkpoint"))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
            .awaitTermination()
        )

    def run_on_new_rows(
        self, stream: DataFrame, key: str, date_col: str, handler: BatchHandler
    ) -> None:
        """Like `run`, but deduplicate by `key`, passing a row on only in its key's first batch.

        Seen keys are stored as bitmaps by month. Duplicates have the same date as the original,
        so each batch only checks the months present in its own rows.
        """
        path = self.path("streams", self.name, "seen")
        seen_keys = ChangeLog(self.raw.spark, path, _SEEN_KEY_SCHEMA, id_union)
        month_no = (F.year(date_col) * 12 + F.month(date_col)).alias("month_no")

        def handle_new_rows(batch_df: DataFrame, batch: Batch) -> None:
            seen_keys.append(build_id_bitmap(batch_df, [month_no], key), batch)
            months = batch_df.select(month_no).distinct()
            prior_keys = seen_keys.changes(before=batch.number).join(
                months, "month_no", "left_semi"
            )
            handler(anti_join_ids(Feed(batch_df, key).select(), key, prior_keys), batch)

        self.run(stream, handle_new_rows)
