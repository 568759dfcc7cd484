"""A merge-on-read Parquet table that stays readable while changes are appended."""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cratemart.sources.files import SharedPath
from cratemart.sources.literal import create_literal_df
from cratemart.sources.sink import write_parquet

FIRST_VERSION = 0

# Number of segments at one level that are compacted into a single segment at the next.
COMPACTION_FAN_IN = 8


@dataclass(frozen=True)
class Batch:
    """A batch of changes, identified by its sequence number and the ID of the writing stream."""

    number: int
    writer: str = "manual"


@dataclass(frozen=True)
class ChangeLog:
    """A segmented change log that `resolve` merges into the current table state.

    `resolve` must return the same result even if part of its input is already resolved. Each batch
    writes only its own changes, and every eighth also compacts the previous seven, cascading up
    the levels. A row is therefore rewritten O(log n) times, and a read merges O(log n) segments.

    A segment is committed once its marker file exists, which makes batches atomic. Each level
    rotates through a fixed set of directories, large enough to avoid overwriting segments that
    recent readers still use. When a directory is reused, a segment written by this instance is
    deleted, while one from an earlier run is archived like any replaced table. Only a single
    writer is supported.
    """

    spark: SparkSession
    path: str
    columns: str
    resolve: Callable[[DataFrame], DataFrame]
    _own_segments: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def read(self) -> DataFrame:
        """Return the current table state."""
        changes_df = self.changes()
        return self.resolve(changes_df).to(changes_df.schema)

    def changes(self, before: int | None = None) -> DataFrame:
        """Return the unresolved changes, optionally only those before a recent batch number."""
        return self._scan(
            _get_segment_names(self.next_batch().number if before is None else before)
        )

    def next_batch(self) -> Batch:
        """Return the batch that follows the last committed one."""
        markers = SharedPath(self.spark, self.path).find("level-*/slot-*/_batch.*")
        commits = (marker.split(".", 2)[1:] for marker in markers)
        candidates = (Batch(int(number) + 1, writer) for number, writer in commits)
        return max(
            candidates, key=lambda batch: batch.number, default=Batch(FIRST_VERSION)
        )

    def append(self, changes_df: DataFrame, batch: Batch) -> None:
        """Append changes already reduced by the caller. Replaying the last batch is a no-op.

        Any other unexpected batch number or writer raises `ValueError`, because it means the table
        and the stream's checkpoint do not match.
        """
        expected = self.next_batch()
        if expected.number > FIRST_VERSION and batch.writer != expected.writer:
            raise ValueError(
                f"{self.path} belongs to stream {expected.writer}, not {batch.writer}"
            )
        if batch.number == expected.number - 1:
            return
        if batch.number != expected.number:
            raise ValueError(
                f"{self.path} expects version {expected.number}, not {batch.number}"
            )

        current_segments = _get_segment_names(batch.number)
        next_segments = _get_segment_names(batch.number + 1)
        to_compact_df = self._scan(current_segments - next_segments)
        segment_df = changes_df.to(to_compact_df.schema)
        if current_segments - next_segments:
            segment_df = self.resolve(to_compact_df.union(segment_df)).to(
                to_compact_df.schema
            )
        (segment,) = next_segments - current_segments
        if segment in self._own_segments:
            SharedPath(self.spark, self.path, segment).discard()
        write_parquet(segment_df, posixpath.join(self.path, segment))
        self._own_segments.add(segment)
        SharedPath(
            self.spark, self.path, segment, f"_batch.{batch.number}.{batch.writer}"
        ).touch()

    def _scan(self, segments: set[str]) -> DataFrame:
        if not segments:
            return create_literal_df(self.spark, [], self.columns)
        segment_paths = (
            posixpath.join(self.path, segment) for segment in sorted(segments)
        )
        return self.spark.read.schema(self.columns).parquet(*segment_paths)


def _get_segment_names(batch_count: int, level: int = 0) -> set[str]:
    """Return the active segment directories after `batch_count` batches.

    Each level's segment count is the matching digit of `batch_count` in base `COMPACTION_FAN_IN`.
    """
    if batch_count == 0:
        return set()
    uncompacted = range(batch_count - batch_count % COMPACTION_FAN_IN, batch_count)
    level_segments = {
        f"level-{level}/slot-{number % (2 * COMPACTION_FAN_IN)}"
        for number in uncompacted
    }
    return level_segments | _get_segment_names(
        batch_count // COMPACTION_FAN_IN, level + 1
    )
