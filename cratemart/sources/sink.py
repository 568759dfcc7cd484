"""Writers that publish tables as ZSTD-compressed Parquet and append late-arriving rows."""

import logging
import os
import posixpath
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratemart.operators.conform import enforce_schema
from cratemart.sources.files import SharedPath, draft_folder
from cratemart.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Partition columns for date-partitioned tables.
YEAR_PARTITIONS = ("year",)
MONTH_PARTITIONS = ("year", "month")

# Sibling directory where replaced table versions are archived until manually deleted.
REPLACED = "_replaced"

# Labels, dates and depots fit in a dictionary of this size. Amounts and IDs would fill Parquet's
# default 1 MB dictionary, which slows down every value lookup and saves no space over ZSTD alone.
_DICTIONARY_PAGE_BYTES = 32 * 1024


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new path in the shared directory."""
    return os.fspath(output_dir) if output_dir else new_scratch_path(spark, "output")


def write_parquet(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> int:
    """Create or replace the table at `path` with `df`, then log and return the row count.

    Data is written once to a temporary sibling directory and renamed into place when complete.
    An existing table is never deleted: it is archived in the sibling `REPLACED` directory.
    """
    spark = df.sparkSession
    table_path = SharedPath(spark, path)
    parent, name = posixpath.split(path.rstrip("/"))
    with draft_folder(spark, parent) as temp_dir:
        row_count = _write_and_count(df, temp_dir, partition_cols)
        if table_path.exists():
            version = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            table_path.move_to(SharedPath(spark, parent, REPLACED, name, version))
        SharedPath(spark, temp_dir).move_to(table_path)
    log.info("wrote %d rows to %s", row_count, path)
    return row_count


def _write_and_count(df: DataFrame, path: str, partition_cols: Sequence[str]) -> int:
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    writer = observed_df.write.option(
        "parquet.dictionary.page.size", _DICTIONARY_PAGE_BYTES
    )
    writer.parquet(path, partitionBy=list(partition_cols), compression="zstd")
    return observation.get["rows"]


@dataclass(frozen=True, eq=False)
class MartTable:
    """The schema and partitioning contract of a published table.

    `columns` is a DDL schema. `folders` lists the partition columns, which are extracted from the
    `dated_by` date column. An empty table is still written, with a warning unless `may_be_empty`.

    Data is written once to a temporary sibling directory and renamed into place when complete, so
    bad data or an interrupted write cannot corrupt a stored table. Only one writer at a time is
    supported.
    """

    name: str
    columns: str
    folders: Sequence[str] = ()
    dated_by: str | None = None
    may_be_empty: bool = False

    @property
    def schema(self) -> StructType:
        """The declared schema as a `StructType`."""
        return StructType.fromDDL(self.columns)

    def exists(self, spark: SparkSession, output_dir: str) -> bool:
        """Return whether this table exists in `output_dir`."""
        return SharedPath(spark, output_dir, self.name).exists()

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the declared columns of the stored table."""
        return self._scan(spark, output_dir).drop(*self.folders)

    def read_periods(
        self,
        spark: SparkSession,
        output_dir: str,
        partitions: Sequence[tuple[int, ...]],
    ) -> DataFrame:
        """Like `read`, but scan only the given partitions, in the format returned by `append`."""
        partition_keys = ["-".join(map(str, partition)) for partition in partitions]
        partition_filter = F.concat_ws("-", *self.folders).isin(partition_keys)
        return self._scan(spark, output_dir).where(partition_filter).drop(*self.folders)

    def write(self, df: DataFrame, output_dir: str) -> int:
        """Enforce the declared schema, replace the stored table and return its row count."""
        path = posixpath.join(output_dir, self.name)
        row_count = write_parquet(self._laid_out(df), path, self.folders)
        if row_count == 0 and not self.may_be_empty:
            log.warning("%s has no rows", self.name)
        return row_count

    def publish(self, df: DataFrame, output_dir: str | None = None) -> DataFrame:
        """Write the table and return a DataFrame that reads it back."""
        output_dir = resolve_output_dir(df.sparkSession, output_dir)
        self.write(df, output_dir)
        return self.read(df.sparkSession, output_dir)

    def unstored(self, incoming_df: DataFrame, key: str, output_dir: str) -> DataFrame:
        """Return the incoming rows whose `key` is not yet in this date-partitioned table.

        A duplicate has the same date as its original, so only matching partitions are scanned.
        """
        spark = incoming_df.sparkSession
        if not self.exists(spark, output_dir):
            return incoming_df
        partition_keys, min_key, max_key = incoming_df.agg(
            F.collect_set(F.concat_ws("-", *self._periods())), F.min(key), F.max(key)
        ).first()
        existing_df = self._scan(spark, output_dir).where(
            F.concat_ws("-", *self.folders).isin(partition_keys)
        )
        existing_keys = existing_df.where(F.col(key).between(min_key, max_key)).select(
            key
        )
        return incoming_df.join(existing_keys, key, "left_anti")

    def append(self, df: DataFrame, output_dir: str) -> list[tuple[int, ...]]:
        """Append rows to a date-partitioned table as new files and return the affected partitions.

        Each file is added atomically, so an interrupted load can be completed by appending the
        rows returned by `unstored`.
        """
        spark = df.sparkSession
        table_path = posixpath.join(output_dir, self.name)
        with draft_folder(spark, output_dir) as temp_dir:
            row_count = _write_and_count(self._laid_out(df), temp_dir, self.folders)
            files = SharedPath(spark, temp_dir).find(
                "*/" * len(self.folders) + "part-*"
            )
            for file in files:
                SharedPath(spark, temp_dir, file).move_to(
                    SharedPath(spark, table_path, file)
                )
        SharedPath(spark, table_path, "_SUCCESS").touch()
        log.info("added %d rows to %s", row_count, table_path)
        return sorted(
            {tuple(map(int, re.findall(r"=(-?\d+)/", file))) for file in files}
        )

    def _periods(self) -> list[Column]:
        return [
            F.extract(F.lit(date_part), self.dated_by).alias(date_part)
            for date_part in self.folders
        ]

    def _scan(self, spark: SparkSession, output_dir: str) -> DataFrame:
        schema_ddl = ", ".join(
            [self.columns, *(f"{date_part} int" for date_part in self.folders)]
        )
        return spark.read.schema(schema_ddl).parquet(
            posixpath.join(output_dir, self.name)
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        output_df = enforce_schema(df, self.schema).select("*", *self._periods())
        # Rebalance monthly partitions to avoid small files; one file per task and year is acceptable.
        return (
            output_df.hint("rebalance", *self.folders)
            if self.folders == MONTH_PARTITIONS
            else output_df
        )
