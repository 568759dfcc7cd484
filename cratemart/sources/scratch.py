"""Working space in the folder that the cluster shares through `spark.checkpoint.dir`."""

import contextlib
import posixpath
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from cratemart.session import get_shared_dir
from cratemart.sources.files import SharedPath


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in the shared directory."""
    return posixpath.join(
        get_shared_dir(spark), f"cratemart-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer the
    table's actual size. The table is deleted on application exit.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "scratch")
    SharedPath(spark, scratch_dir).create_temporary_folder()
    rows.write.parquet(scratch_dir, mode="append", compression="snappy")
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextlib.contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on context exit so micro-batches leave no files behind."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "scratch")
    try:
        rows.write.parquet(scratch_dir, compression="snappy")
        yield spark.read.schema(rows.schema).parquet(scratch_dir)
    finally:
        SharedPath(spark, scratch_dir).discard()
