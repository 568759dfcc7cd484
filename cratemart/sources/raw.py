"""Batch and streaming readers for a data directory's raw tables, using their declared schemas."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cratemart.sources.files import SharedPath
from cratemart.sources.schemas import EVENT_FEEDS, RAW_SCHEMAS, UNIQUE_METADATA


def _table_property(name: str) -> property:
    return property(lambda tables: tables.read(name), doc=f"The raw `{name}` table.")


@dataclass(frozen=True)
class RawTables:
    """Reader for the raw tables, each a Parquet file or directory named `<name>.parquet`."""

    spark: SparkSession
    data_dir: str

    invoice_lines = _table_property("invoice_lines")
    invoice_headers = _table_property("invoice_headers")
    stock_moves = _table_property("stock_moves")
    trips = _table_property("trips")
    office_records = _table_property("office_records")
    competitor_prices = _table_property("competitor_prices")
    outlet_contacts = _table_property("outlet_contacts")
    outlets = _table_property("outlets")
    employees = _table_property("employees")
    vehicles = _table_property("vehicles")
    products = _table_property("products")
    provinces = _table_property("provinces")
    depots = _table_property("depots")
    master_lists = _table_property("master_lists")

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return posixpath.join(self.data_dir, f"{name}.parquet")

    @property
    def staged_marker(self) -> SharedPath:
        """The marker file indicating that the feeds in this directory are deduplicated."""
        return SharedPath(self.spark, self.data_dir, "_STAGED")

    def read(self, name: str) -> DataFrame:
        """Return a lazy scan of the named table."""
        df = self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name))
        if name in EVENT_FEEDS and self.staged_marker.exists():
            return df.withMetadata(EVENT_FEEDS[name][0], UNIQUE_METADATA)
        return df

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the table as a stream, including files that arrive later."""
        # Spark's file source requires a plain path to be a directory, but a glob can match files too.
        glob = posixpath.join(self.data_dir, f"{{{name}.parquet}}")
        reader = self.spark.readStream.schema(RAW_SCHEMAS[name])
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(glob)
