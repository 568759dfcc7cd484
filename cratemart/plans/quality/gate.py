"""Quality gate that publishes a downcast table only if all of its casts are lossless."""

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, FloatType, LongType, ShortType

from cratemart.functions.casts import safe_cast, cast_is_lossy
from cratemart.operators.stack import labelled, union_by_name
from cratemart.sources.literal import collect_bounded, create_literal_df
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import resolve_output_dir, write_parquet

log = logging.getLogger(__name__)

# Target types for the columns that are downcast before publishing.
DOWNCAST_TYPES = {
    "trips": {
        "stops_planned": ShortType(),
        "stops_done": ShortType(),
        "fuel_cost": FloatType(),
    },
    "vehicles": {
        "model_year": ShortType(),
        "odometer_km": LongType(),
        "has_gps": BooleanType(),
        "cost": FloatType(),
    },
    "invoice_headers": {"recurring": BooleanType()},
    "invoice_lines": {"unit_price": FloatType()},
    "employees": {"salary": FloatType()},
}

REPORT_SCHEMA = """
    table_name string, column_name string, target_type string, checked bigint, failed bigint,
    table_publishable boolean
"""


def count_cast_failures(df: DataFrame, types: dict[str, DataType]) -> DataFrame:
    """Count non-null values and lossy casts per column in a single pass."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype.simpleString()).alias("target_type"),
            F.count(name).alias("checked"),
            F.count_if(
                cast_is_lossy(F.col(name), df.schema[name].dataType, dtype)
            ).alias("failed"),
        )
        for name, dtype in types.items()
    )
    return df.agg(F.array(*column_stats).alias("outcomes")).select(F.inline("outcomes"))


def downcast_columns(df: DataFrame, types: dict[str, DataType]) -> DataFrame:
    """Cast the given columns to their narrower target types."""
    return df.withColumns(
        {
            name: safe_cast(F.col(name), df.schema[name].dataType, dtype)
            for name, dtype in types.items()
        }
    )


def strict_cast_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the tables that downcast losslessly, reject the rest, and report on all of them."""
    raw = RawTables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    cast_checks = union_by_name(
        labelled(count_cast_failures(raw.read(table), types), table_name=table)
        for table, types in DOWNCAST_TYPES.items()
    )
    results = collect_bounded(cast_checks, sum(map(len, DOWNCAST_TYPES.values())))

    rejected_tables = set()
    for table, column, dtype, _, failed in results:
        if failed:
            log.warning(
                "%s is refused: %d values of %s are no %s", table, failed, column, dtype
            )
            rejected_tables.add(table)
    for table, types in DOWNCAST_TYPES.items():
        if table not in rejected_tables:
            path = posixpath.join(output_dir, "compact", table)
            write_parquet(downcast_columns(raw.read(table), types), path)
    report = [(*result, result.table_name not in rejected_tables) for result in results]
    return create_literal_df(spark, report, REPORT_SCHEMA)
