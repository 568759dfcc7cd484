"""Primary key uniqueness and referential integrity checks."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.operators.lookup import lookup, misses
from cratemart.operators.stack import labelled, union_by_name
from cratemart.plans.staging.masters import get_list_entries
from cratemart.sources.raw import RawTables
from cratemart.sources.schemas import RAW_SCHEMAS
from cratemart.sources.sink import MartTable

DUPLICATE_KEYS = MartTable(
    "repeated_keys",
    "table_name string, column_name string, value string, row_count bigint, variants bigint",
    may_be_empty=True,
)
ORPHAN_VALUES = MartTable(
    "orphan_values",
    "table_name string, column_name string, value string, row_count bigint",
    may_be_empty=True,
)

# Columns expected to uniquely identify a row.
PRIMARY_KEYS = (
    ("invoice_lines", "line_id"),
    ("invoice_headers", "invoice_id"),
    ("stock_moves", "move_id"),
    ("trips", "trip_id"),
    ("office_records", "record_id"),
    ("outlets", "outlet_id"),
    ("vehicles", "plate"),
    ("products", "sku"),
    ("provinces", "province_id"),
    ("provinces", "name"),
)

# Foreign keys of the star schema, mapped to the table or master list they reference.
FOREIGN_KEYS = {
    ("invoice_lines", "invoice_id"): "invoice_headers",
    ("invoice_lines", "outlet_id"): "outlets",
    ("invoice_lines", "seller_id"): "employees",
    ("invoice_lines", "depot_id"): "depots",
    ("invoice_lines", "sku"): "products",
    ("invoice_lines", "promo_id"): "promotion",
    ("outlets", "province_id"): "provinces",
    ("outlets", "channel_id"): "channel",
    ("employees", "job_id"): "job",
    ("employees", "reports_to"): "employees",
    ("vehicles", "depot_id"): "depots",
    ("trips", "vehicle_id"): "vehicles",
    ("trips", "driver_id"): "employees",
    ("stock_moves", "sku"): "products",
}

_REPORT_KEY = ["table_name", "column_name"]


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key `value` with its total and distinct (`variants`) row counts."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(key)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("variants"))
        .where(F.col("row_count") > 1)
        .select(F.col(key).cast("string").alias("value"), "row_count", "variants")
    )


def find_orphans(df: DataFrame, fk: str, parent: DataFrame) -> DataFrame:
    """Count the rows for each foreign key `value` missing from the first column of `parent`."""
    fk_counts = (
        df.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count("*").alias("row_count"))
    )
    parent_keys = parent.select(F.col(parent.columns[0]).alias(fk)).distinct()
    return misses(fk_counts, parent_keys, fk).select(
        F.col(fk).cast("string").alias("value"), "row_count"
    )


def _count_rows_and_nulls(
    raw: RawTables, columns: Iterable[tuple[str, str]]
) -> DataFrame:
    """Compute `row_count` and `null_rows` per table and column, scanning each table once."""
    aggs_by_table = defaultdict(list)
    for table, column in columns:
        aggs_by_table[table].append(F.count_if(F.col(column).isNull()).alias(column))
    return union_by_name(
        raw.read(table)
        .agg(F.count("*").alias("row_count"), *null_counts)
        .unpivot("row_count", None, "column_name", "null_rows")
        .transform(labelled, table_name=table)
        for table, null_counts in aggs_by_table.items()
    )


def key_uniqueness_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check primary key uniqueness, distinguishing exact duplicates from conflicting rows."""
    raw = RawTables(spark, data_dir)
    duplicates = union_by_name(
        labelled(
            find_duplicate_keys(raw.read(table), key), table_name=table, column_name=key
        )
        for table, key in PRIMARY_KEYS
    )
    metrics = {
        "repeated_keys": F.count("*"),
        "surplus_rows": F.sum(F.col("row_count") - 1),
        "conflicting_keys": F.count_if(F.col("variants") > 1),
    }
    report = _summarise_findings(
        raw, PRIMARY_KEYS, DUPLICATE_KEYS.publish(duplicates, output_dir), metrics
    )
    return report.select(
        "table_name",
        F.col("column_name").alias("key_column"),
        "row_count",
        F.col("null_rows").alias("null_keys"),
        (F.col("row_count") - F.col("null_rows") - F.col("surplus_rows")).alias(
            "distinct_keys"
        ),
        *metrics,
        (F.col("surplus_rows") == 0).alias("is_unique"),
    )


def foreign_key_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the star schema's foreign keys and count orphan rows."""
    raw = RawTables(spark, data_dir)

    def check_foreign_key(table: str, fk: str) -> DataFrame:
        name = FOREIGN_KEYS[table, fk]
        parent = (
            raw.read(name)
            if name in RAW_SCHEMAS
            else get_list_entries(raw.master_lists, name)
        )
        unmatched = find_orphans(raw.read(table), fk, parent)
        return labelled(unmatched, table_name=table, column_name=fk)

    orphans = union_by_name(check_foreign_key(table, fk) for table, fk in FOREIGN_KEYS)
    metrics = {"orphan_rows": F.sum("row_count"), "orphan_keys": F.count("*")}
    report = _summarise_findings(
        raw, FOREIGN_KEYS, ORPHAN_VALUES.publish(orphans, output_dir), metrics
    )
    return report.withColumn("intact", F.col("orphan_rows") == 0)


def _summarise_findings(
    raw: RawTables,
    columns: Iterable[tuple[str, str]],
    findings: DataFrame,
    metrics: dict[str, Column],
) -> DataFrame:
    """Return one summary row per checked column, including columns with no findings."""
    summary = findings.groupBy(*_REPORT_KEY).agg(
        *(c.alias(name) for name, c in metrics.items())
    )
    column_stats = _count_rows_and_nulls(raw, columns)
    return lookup(column_stats, summary, _REPORT_KEY, dict.fromkeys(metrics, 0))
