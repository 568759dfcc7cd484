"""Referential integrity checks for the facts and dimensions of a published mart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.numbers import total
from cratemart.operators.checks import warn_each
from cratemart.operators.lookup import lookup
from cratemart.operators.stack import labelled, union_by_name
from cratemart.plans.dimensions.calendar import DIM_CALENDAR
from cratemart.plans.dimensions.commercial import (
    DIM_CHANNEL,
    DIM_CLUSTER,
    DIM_PROMOTION,
)
from cratemart.plans.dimensions.fleet import DIM_VEHICLE
from cratemart.plans.dimensions.geography import DIM_GEOGRAPHY
from cratemart.plans.dimensions.outlet import DIM_OUTLET
from cratemart.plans.dimensions.product import DIM_PRODUCT
from cratemart.plans.dimensions.routes import DIM_ROUTE
from cratemart.plans.dimensions.sellers import DIM_SELLER
from cratemart.plans.dimensions.sites import DIM_DEPOT
from cratemart.plans.dimensions.workforce import DIM_DEPARTMENT, DIM_EMPLOYEE, DIM_JOB
from cratemart.plans.finance.payroll import FACT_PAYROLL, fact_payroll
from cratemart.plans.mart import dimension_mart_build
from cratemart.plans.operations.inventory import FACT_INVENTORY, fact_inventory
from cratemart.plans.planning import projection
from cratemart.plans.quality.keys import ORPHAN_VALUES
from cratemart.plans.sales.facts import FACT_SALES, fact_sales
from cratemart.plans.sales.invoices import DIM_INVOICE, dim_invoice
from cratemart.session import run_concurrently
from cratemart.sources.files import SharedPath, draft_folder
from cratemart.sources.literal import create_literal_df
from cratemart.sources.scratch import materialize
from cratemart.sources.sink import MartTable, resolve_output_dir

MART_ORPHANS = MartTable("mart_orphans", ORPHAN_VALUES.columns, may_be_empty=True)

# Tables to check, each with its space-separated foreign key columns.
FOREIGN_KEYS_BY_TABLE = {
    "fact_sales": (
        FACT_SALES,
        "sale_date invoice_id outlet_id seller_id depot_id sku promo_id channel_id province_id",
    ),
    "sales_projection": (
        projection.FACT_PROJECTION,
        "month_start sku channel_id province_id",
    ),
    "production_plan": (projection.FACT_PRODUCTION_PLAN, "month_start sku"),
    "fact_inventory": (FACT_INVENTORY, "move_date depot_id sku"),
    "fact_payroll": (FACT_PAYROLL, "month_start employee_id"),
    "dim_invoice": (DIM_INVOICE, "outlet_id"),
    "dim_job": (DIM_JOB, "department_id"),
    "dim_outlet": (DIM_OUTLET, "province_id channel_id cluster_id"),
    "dim_employee": (DIM_EMPLOYEE, "depot_id"),
    "dim_seller": (DIM_SELLER, "depot_id"),
    "dim_vehicle": (DIM_VEHICLE, "depot_id"),
    "dim_route": (DIM_ROUTE, "depot_id province_id vehicle_id seller_id"),
}

# Dimensions by primary key. A foreign key references the key of the same name, except for date
# columns, which reference the calendar.
DIMENSIONS_BY_KEY = {
    "calendar_date": DIM_CALENDAR,
    "channel_id": DIM_CHANNEL,
    "cluster_id": DIM_CLUSTER,
    "department_id": DIM_DEPARTMENT,
    "depot_id": DIM_DEPOT,
    "employee_id": DIM_EMPLOYEE,
    "invoice_id": DIM_INVOICE,
    "outlet_id": DIM_OUTLET,
    "promo_id": DIM_PROMOTION,
    "province_id": DIM_GEOGRAPHY,
    "seller_id": DIM_SELLER,
    "sku": DIM_PRODUCT,
    "vehicle_id": DIM_VEHICLE,
}
_DATE_COLUMNS = ("sale_date", "move_date", "month_start")

# Jobs for the tables that `dimension_mart_build` doesn't write.
_BUILDERS = {
    FACT_SALES: fact_sales,
    DIM_INVOICE: dim_invoice,
    FACT_INVENTORY: fact_inventory,
    FACT_PAYROLL: fact_payroll,
    projection.FACT_PROJECTION: projection.sales_projection,
    projection.FACT_PRODUCTION_PLAN: projection.production_plan,
}

_REPORT_KEY = ["table_name", "column_name"]


def profile_foreign_keys(spark: SparkSession, mart_dir: str) -> DataFrame:
    """Return each foreign key value as a string, with its `row_count` and an `is_orphan` flag.

    Each table is scanned once, and its values are aggregated before the join to the dimensions.
    """

    def unpivot_keys(table: MartTable, key_cols: list[str], name_col: str) -> DataFrame:
        string_cols = [
            F.col(column).cast("string").alias(column) for column in key_cols
        ]
        return table.read(spark, mart_dir).unpivot([], string_cols, name_col, "value")

    fk_values = union_by_name(
        labelled(unpivot_keys(table, fks.split(), "column_name"), table_name=name)
        for name, (table, fks) in FOREIGN_KEYS_BY_TABLE.items()
    )
    dim_keys = union_by_name(
        unpivot_keys(table, [key], "key") for key, table in DIMENSIONS_BY_KEY.items()
    ).distinct()
    fk_name = F.col("column_name")
    fk_counts = fk_values.groupBy(*_REPORT_KEY, "value").agg(
        F.count("*").alias("row_count")
    )
    fk_counts = fk_counts.withColumn(
        "key", F.when(fk_name.isin(*_DATE_COLUMNS), "calendar_date").otherwise(fk_name)
    )
    valid_keys = dim_keys.withColumn("is_orphan", F.lit(False))
    return lookup(
        fk_counts,
        valid_keys,
        ["key", "value"],
        {"is_orphan": F.col("value").isNotNull()},
    )


def mart_link_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the mart's foreign keys and count the rows that a dashboard's inner join would drop.

    Tables missing from `output_dir` are built first; existing ones are left unchanged. Orphans
    are written out and logged as warnings, but don't fail the run.
    """
    mart_dir = resolve_output_dir(spark, output_dir)
    tables = {table for table, _ in FOREIGN_KEYS_BY_TABLE.values()} | set(
        DIMENSIONS_BY_KEY.values()
    )
    missing = [table for table in tables if not table.exists(spark, mart_dir)]
    if missing:
        _build_tables(spark, data_dir, mart_dir, missing)

    fk_profile = materialize(profile_foreign_keys(spark, mart_dir))
    is_orphan = F.col("is_orphan")
    MART_ORPHANS.write(fk_profile.where(is_orphan), mart_dir)
    counts = fk_profile.groupBy(*_REPORT_KEY).agg(
        total("row_count").alias("row_count"),
        total("row_count", where=F.col("value").isNull()).alias("null_rows"),
        total("row_count", where=is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )
    foreign_keys = [
        (name, fk)
        for name, (_, fks) in FOREIGN_KEYS_BY_TABLE.items()
        for fk in fks.split()
    ]
    report = create_literal_df(
        spark, foreign_keys, "table_name string, column_name string"
    )
    report = lookup(report, counts, _REPORT_KEY, dict.fromkeys(counts.columns[2:], 0))
    report = report.withColumn("intact", F.col("orphan_rows") == 0)
    violations = report.where(~F.col("intact"))
    warn_each(violations, "{table_name}.{column_name} has {orphan_rows} orphan rows")
    return report


def _build_tables(
    spark: SparkSession, data_dir: str, mart_dir: str, tables: list[MartTable]
) -> None:
    """Build `tables` and move them into the mart, discarding any other output of their jobs."""
    jobs = {_BUILDERS.get(table, dimension_mart_build) for table in tables}
    with draft_folder(spark, mart_dir) as staging_dir:
        run_concurrently(
            spark, *(partial(job, spark, data_dir, staging_dir) for job in jobs)
        )
        for table in tables:
            SharedPath(spark, staging_dir, table.name).move_to(
                SharedPath(spark, mart_dir, table.name)
            )
