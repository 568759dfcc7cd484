"""Additional keys and attributes of employees, products and vehicles, with monetary totals."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from cratemart.functions.numbers import to_cents, cents_to_pesos, sum_columns, total
from cratemart.operators.dedupe import Rows
from cratemart.operators.lookup import lookup
from cratemart.operators.stack import labelled, union_by_name
from cratemart.plans.dimensions.workforce import build_departments, build_jobs
from cratemart.plans.finance.payroll import get_latest_payslips
from cratemart.plans.staging.feeds import (
    stage_office_records,
    stage_trips,
    stage_valid_sales,
)
from cratemart.session import run_concurrently
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable, resolve_output_dir

EMPLOYEE_ATTRIBUTES = MartTable(
    "employee_attributes",
    "employee_id bigint, job_id bigint, department_id bigint, province_id bigint",
)
PRODUCT_ATTRIBUTES = MartTable(
    "product_attributes",
    "sku string, flavor string, litres double, package string, units_per_case int",
)
VEHICLE_ATTRIBUTES = MartTable(
    "vehicle_attributes",
    "vehicle_id bigint, vehicle_type string, daily_cost decimal(12,2)",
)


def build_employee_attributes(
    employees: DataFrame, jobs: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Resolve each employee's job, department and province keys, setting orphan keys to null."""
    job_keys = jobs.select("job_id", F.col("job_id").alias("job"), "department_id")
    province_keys = provinces.select(
        "province_id", F.col("province_id").alias("province")
    )
    joined = lookup(lookup(employees, job_keys, "job_id"), province_keys, "province_id")
    return joined.withColumns(
        {"job_id": F.col("job"), "province_id": F.col("province")}
    )


def aggregate_by_attribute(dimension: DataFrame, facts: DataFrame) -> DataFrame:
    """Count dimension members and sum their facts' `amount_cents` per attribute and value.

    The first column of `dimension` is the join key, and all others are attributes.
    """
    key_field, *attributes = dimension.schema
    amounts = facts.groupBy(key_field.name).agg(*sum_columns("amount_cents"))
    return (
        lookup(dimension, amounts, key_field.name)
        .unpivot(
            "amount_cents",
            [*map(_cast_to_string, attributes)],
            "column_name",
            "value_text",
        )
        .groupBy("column_name", "value_text")
        .agg(
            F.count("*").alias("member_count"),
            cents_to_pesos(total("amount_cents")).alias("amount"),
        )
    )


def _cast_to_string(attribute: StructField) -> Column:
    value = F.col(attribute.name)
    if attribute.dataType == DoubleType():
        value = value.try_cast("decimal(38,2)")
    return value.cast("string").alias(attribute.name)


def star_attribute_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three attribute tables and return pay, sales and fuel totals by attribute."""
    raw, output_dir = RawTables(spark, data_dir), resolve_output_dir(spark, output_dir)
    jobs = build_jobs(raw.master_lists, build_departments(raw.master_lists))
    payslips = get_latest_payslips(stage_office_records(raw.office_records, "payslip"))
    employees = build_employee_attributes(raw.employees, jobs, raw.provinces)
    table_specs = (
        (EMPLOYEE_ATTRIBUTES, employees, payslips, to_cents("gross_pay")),
        (
            PRODUCT_ATTRIBUTES,
            raw.products,
            stage_valid_sales(raw.invoice_lines),
            F.col("net_cents"),
        ),
        (
            VEHICLE_ATTRIBUTES,
            raw.vehicles,
            stage_trips(raw.trips),
            to_cents("fuel_cost"),
        ),
    )

    def publish_and_aggregate(
        table: MartTable, dimension: DataFrame, facts: Rows, amount: Column
    ) -> DataFrame:
        published = table.publish(dimension, output_dir)
        amounts = facts.select(published.columns[0], amount.alias("amount_cents"))
        return labelled(
            aggregate_by_attribute(published, amounts), table_name=table.name
        )

    return union_by_name(
        run_concurrently(
            spark, *(partial(publish_and_aggregate, *spec) for spec in table_specs)
        )
    )
