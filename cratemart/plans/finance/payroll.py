"""Monthly payroll fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import month_start
from cratemart.functions.numbers import zero_if_null
from cratemart.operators.dedupe import Rows
from cratemart.operators.lookup import lookup
from cratemart.plans.staging.feeds import stage_office_records
from cratemart.plans.staging.masters import get_job_titles
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable

FACT_PAYROLL = MartTable(
    "fact_payroll",
    """
    employee_id bigint, month_start date, department string, slip_count bigint,
    gross_pay decimal(18,2), deductions decimal(18,2), net_pay decimal(18,2), hours_worked bigint
    """,
)


def get_latest_payslips(payslips: Rows) -> DataFrame:
    """Return the latest payslip per employee and month, which supersedes all earlier ones."""
    columns = {
        "depot_id": F.col("depot_id"),
        "gross_pay": zero_if_null("base")
        + zero_if_null("commission")
        + zero_if_null("bonus"),
        "deductions": zero_if_null("deductions"),
        "hours_worked": zero_if_null("hours").cast("bigint") + zero_if_null("overtime"),
    }
    valid_payslips = payslips.where(F.col("employee_id").isNotNull()).select(
        "record_id",
        "employee_id",
        month_start("record_date"),
        *(column.alias(name) for name, column in columns.items()),
    )
    return valid_payslips.groupBy("employee_id", "month_start").agg(
        F.max("record_id").alias("record_id"),
        F.count("*").alias("slip_count"),
        *(F.max_by(name, "record_id").alias(name) for name in columns),
    )


def build_payroll(
    payslips: Rows, employees: DataFrame, master_lists: DataFrame
) -> DataFrame:
    """Add net pay and department to the latest payslips, keeping those of unmatched employees."""
    employee_jobs = employees.select("employee_id", "job_id")
    with_job = lookup(get_latest_payslips(payslips), employee_jobs, "employee_id")
    with_department = lookup(with_job, get_job_titles(master_lists), "job_id")
    return with_department.withColumn(
        "net_pay", F.col("gross_pay") - F.col("deductions")
    )


def fact_payroll(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each employee's gross and net pay per month."""
    raw = RawTables(spark, data_dir)
    payslips = stage_office_records(raw.office_records, "payslip")
    payroll = build_payroll(payslips, raw.employees, raw.master_lists)
    return FACT_PAYROLL.publish(payroll, output_dir)
