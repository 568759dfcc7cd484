"""Department, job and employee dimensions, and planned versus actual headcount."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import whole_years_until
from cratemart.functions.draws import uniform_hash, sample_element
from cratemart.functions.numbers import money, zero_if_null
from cratemart.functions.text import (
    classify,
    contains_any,
    serial_code,
    underscores_to_spaces,
)
from cratemart.operators.checks import warn_each
from cratemart.operators.lookup import lookup
from cratemart.operators.ordering import rank_rows
from cratemart.plans.dimensions.sites import build_depots_from_raw
from cratemart.plans.staging.masters import get_list_entries, entry_code, get_job_titles
from cratemart.policy import ACTIVE, CLOSING_DAY
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable

DIM_DEPARTMENT = MartTable(
    "dim_department",
    """
    department_id bigint, department_code string, department_name string, department_type string,
    org_level string
    """,
)
DIM_JOB = MartTable(
    "dim_job",
    """
    job_id bigint, job_code string, department_id bigint, title string, job_level string,
    salary_min double, salary_max double, salary_mid double, is_commercial boolean
    """,
)
DIM_EMPLOYEE = MartTable(
    "dim_employee",
    """
    employee_id bigint, employee_code string, full_name string, title string, department string,
    salary decimal(12,2), status string, experience_years int, depot_id bigint,
    depot_source string
    """,
)

# Keywords for classifying departments by name and jobs by title. The first matching class is
# used; matching is case- and accent-sensitive.
DEPARTMENT_TYPES = {
    "Operativo": ("Logis", "Planta", "Seguridad", "Servicios"),
    "Comercial": ("Ventas", "Marketing"),
}
ORG_LEVELS = {"Dirección": ("Direccion", "Gerencia")}
JOB_LEVELS = {
    "Gerencial/Directivo": ("Gerente", "Director", "Jefe", "Vicepresidente"),
    "Mando Medio/Especialista": (
        "Coordinador",
        "Supervisor",
        "Especialista",
        "Ingeniero",
        "Analista",
        "Abogado",
        "Contador",
        "KAM",
    ),
}

# Planned headcount is capped for jobs whose title contains one of these keywords.
CAPPED_TITLES = ("Gerente", "Director")
MAX_CAPPED_HEADCOUNT = 2


def build_departments(master_lists: DataFrame) -> DataFrame:
    """Build one row per department, with a display name and keyword-based type and level."""
    return get_list_entries(master_lists, "department").select(
        F.col("entry_id").alias("department_id"),
        entry_code("DEP", 2).alias("department_code"),
        underscores_to_spaces("name").alias("department_name"),
        classify("name", DEPARTMENT_TYPES, "Administrativo").alias("department_type"),
        classify("name", ORG_LEVELS, "Operativo").alias("org_level"),
    )


def _get_jobs_with_department(
    master_lists: DataFrame, departments: DataFrame
) -> DataFrame:
    jobs = get_list_entries(master_lists, "job")
    max_department_id = F.max("department_id").alias("department_id")
    return lookup(
        jobs.withColumn("department_name", underscores_to_spaces("parent")),
        departments.groupBy("department_name").agg(max_department_id),
        "department_name",
    )


def build_jobs(master_lists: DataFrame, departments: DataFrame) -> DataFrame:
    """Build one row per job in a known department, with its level and salary band midpoint."""
    matched_jobs = _get_jobs_with_department(master_lists, departments).dropna(
        subset="department_id"
    )
    salary_min = zero_if_null("salary_min")
    salary_max = zero_if_null("salary_max")
    return matched_jobs.select(
        F.col("entry_id").alias("job_id"),
        entry_code("PUE", 3).alias("job_code"),
        "department_id",
        F.col("name").alias("title"),
        classify("name", JOB_LEVELS, "Operativo/Técnico").alias("job_level"),
        salary_min.alias("salary_min"),
        salary_max.alias("salary_max"),
        ((salary_min + salary_max) / 2).alias("salary_mid"),
        contains_any("parent", DEPARTMENT_TYPES["Comercial"]).alias("is_commercial"),
    )


def check_job_departments(master_lists: DataFrame, departments: DataFrame) -> None:
    """Warn about each job that `build_jobs` drops for having no matching department."""
    warn_each(
        _get_jobs_with_department(master_lists, departments).where(
            F.col("department_id").isNull()
        ),
        "job {entry_id} ({name}) was dropped: there is no department {parent!r}",
    )


def build_employees(
    employees: DataFrame,
    master_lists: DataFrame,
    provinces: DataFrame,
    depots: DataFrame,
    as_of: date = CLOSING_DAY,
) -> DataFrame:
    """Build one row per employee, numbered by id, with job, tenure and a valid depot key.

    Employees without a valid depot are assigned one in their home region, or the principal depot
    if the region has none. `depot_source` records which of the three cases applied.
    """
    depot_keys = depots.select("depot_id", F.col("depot_id").alias("given_depot"))
    depots_by_region = depots.groupBy("region").agg(
        F.sort_array(F.collect_list("depot_id")).alias("region_depots")
    )
    enriched = lookup(
        rank_rows(employees, ["employee_id"]), get_job_titles(master_lists), "job_id"
    )
    enriched = lookup(
        enriched, provinces.select("province_id", "region"), "province_id"
    )
    enriched = lookup(
        lookup(enriched, depots_by_region, "region"), depot_keys, "depot_id"
    )

    given_depot = F.col("given_depot")
    regional_depot = sample_element(
        uniform_hash("posting", "employee_id"), "region_depots"
    )
    principal_depot = depots.agg(F.min("plant_id")).scalar()
    depot_source = F.when(given_depot.isNotNull(), "given").when(
        regional_depot.isNotNull(), "region"
    )
    return enriched.withColumns(
        {
            "employee_code": serial_code("EMP", "position", 5),
            "experience_years": whole_years_until("hire_date", as_of),
            "depot_id": F.coalesce(given_depot, regional_depot, principal_depot),
            "depot_source": depot_source.otherwise("principal"),
        }
    )


def compare_headcount(master_lists: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute planned and active headcount, vacancies, payroll and out-of-band salaries per job."""
    exceeds_cap = contains_any("name", CAPPED_TITLES) & (
        F.col("headcount") > MAX_CAPPED_HEADCOUNT
    )
    jobs = get_list_entries(master_lists, "job").select(
        F.col("entry_id").alias("job_id"),
        F.col("name").alias("title"),
        F.when(exceeds_cap, MAX_CAPPED_HEADCOUNT)
        .otherwise(F.col("headcount"))
        .alias("planned"),
        "salary_min",
        "salary_max",
    )
    salary = F.col("salary")
    is_outside_band = (salary < F.col("salary_min")) | (salary > F.col("salary_max"))
    staffing = (
        employees.where(F.col("status") == ACTIVE)
        .join(jobs, "job_id")
        .groupBy("job_id")
        .agg(
            F.count("*").alias("staff"),
            F.sum(salary).alias("monthly_payroll"),
            F.count_if(is_outside_band).alias("outside_band"),
        )
    )
    headcount_gap = F.col("planned") - F.col("staff")
    return lookup(jobs, staffing, "job_id", {"staff": 0, "outside_band": 0}).select(
        "job_id",
        "title",
        "planned",
        "staff",
        F.when(headcount_gap < 0, 0).otherwise(headcount_gap).alias("vacancies"),
        money(zero_if_null("monthly_payroll")).alias("monthly_payroll"),
        "outside_band",
    )


def dim_department(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the department dimension with display name, type and level."""
    departments = build_departments(RawTables(spark, data_dir).master_lists)
    return DIM_DEPARTMENT.publish(departments, output_dir)


def dim_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the jobs in known departments with their level, salary band and commercial flag."""
    master_lists = RawTables(spark, data_dir).master_lists
    departments = build_departments(master_lists)
    check_job_departments(master_lists, departments)
    return DIM_JOB.publish(build_jobs(master_lists, departments), output_dir)


def dim_employee(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the employee dimension with job and tenure, assigning a fallback depot where needed."""
    raw = RawTables(spark, data_dir)
    employees = build_employees(
        raw.employees, raw.master_lists, raw.provinces, build_depots_from_raw(raw)
    )
    return DIM_EMPLOYEE.publish(employees, output_dir)


def headcount_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report planned versus actual headcount for each job, along with its monthly payroll."""
    raw = RawTables(spark, data_dir)
    return compare_headcount(raw.master_lists, raw.employees)
