"""The sales force: who sells, under which profile, and for which manager."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.draws import uniform_hash
from cratemart.functions.text import classify, contains_any
from cratemart.operators.allocation import assign_uniformly
from cratemart.operators.lookup import enrich
from cratemart.operators.matching import with_best_match
from cratemart.plans.staging.masters import get_list_entries, get_job_titles
from cratemart.policy import ACTIVE
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable

DIM_SELLER = MartTable(
    "dim_seller",
    """
    seller_id bigint, full_name string, depot_id bigint, seller_type string, focus string,
    monthly_target decimal(12,2), commission_rate decimal(5,4), daily_visits int,
    is_manager boolean, manager_id bigint, has_manager boolean
    """,
)

# A job title with one of these in it, in any case, is a sales job.
SALES_TITLES = (
    "Vendedor",
    "Preventista",
    "Ejecutivo Comercial",
    "Cuentas Clave",
    "KAM",
    "Gerente de Territorio",
    "Backoffice_Ventas",
    "Soporte_Comercial",
    "Supervisor de Ventas",
    "Gerente de Ventas",
    "Mercadeo",
    "Merchandiser",
    "Promotor",
)

# A seller with one of these in their title can lead the other sellers of a depot.
MANAGER_TITLES = ("Gerente", "Supervisor")

# The profile of a title that names none: by keyword if possible, else the default.
FALLBACK_PROFILES = {"Vendedor_Preventista": ("Vendedor",)}
DEFAULT_PROFILE = "Promotor/Merchandiser"


def sales_staff(employees: DataFrame, master_lists: DataFrame) -> DataFrame:
    """The active employees in sales jobs, with the depot and home province on their file."""
    jobs = get_job_titles(master_lists).where(
        contains_any("title", SALES_TITLES, ignore_case=True)
    )
    return (
        employees.where(F.col("status") == ACTIVE)
        .join(jobs, "job_id")
        .withColumnRenamed("employee_id", "seller_id")
        .select("seller_id", "full_name", "depot_id", "province_id", "job_id", "title")
    )


def job_profiles(master_lists: DataFrame) -> DataFrame:
    """The sales profile that fits each job's title best, with its target, commission and visits."""
    profiles = get_list_entries(master_lists, "profile").select(
        "entry_id",
        F.col("name").alias("seller_type"),
        F.col("parent").alias("focus"),
        "monthly_target",
        F.col("rate").alias("commission_rate"),
        F.when(F.col("flag"), 0).otherwise(F.col("visits")).alias("daily_visits"),
        F.col("flag").alias("is_manager"),
    )
    matched = with_best_match(
        get_job_titles(master_lists), "title", profiles, "seller_type", "entry_id"
    )
    fallback = classify("title", FALLBACK_PROFILES, DEFAULT_PROFILE)
    return enrich(
        matched.select(
            "job_id", F.coalesce("seller_type", fallback).alias("seller_type")
        ),
        profiles,
        "seller_type",
        on_duplicate="first",
        first_by="entry_id",
        defaults={"is_manager": False},
    ).drop("entry_id")


def build_sellers(employees: DataFrame, master_lists: DataFrame) -> DataFrame:
    """One row per seller. Those who aren't managers are spread over their depot's leaders."""
    staff = sales_staff(employees, master_lists)
    leaders = staff.where(contains_any("title", MANAGER_TITLES)).select(
        "depot_id", F.col("seller_id").alias("leader_id")
    )
    sellers = staff.join(job_profiles(master_lists), "job_id")
    led = assign_uniformly(
        sellers, leaders, "depot_id", "leader_id", uniform_hash("manager", "seller_id")
    )
    manager = F.when(~F.col("is_manager"), F.col("leader_id"))
    return led.withColumns({"manager_id": manager, "has_manager": manager.isNotNull()})


def dim_seller(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the active sales staff with their profile's targets and a manager at their depot."""
    raw = RawTables(spark, data_dir)
    return DIM_SELLER.publish(
        build_sellers(raw.employees, raw.master_lists), output_dir
    )
