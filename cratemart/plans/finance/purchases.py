"""Raw-material purchases, suppliers and accounts payable."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import date_key, days_until
from cratemart.functions.numbers import money, money_total, safe_divide
from cratemart.functions.text import serial_code
from cratemart.operators.dedupe import Rows
from cratemart.operators.ordering import rank_rows
from cratemart.plans.staging.feeds import stage_office_records
from cratemart.policy import ACTIVE, CLOSING_DAY
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable

FACT_PURCHASES = MartTable(
    "fact_purchases",
    """
    record_id bigint, order_code string, order_date date, time_id int, supplier_id bigint,
    depot_id bigint, material string, kg double, cost decimal(18,2), cost_per_kg double,
    is_credit_note boolean, due_on date
    """,
)
DIM_SUPPLIER = MartTable(
    "dim_supplier",
    """
    supplier_id bigint, supplier_code string, main_material string, first_order date,
    last_order date, terms_days int, order_count bigint, spend decimal(18,2), status string
    """,
)

# Suppliers with no orders for more than this many days are marked inactive.
DORMANT_AFTER_DAYS = 365


def _due_date() -> Column:
    """Return the due date, treating null or negative payment terms as due on the order date."""
    return F.date_add("record_date", F.greatest("terms_days", F.lit(0)))


def _has_cost_and_weight() -> Column:
    return (F.col("cost") > 0) & (F.col("kg") > 0)


def build_purchases(purchases: Rows) -> DataFrame:
    """Return every purchase order and credit note with its cost per kilogram and due date."""
    return purchases.select(
        "record_id",
        F.col("record_date").alias("order_date"),
        "supplier_id",
        "depot_id",
        "material",
        "kg",
        "cost",
        _due_date().alias("due_on"),
    ).withColumns(
        {
            "order_code": serial_code("OC", "record_id", 8),
            "time_id": date_key("order_date"),
            "cost_per_kg": F.when(_has_cost_and_weight(), safe_divide("cost", "kg")),
            "is_credit_note": (F.col("cost") < 0).eqNullSafe(True),
        }
    )


def build_suppliers(purchases: Rows, as_of: date = CLOSING_DAY) -> DataFrame:
    """Derive the supplier dimension from orders up to `as_of`, as there is no supplier master.

    Suppliers are numbered by first order date. The main material is the one with the highest
    spend, and payment terms come from the latest order with valid terms.
    """
    orders = purchases.where(
        F.col("supplier_id").isNotNull() & (F.col("record_date") <= as_of)
    )
    valid_terms = F.when(
        F.col("terms_days") >= 0, F.struct("record_date", "record_id", "terms_days")
    )
    by_material = (
        orders.select(
            "record_id", "record_date", "supplier_id", "material", "cost", "terms_days"
        )
        .groupBy("supplier_id", "material")
        .agg(
            F.min("record_date").alias("first_order"),
            F.max("record_date").alias("last_order"),
            F.max(valid_terms).alias("terms"),
            F.count("*").alias("order_count"),
            money_total("cost").alias("spend"),
        )
    )
    spend_sort_key = F.when(
        F.col("material").isNotNull(), F.struct(-F.col("spend"), "material")
    )
    suppliers = by_material.groupBy("supplier_id").agg(
        F.min(spend_sort_key)["material"].alias("main_material"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        F.max("terms")["terms_days"].alias("terms_days"),
        F.sum("order_count").alias("order_count"),
        F.sum("spend").alias("spend"),
    )
    is_dormant = days_until("last_order", as_of) > DORMANT_AFTER_DAYS
    return rank_rows(suppliers, ["first_order", "supplier_id"]).withColumns(
        {
            "supplier_code": serial_code("PROV", "position", 4),
            "status": F.when(is_dormant, "Inactivo").otherwise(ACTIVE),
        }
    )


def rank_suppliers(purchases: Rows) -> DataFrame:
    """Rank suppliers per material by spend net of credit notes, with cost per kg and share."""
    valid_cost, valid_kg = (
        F.sum(F.when(_has_cost_and_weight(), F.col(c))) for c in ("cost", "kg")
    )
    spend = (
        purchases.select("material", "supplier_id", "cost", "kg")
        .dropna(subset=["material", "supplier_id", "cost"])
        .groupBy("material", "supplier_id")
        .agg(
            F.count("*").alias("order_count"),
            money_total("cost").alias("spend"),
            safe_divide(valid_cost, valid_kg).alias("cost_per_kg"),
        )
    )
    return rank_rows(
        spend, [F.desc("spend")], by=["material"], running=["spend"]
    ).select(
        *spend.columns,
        safe_divide("spend", "total_spend").alias("spend_share"),
        F.col("position").alias("spend_rank"),
    )


def build_payables_schedule(purchases: Rows, as_of: date = CLOSING_DAY) -> DataFrame:
    """Aggregate payables by supplier and due month, with the amount outstanding on `as_of`."""
    is_outstanding = (F.col("record_date") <= as_of) & (F.col("due_on") > as_of)
    return (
        purchases.select(
            "supplier_id", "record_date", "cost", _due_date().alias("due_on")
        )
        .dropna(subset=["supplier_id", "cost"])
        .groupBy("supplier_id", F.trunc("due_on", "month").alias("due_month"))
        .agg(
            F.count("*").alias("order_count"),
            money(F.sum("cost")).alias("amount_due"),
            F.min("due_on").alias("first_due"),
            F.max("due_on").alias("last_due"),
            money_total("cost", where=is_outstanding).alias("open_at_year_end"),
        )
    )


def _read_purchases(spark: SparkSession, data_dir: str) -> Rows:
    return stage_office_records(
        RawTables(spark, data_dir).office_records, "purchase", with_blanks=True
    )


def fact_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw-material purchases fact table, with one row per order."""
    return FACT_PURCHASES.publish(
        build_purchases(_read_purchases(spark, data_dir)), output_dir
    )


def dim_supplier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the supplier dimension from the purchase orders and write it."""
    return DIM_SUPPLIER.publish(
        build_suppliers(_read_purchases(spark, data_dir)), output_dir
    )


def supplier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw material's suppliers with their unit cost and share of spend."""
    return rank_suppliers(_read_purchases(spark, data_dir))


def supplier_payables(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Report the amount due to each supplier per month."""
    return build_payables_schedule(_read_purchases(spark, data_dir), as_of)
