"""Fact table of logged customer visits and calls, with their outcomes."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratemart.functions.text import normalize_label, recode
from cratemart.operators.dedupe import Feed, Rows, with_copies
from cratemart.operators.lookup import lookup
from cratemart.plans.staging.feeds import get_current_invoices
from cratemart.plans.staging.masters import with_outlet
from cratemart.policy import CLOSING_DAY, VOIDED
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import YEAR_PARTITIONS, MartTable

FACT_INTERACTIONS = MartTable(
    "fact_interactions",
    """
    contact_id bigint, contacted_at timestamp_ntz, interaction_date date, outlet_id bigint,
    province_id bigint, employee_id bigint, depot_id bigint, contact string, outcome string,
    invoiced boolean, follow_up_on date, next_contact_on date, follow_up string
    """,
    folders=YEAR_PARTITIONS,
    dated_by="interaction_date",
)

# Label mappings for the contact log. Unmapped labels become 'other' and blank ones 'unknown'.
CONTACT_TYPE_MAP = {"VISITA": "visit", "LLAMADA": "call"}
OUTCOME_MAP = {
    "PEDIDO": "order",
    "COBRO": "collection",
    "SIN PEDIDO": "no_order",
    "NO ATENDIÓ": "not_reached",
    "RECLAMO": "complaint",
}


def build_interactions(
    contacts: Rows,
    invoice_headers: DataFrame,
    outlets: DataFrame,
    employees: DataFrame,
    today: date = CLOSING_DAY,
) -> DataFrame:
    """Build one row per contact up to `today`, with the outlet's province and employee's depot.

    `invoiced` is true if the outlet has a non-voided invoice created that day. A scheduled
    follow-up is 'kept' or 'late' based on the outlet's next contact date, or 'open' or 'overdue'
    if there is no later contact. Follow-up dates on or before the contact date are ignored.
    """
    interaction_date = F.col("contacted_at").cast("date").alias("interaction_date")
    join_keys = ["outlet_id", "interaction_date"]
    contacts = contacts.where(interaction_date <= today)

    # Deduplicate to one row per outlet and day, so large accounts can't skew the window.
    contact_days = (
        with_copies(contacts).select("outlet_id", interaction_date).dropna().distinct()
    )
    next_date = F.lead("interaction_date").over(
        Window.partitionBy("outlet_id").orderBy(join_keys[1])
    )
    contact_days = with_outlet(
        contact_days.withColumn("next_contact_on", next_date), outlets, "province_id"
    )
    invoices = get_current_invoices(
        invoice_headers, "outlet_id", "created_on", "status"
    )
    invoice_days = (
        invoices.where(F.col("status") != VOIDED)
        .select("outlet_id", "created_on")
        .distinct()
    )
    contact_days = lookup(
        contact_days,
        invoice_days.toDF(*join_keys).withColumn("invoiced", F.lit(True)),
        join_keys,
    )

    df = contacts.select(
        "contact_id",
        "contacted_at",
        interaction_date,
        "outlet_id",
        "employee_id",
        _map_labels("kind", CONTACT_TYPE_MAP).alias("contact"),
        _map_labels("outcome", OUTCOME_MAP).alias("outcome"),
        F.when(F.col("follow_up_on") > interaction_date, F.col("follow_up_on")).alias(
            "follow_up_on"
        ),
    )
    follow_up_on = F.col("follow_up_on")
    next_contact_on = F.col("next_contact_on")
    follow_up_status = (
        F.when(next_contact_on <= follow_up_on, "kept")
        .when(next_contact_on > follow_up_on, "late")
        .when(follow_up_on < today, "overdue")
        .when(follow_up_on >= today, "open")
    )
    df = lookup(df, contact_days, join_keys, {"invoiced": False}).withColumn(
        "follow_up", follow_up_status
    )
    return lookup(df, employees.select("employee_id", "depot_id"), "employee_id")


def _map_labels(column: str, mapping: dict[str, str]) -> Column:
    label = normalize_label(column)
    return F.when(label.isNull(), "unknown").otherwise(recode(label, mapping, "other"))


def outlet_interaction_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = CLOSING_DAY,
) -> DataFrame:
    """Publish the fact table of visits and calls, with their outcomes and follow-up status."""
    raw = RawTables(spark, data_dir)
    contacts = Feed(raw.outlet_contacts, "contact_id")
    facts = build_interactions(
        contacts, raw.invoice_headers, raw.outlets, raw.employees, today
    )
    return FACT_INTERACTIONS.publish(facts, output_dir)
