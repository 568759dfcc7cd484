"""Operational incidents and their costs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import date_key
from cratemart.functions.numbers import money_total, total
from cratemart.functions.text import recode
from cratemart.operators.dedupe import Rows
from cratemart.plans.staging.feeds import stage_office_records
from cratemart.policy import UNKNOWN
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable

FACT_INCIDENTS = MartTable(
    "fact_incidents",
    """
    record_id bigint, incident_date date, time_id int, depot_id bigint, area string,
    incident_type string, severity string, cost decimal(18,2), hours double, description string
    """,
)

# Maps manually entered severities (trimmed and lowercased) to standard levels.
SEVERITY_LEVELS = {
    "bajo": "low",
    "medio": "medium",
    "alto": "high",
    "crítico": "critical",
}
OTHER_SEVERITY = "other"


def _normalise_severity() -> Column:
    return recode(F.lower(F.trim("severity")), SEVERITY_LEVELS, OTHER_SEVERITY).alias(
        "severity"
    )


def _area_or_unknown() -> Column:
    return F.coalesce("area", F.lit(UNKNOWN)).alias("area")


def build_incidents(incidents: Rows) -> DataFrame:
    """Build the incident fact rows, normalising free-text severity to one of five levels."""
    return incidents.select(
        "record_id",
        F.col("record_date").alias("incident_date"),
        date_key("record_date").alias("time_id"),
        "depot_id",
        _area_or_unknown(),
        "incident_type",
        _normalise_severity(),
        "cost",
        "hours",
        "description",
    )


def summarise_incidents(incidents: Rows) -> DataFrame:
    """Aggregate incident counts by severity, costs and lost hours per year and area."""
    severity = F.col("severity")
    levels = (*SEVERITY_LEVELS.values(), OTHER_SEVERITY)
    year = F.year("record_date").alias("year_no")
    return (
        incidents.select(
            year, _area_or_unknown(), _normalise_severity(), "cost", "hours"
        )
        .groupBy("year_no", "area")
        .agg(
            F.count("*").alias("incident_count"),
            *(
                F.count_if(severity == level).alias(f"{level}_count")
                for level in levels
            ),
            money_total("cost").alias("total_cost"),
            money_total("cost", where=severity == "critical").alias("critical_cost"),
            total("hours").alias("total_hours"),
        )
    )


def fact_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the incident fact table with cost, lost hours and normalised severity."""
    incidents = stage_office_records(
        RawTables(spark, data_dir).office_records, "incident"
    )
    return FACT_INCIDENTS.publish(build_incidents(incidents), output_dir)


def incident_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise incidents by year, area and severity, with their cost and lost hours."""
    return summarise_incidents(
        stage_office_records(RawTables(spark, data_dir).office_records, "incident")
    )
