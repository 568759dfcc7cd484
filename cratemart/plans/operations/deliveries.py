"""Match invoices to the trips that delivered them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.numbers import cents_to_pesos
from cratemart.operators.dedupe import Rows, get_earliest_records, with_copies
from cratemart.operators.lookup import lookup
from cratemart.plans.staging.feeds import stage_trips, stage_valid_sales
from cratemart.sources.raw import RawTables
from cratemart.sources.sink import MartTable

INVOICE_DELIVERIES = MartTable(
    "invoice_deliveries",
    """
    invoice_id bigint, sale_date date, seller_id bigint, depot_id bigint, route_id bigint,
    net decimal(18,2), trip_id bigint, vehicle_id bigint, driver_id bigint, days_to_deliver int,
    match_status string
    """,
)

MAX_DELIVERY_DAYS = 3


def match_deliveries(sales: Rows, trips: Rows) -> DataFrame:
    """Match each invoice to the first trip on its route within `MAX_DELIVERY_DAYS` of the sale.

    An invoice takes its date, seller, depot and route from its earliest line. Candidate trips are
    reduced to one per route and sale date, so the match is an equi-join instead of a range join.
    """
    first_sale = F.min(
        F.struct("sale_date", "line_id", "seller_id", "depot_id", "route_id")
    )
    line_cols = (
        "invoice_id",
        "line_id",
        "sale_date",
        "seller_id",
        "depot_id",
        "route_id",
    )
    invoices = (
        sales.select(*line_cols, "net_cents")
        .groupBy("invoice_id")
        .agg(
            first_sale.alias("first_sale"),
            cents_to_pesos(F.sum("net_cents")).alias("net"),
        )
        .select("invoice_id", "first_sale.*", "net")
    )
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(MAX_DELIVERY_DAYS)))
    candidate_trips = (
        with_copies(trips)
        .withColumn("days_to_deliver", day_offsets)
        .select(
            "route_id",
            F.date_sub("trip_date", "days_to_deliver").alias("sale_date"),
            F.struct("days_to_deliver", "trip_id", "vehicle_id", "driver_id").alias(
                "trip"
            ),
        )
    )
    join_keys = ["route_id", "sale_date"]
    status = (
        F.when(F.col("route_id").isNull(), "no_route")
        .when(F.col("trip").isNull(), "no_trip")
        .otherwise("matched")
    )
    matched = lookup(
        invoices, get_earliest_records(candidate_trips, join_keys, "trip"), join_keys
    )
    return matched.select("*", "trip.*", status.alias("match_status"))


def invoice_delivery_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each invoice with its seller, depot, route and matched delivery trip."""
    raw = RawTables(spark, data_dir)
    deliveries = match_deliveries(
        stage_valid_sales(raw.invoice_lines), stage_trips(raw.trips)
    )
    return INVOICE_DELIVERIES.publish(deliveries, output_dir)
