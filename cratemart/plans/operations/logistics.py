"""Delivery route performance: success rates, costs, profitability and stockouts."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import date_key, month_start
from cratemart.functions.numbers import (
    to_cents,
    money_total,
    cents_to_pesos,
    safe_divide,
    sum_columns,
    total,
)
from cratemart.operators.dedupe import Rows
from cratemart.operators.lookup import lookup
from cratemart.operators.ordering import rank_rows
from cratemart.plans.staging.feeds import (
    stage_invoice_lines,
    stage_trips,
    stage_valid_sales,
)
from cratemart.plans.staging.masters import with_cost
from cratemart.sources.raw import RawTables
from cratemart.sources.scratch import materialize
from cratemart.sources.sink import YEAR_PARTITIONS, MartTable

FACT_TRIPS = MartTable(
    "fact_trips",
    """
    trip_id bigint, trip_date date, time_id int, route_id bigint, depot_id bigint,
    vehicle_id bigint, driver_id bigint, distance_km double, fuel_gallons double,
    fuel_cost decimal(12,2), hours double, planned int, delivered int, failed int
    """,
    folders=YEAR_PARTITIONS,
    dated_by="trip_date",
)
FACT_LOGISTICS = MartTable(
    "fact_logistics",
    """
    route_id bigint, month_start date, trip_count bigint, planned bigint, delivered bigint,
    failed bigint, success_rate double, bad_stop_trips bigint, km_per_gallon double,
    fuel_cost decimal(18,2), total_hours double
    """,
)

# The top routes that together reach this share of all stockouts are flagged as `vital`.
PARETO_THRESHOLD = Decimal("0.8")


def build_trips(trips: Rows) -> DataFrame:
    """Build the trip fact rows with delivered and failed stops, nulling out invalid values."""
    planned, delivered = (
        F.when(F.col("stops_plausible"), F.col(name))
        for name in ("stops_planned", "stops_done")
    )
    foreign_keys = ("route_id", "depot_id", "vehicle_id", "driver_id")
    metric_cols = ("distance_km", "fuel_gallons")
    return trips.select(
        "trip_id",
        "trip_date",
        date_key("trip_date").alias("time_id"),
        *foreign_keys,
        *(F.when(F.col(name) > 0, F.col(name)).alias(name) for name in metric_cols),
        "fuel_cost",
        "hours",
        planned.alias("planned"),
        delivered.alias("delivered"),
        (planned - delivered).alias("failed"),
    )


def summarise_deliveries(trips: Rows) -> DataFrame:
    """Aggregate stop counts, fuel economy, fuel cost and hours per route and month.

    Trips with invalid stop counts are excluded from the stop metrics and counted separately. Fuel
    economy only includes trips with positive distance and fuel usage.
    """
    has_valid_stops = F.col("stops_plausible")
    is_metered = F.col("fuel_metered")
    planned = total("stops_planned", has_valid_stops)
    delivered = total("stops_done", has_valid_stops)
    km = total("distance_km", is_metered)
    gallons = total("fuel_gallons", is_metered)
    stop_cols = ("stops_planned", "stops_done", "stops_plausible")
    usage_cols = ("distance_km", "fuel_gallons", "fuel_metered", "fuel_cost", "hours")
    return (
        trips.where(F.col("route_id").isNotNull())
        .select("route_id", month_start("trip_date"), *stop_cols, *usage_cols)
        .groupBy("route_id", "month_start")
        .agg(
            F.count("*").alias("trip_count"),
            planned.alias("planned"),
            delivered.alias("delivered"),
            (planned - delivered).alias("failed"),
            safe_divide(delivered, planned).alias("success_rate"),
            F.count_if(~has_valid_stops).alias("bad_stop_trips"),
            safe_divide(km, gallons).alias("km_per_gallon"),
            money_total("fuel_cost").alias("fuel_cost"),
            total("hours").alias("total_hours"),
        )
    )


def compute_cost_to_serve(
    sales: Rows, products: DataFrame, trips: Rows, vehicles: DataFrame
) -> DataFrame:
    """Compute contribution per route and year: net sales less product, fuel and vehicle costs."""
    year = F.year("sale_date").alias("year_no")
    route_sales = (
        with_cost(
            sales.select("route_id", year, "sku", "quantity", "net_cents"), products
        )
        .groupBy("route_id", "year_no")
        .agg(*sum_columns("net_cents", "cost_cents"))
    )
    amounts = route_sales.unionByName(
        _compute_transport_costs(trips, vehicles), allowMissingColumns=True
    )
    margin_after_fuel = F.col("net") - F.col("product_cost") - F.col("fuel_cost")
    return (
        amounts.where(F.col("route_id").isNotNull())
        .groupBy("route_id", "year_no")
        .agg(
            cents_to_pesos(total("net_cents")).alias("net"),
            cents_to_pesos(total("cost_cents")).alias("product_cost"),
            total("trips").alias("trip_count"),
            cents_to_pesos(total("fuel_cents")).alias("fuel_cost"),
            total("vehicle_cost").alias("vehicle_cost"),
        )
        .withColumn(
            "contribution", margin_after_fuel.cast("double") - F.col("vehicle_cost")
        )
    )


def _compute_transport_costs(trips: Rows, vehicles: DataFrame) -> DataFrame:
    """Compute fuel and vehicle costs, splitting each daily rate evenly across that day's trips."""
    vehicle_day_key = ["vehicle_id", "trip_date"]
    daily_trips = materialize(
        trips.select(*vehicle_day_key, "route_id", "fuel_cost")
        .groupBy(*vehicle_day_key, "route_id")
        .agg(
            F.count("*").alias("trips"),
            F.sum(to_cents("fuel_cost")).alias("fuel_cents"),
        )
    )
    rates = (
        daily_trips.groupBy(*vehicle_day_key)
        .agg(F.sum("trips").alias("trips_that_day"))
        .join(vehicles, "vehicle_id")
        .select(
            *vehicle_day_key,
            safe_divide("daily_cost", "trips_that_day").alias("cost_per_trip"),
        )
    )
    return lookup(daily_trips, rates, vehicle_day_key).select(
        "route_id",
        F.year("trip_date").alias("year_no"),
        "trips",
        "fuel_cents",
        (F.col("trips") * F.col("cost_per_trip")).alias("vehicle_cost"),
    )


def rank_routes_by_stockouts(lines: Rows) -> DataFrame:
    """Rank routes by short-shipped lines, descending, and flag the top contributors as `vital`."""
    is_short = (F.col("quantity") >= 0) & (F.col("quantity") < F.col("ordered_qty"))
    units_short = F.when(is_short, F.col("ordered_qty") - F.col("quantity"))
    routes = (
        lines.where(F.col("route_id").isNotNull())
        .select("route_id", units_short.alias("missing"))
        .groupBy("route_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count("missing").alias("stockouts"),
            total("missing").alias("units_short"),
        )
    )
    preceding_stockouts = F.col("running_stockouts") - F.col("stockouts")
    return rank_rows(
        routes, [F.desc("stockouts"), "route_id"], running=["stockouts"]
    ).select(
        *routes.columns,
        F.col("position").alias("route_rank"),
        safe_divide("position", "series_size").alias("route_share"),
        safe_divide("running_stockouts", "total_stockouts").alias("cumulative_share"),
        (preceding_stockouts < F.col("total_stockouts") * PARETO_THRESHOLD).alias(
            "vital"
        ),
    )


def fact_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the trip fact table, one row per trip with its route, vehicle and driver."""
    return FACT_TRIPS.publish(
        build_trips(stage_trips(RawTables(spark, data_dir).trips)), output_dir
    )


def delivery_kpi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish delivery success rate, fuel economy, fuel cost and hours per route and month."""
    trips = stage_trips(RawTables(spark, data_dir).trips)
    return FACT_LOGISTICS.publish(summarise_deliveries(trips), output_dir)


def route_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's yearly sales margin with its fuel and vehicle costs."""
    raw = RawTables(spark, data_dir)
    sales = stage_valid_sales(raw.invoice_lines)
    return compute_cost_to_serve(
        sales, raw.products, stage_trips(raw.trips), raw.vehicles
    )


def stockout_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by stockouts and flag those that account for most of them."""
    return rank_routes_by_stockouts(
        stage_invoice_lines(RawTables(spark, data_dir).invoice_lines)
    )
