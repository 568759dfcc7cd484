"""Weekly schedule, distance and travel time for the planned routes, based on demand."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratemart.functions.dates import in_years, iso_weekday
from cratemart.functions.text import recode, zero_pad
from cratemart.operators.dedupe import Rows, with_copies
from cratemart.operators.lookup import lookup
from cratemart.plans.dimensions.routes import build_routes_from_raw
from cratemart.plans.dimensions.sellers import job_profiles, sales_staff
from cratemart.plans.dimensions.sites import build_depots_from_raw
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.plans.staging.masters import with_outlet
from cratemart.policy import CLOSING_DAY, UNKNOWN
from cratemart.sources.raw import RawTables
from cratemart.sources.scratch import materialize
from cratemart.sources.sink import MartTable

ROUTE_SCHEDULE = MartTable(
    "route_schedule",
    """
    route_code string, route_name string, depot_id bigint, depot_name string, seller_id bigint,
    seller_type string, weekly_stops double, frequency string, operating_days string,
    weekly_visits int, weekly_km double, weekly_hours double
    """,
)

# Frequency labels keyed by runs per week, and weekday initials starting on Monday.
FREQUENCIES = {0: "Sin demanda", 1: "Semanal", 3: "Interdiaria", 6: "Diaria"}
WEEKDAYS = "LMXJVSD"

STOPS_PER_RUN = 25
WEEKS_PER_YEAR = 52


def compute_province_demand(sales: Rows, outlets: DataFrame, year: int) -> DataFrame:
    """Count each province's `stops` for the year and rank its `weekdays` by stop count.

    A stop is a distinct outlet and sale date. All seven weekdays are listed, busiest first, with
    ties going to the earlier day.
    """
    year_sales = with_copies(sales).where(in_years("sale_date", year))
    stops = with_outlet(
        year_sales.select("outlet_id", "sale_date").distinct(), outlets, "province_id"
    )
    stops_by_day = {
        day: F.count_if(iso_weekday("sale_date") == day) for day in range(1, 8)
    }
    ranking = (
        F.struct(-count, F.lit(day).alias("day")) for day, count in stops_by_day.items()
    )
    return stops.groupBy("province_id").agg(
        F.count("*").alias("stops"),
        F.sort_array(F.array(*ranking))["day"].alias("weekdays"),
    )


def schedule_routes(
    routes: DataFrame, demand: DataFrame, stops_per_run: int = STOPS_PER_RUN
) -> DataFrame:
    """Assign operating days to each route and compute its weekly round-trip distance and time.

    A province's stops are split evenly across its routes. Each route gets the lowest frequency
    that covers its share (the highest if none does) and runs on the province's busiest weekdays.
    """
    route_counts = routes.groupBy("province_id").agg(F.count("*").alias("routes"))
    route_demand = route_counts.join(demand, "province_id").withColumn(
        "weekly_stops", F.col("stops") / F.col("routes") / WEEKS_PER_YEAR
    )
    feasible_runs = (
        F.when(F.col("weekly_stops") <= runs * stops_per_run, runs)
        for runs in FREQUENCIES
    )
    visits = F.col("weekly_visits")
    days = F.sort_array(F.slice("weekdays", 1, visits))
    initials = F.transform(days, lambda day: F.substr(F.lit(WEEKDAYS), day, F.lit(1)))
    return (
        lookup(routes, route_demand, "province_id", {"weekly_stops": 0.0})
        .withColumn(
            "weekly_visits", F.coalesce(*feasible_runs, F.lit(max(FREQUENCIES)))
        )
        .withColumns(
            {
                "frequency": recode(visits, FREQUENCIES),
                "operating_days": F.array_join(initials, "-"),
                "weekly_km": F.round(
                    2 * visits * F.col("distance_km").cast("double"), 2
                ),
                "weekly_hours": F.round(
                    2 * visits * F.col("travel_hours").cast("double"), 2
                ),
            }
        )
    )


def _route_name() -> Column:
    """Build a name from region prefix, route number and province, e.g. Ruta ORV-0042-Salinas."""
    region = F.upper(F.left(F.coalesce("region", F.lit(UNKNOWN)), F.lit(3)))
    number = zero_pad(F.substring_index("route_code", "-", -1).cast("bigint"), 4)
    return F.concat(F.lit("Ruta "), F.concat_ws("-", region, number, "province_name"))


def route_schedule(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = CLOSING_DAY.year,
    stops_per_run: int = STOPS_PER_RUN,
) -> DataFrame:
    """Publish each planned route's frequency and operating days, based on demand in `year`."""
    raw = RawTables(spark, data_dir)
    demand = compute_province_demand(
        stage_valid_sales(raw.invoice_lines), raw.outlets, year
    )
    routes = schedule_routes(
        materialize(build_routes_from_raw(raw)), demand, stops_per_run
    )
    staff = sales_staff(raw.employees, raw.master_lists)
    profiles = job_profiles(raw.master_lists)
    sellers = staff.join(profiles, "job_id").select("seller_id", "seller_type")
    depots = build_depots_from_raw(raw).select("depot_id", "depot_name", "region")
    enriched = lookup(lookup(routes, depots, "depot_id"), sellers, "seller_id")
    return ROUTE_SCHEDULE.publish(
        enriched.withColumn("route_name", _route_name()), output_dir
    )
