"""Tests for dimensions with random columns: fixed values match SQL and sampled values are valid."""

import math
from collections import Counter
from datetime import date, timedelta

import pytest

from cratemart.catalog import JOBS
from cratemart.operators.checks import DataError
from cratemart.plans.dimensions.calendar import build_calendar, dim_calendar
from cratemart.plans.dimensions.fleet import dim_vehicle
from cratemart.plans.dimensions.geography import dim_geography
from cratemart.plans.dimensions.outlet import dim_outlet
from cratemart.plans.dimensions.product import dim_product
from cratemart.plans.dimensions.routes import dim_route
from cratemart.plans.dimensions.sellers import dim_seller
from cratemart.plans.dimensions.sites import dim_depot
from cratemart.plans.dimensions.workforce import dim_employee, dim_job
from cratemart.sources.raw import RawTables
from tests.support import assert_matches_sql, query_rows, collect_sorted_rows


@pytest.fixture(params=["sf0.01", "messy", "no_masters", "empty"])
def folder(request, datasets):
    if request.param == "messy":
        request.getfixturevalue("as_if_large")
    return datasets[request.param]


def test_dim_geography(spark, folder):
    geography_df = dim_geography(spark, folder)
    assert_matches_sql(
        geography_df,
        folder,
        """
        SELECT province_id, printf('DO-%02d', row_number() OVER (ORDER BY province_id))
                   AS province_code,
               name, region, population,
               ((20 * population::BIGINT + area_km2) // nullif(2 * area_km2, 0) / 10)::FLOAT
                   AS density,
               latitude::FLOAT AS latitude, longitude::FLOAT AS longitude,
               (weight / nullif(sum(weight) OVER (), 0))::FLOAT AS weight_share, true AS active
        FROM provinces
        """,
    )
    income = query_rows(
        folder,
        """
        SELECT parent, name, weight FROM master_lists WHERE list_name = 'income' ORDER BY entry_id
        """,
    )

    def levels(region):
        return {
            name
            for parent, name, w in income
            if region and parent == region and (w or 0) > 0
        }

    for province in geography_df.collect():
        assert province.income_level in (
            levels(province.region) or levels(income[0][0]) or {None}
        )


def test_dim_outlet(spark, folder):
    outlets_df = dim_outlet(spark, folder)
    assert_matches_sql(
        outlets_df,
        folder,
        """
        SELECT outlet_id,
               printf('CLI-%06d', row_number() OVER (ORDER BY signup_date NULLS LAST, outlet_id))
                   AS outlet_code,
               o.name, p.province_id, entry_id AS channel_id,
               (typed IN ('A', 'B', 'C+', 'C-', 'D', 'E')) IS NOT TRUE AS segment_defaulted,
               if(segment_defaulted, 'E', typed) AS segment,
               signup_date, year(signup_date)::SMALLINT AS created_year, active,
               o.latitude::FLOAT AS latitude, o.longitude::FLOAT AS longitude
        FROM (SELECT *, upper(trim(segment, ' ')) AS typed FROM outlets) o
        LEFT JOIN provinces p USING (province_id)
        LEFT JOIN master_lists ON list_name = 'channel' AND entry_id = o.channel_id
        """,
    )
    for outlet in outlets_df.collect():
        valid_clusters = {1, 2} if outlet.segment in ("A", "B") else {3, 4}
        assert outlet.cluster_id in (
            {4} if outlet.segment_defaulted else valid_clusters
        )


def test_dim_employee(spark, folder):
    employees_df = dim_employee(spark, folder)
    depot_source_sql = """
        SELECT e.*, region,
               CASE WHEN depot_id IN (SELECT depot_id FROM depots) THEN 'given'
                    WHEN region IN (SELECT region FROM dim_depot) THEN 'region'
                    ELSE 'principal' END AS depot_source
        FROM employees e LEFT JOIN provinces USING (province_id)
    """
    assert_matches_sql(
        employees_df,
        folder,
        f"""
        SELECT employee_id,
               printf('EMP-%05d', row_number() OVER (ORDER BY employee_id)) AS employee_code,
               full_name, name AS title, parent AS department, salary, status,
               floor((DATE '2025-12-31' - hire_date) / 365)::INT AS experience_years, depot_source
        FROM ({depot_source_sql}) LEFT JOIN master_lists ON list_name = 'job' AND entry_id = job_id
        """,
        uses=["dim_depot"],
    )
    valid_pairs = query_rows(
        folder,
        f"""
        SELECT employee_id, d.depot_id FROM ({depot_source_sql}) e LEFT JOIN dim_depot d
        ON CASE depot_source WHEN 'given' THEN d.depot_id = e.depot_id
                             WHEN 'region' THEN d.region = e.region
                             ELSE d.plant_id IS NOT NULL END
        """,
        uses=["dim_depot"],
    )
    assert set(
        collect_sorted_rows(employees_df.select("employee_id", "depot_id"))
    ) <= set(valid_pairs)


def test_dim_seller(spark, folder):
    sellers_df = dim_seller(spark, folder)
    managers_sql = "FROM sales_staff WHERE regexp_matches(title, 'Gerente|Supervisor')"
    assert_matches_sql(
        sellers_df,
        folder,
        f"""
        SELECT employee_id AS seller_id, full_name, depot_id, seller_type, focus, monthly_target,
               commission_rate, daily_visits, is_manager,
               (NOT is_manager AND depot_id IN (SELECT depot_id {managers_sql})) IS TRUE AS has_manager
        FROM sales_staff JOIN job_profiles USING (job_id)
        """,
        uses=["sales_staff", "job_profiles"],
    )
    valid_pairs = query_rows(
        folder, f"SELECT depot_id, employee_id {managers_sql}", uses=["sales_staff"]
    )
    for seller in sellers_df.collect():
        assert seller.has_manager == (seller.manager_id is not None)
        assert (
            not seller.has_manager
            or (seller.depot_id, seller.manager_id) in valid_pairs
        )


def _chord_km(a, b):
    """Compute great-circle distance from chord length, to cross-check the library's formula."""

    def to_unit_vector(latitude, longitude):
        lat = math.radians(latitude)
        lon = math.radians(longitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return 2 * 6371 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)


def test_dim_route(spark, folder):
    def build_lookup(sql):
        views = ["route_capacity", "dim_depot", "sales_staff"]
        return {key: values for key, *values in query_rows(folder, sql, views)}

    capacity = build_lookup(
        "SELECT depot_id, routes, province_ids FROM route_capacity ORDER BY 1"
    )
    depots = build_lookup("SELECT depot_id, region, latitude, longitude FROM dim_depot")
    provinces = build_lookup(
        "SELECT province_id, name, latitude, longitude FROM provinces"
    )
    vehicles = build_lookup(
        "SELECT vehicle_id, depot_id, model FROM vehicles WHERE status = 'Operativo'"
    )
    sellers = build_lookup("SELECT employee_id, depot_id, full_name FROM sales_staff")

    routes = sorted(dim_route(spark, folder).collect())
    slots = [
        (depot, n + 1) for depot, (count, _) in capacity.items() for n in range(count)
    ]
    assert [(route.depot_id, route.slot) for route in routes] == slots
    for route_number, route in enumerate(routes, start=1):
        assert route.route_code == f"RUT-{route_number:05d}"
        assert vehicles[route.vehicle_id] == [route.depot_id, route.vehicle_model]
        assert sellers[route.seller_id] == [route.depot_id, route.seller_name]
        assert route.province_id in (capacity[route.depot_id][1] or provinces)
        region, *origin = depots[route.depot_id]
        name, *destination = provinces[route.province_id]
        assert route.province_name == name
        travel_metrics = (route.distance_km, route.road_type, route.travel_hours)
        if None in destination:
            assert travel_metrics == (None, None, None)
            continue
        km = max(5, 1.45 * _chord_km(origin, destination))
        road_rules = [
            (km < 25 and region in ("Orvelia", "Tesmara"), "Urbana Densa", 20),
            (km < 50, "Urbana Estándar", 30),
            (km < 150, "Interurbana Regular", 50),
            (True, "Autopista", 70),
        ]
        road, speed = next(
            (road, speed) for matches, road, speed in road_rules if matches
        )
        assert travel_metrics == pytest.approx((km, road, km / speed), abs=0.008)
    fallback_provinces = {
        route.province_id for route in routes if depots[route.depot_id][0] is None
    }
    assert len(fallback_provinces) <= 3


@pytest.mark.parametrize(
    "name", ["dim_geography", "dim_outlet", "dim_employee", "dim_seller", "dim_route"]
)
def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, datasets, request, name
):
    expected = collect_sorted_rows(JOBS[name](spark, datasets["sf0.01"]))
    request.getfixturevalue("as_if_large")
    assert collect_sorted_rows(JOBS[name](spark, datasets["reshuffled"])) == expected


def test_unassigned_employees_are_distributed_evenly_across_regional_depots(
    spark, data_dir
):
    input_dir = data_dir(
        provinces=[{"province_id": 1, "name": "Norte", "region": "Sierra"}],
        depots=[{"depot_id": n, "province_name": "Norte"} for n in (1, 2, 3)],
        employees=[{"employee_id": 3 * n, "province_id": 1} for n in range(900)],
    )
    headcount_by_depot = Counter(
        row.depot_id for row in dim_employee(spark, input_dir).collect()
    )
    assert headcount_by_depot == pytest.approx({1: 300, 2: 300, 3: 300}, abs=60)


def test_adjacent_holiday_factors_multiply_only_on_non_holidays(spark, data_dir):
    holidays = [
        {
            "entry_id": n,
            "list_name": "holiday",
            "name": "Fiesta",
            "holiday_date": date(2024, 3, n),
        }
        for n in (2, 3, 5)
    ]
    calendar_df = dim_calendar(spark, data_dir(master_lists=holidays))
    factors = dict(calendar_df.select("calendar_date", "holiday_factor").collect())
    week_factors = [factors[date(2024, 3, 1) + timedelta(n)] for n in range(7)]
    assert week_factors == pytest.approx([1.1, 0.6, 0.6, 0.99, 0.6, 0.9, 1.0])
    assert len(factors) == 1826


@pytest.mark.parametrize(("weekend_start", "weekend"), [(5, [5, 6, 7]), (6, [6, 7])])
def test_weekend_start_is_configurable(spark, data_dir, weekend_start, weekend):
    master_lists_df = RawTables(spark, data_dir()).master_lists
    week_df = build_calendar(
        master_lists_df, date(2024, 1, 1), date(2024, 1, 7), weekend_start
    )
    assert (
        sorted(day.weekday_no for day in week_df.where("is_weekend").collect())
        == weekend
    )


def test_dim_product_raises_on_duplicate_sku(spark, data_dir):
    with pytest.raises(DataError, match="sku 'A' comes 2 times"):
        dim_product(
            spark, data_dir(products=[{"sku": "A"}, {"sku": "A"}, {"sku": "a"}])
        )


@pytest.mark.parametrize(
    ("job", "warning"),
    [
        (dim_geography, "the weights of the provinces sum to 1.100000"),
        (dim_depot, "depot 4 names no known province"),
        (dim_job, "job 9 (Chofer) was dropped"),
        (dim_vehicle, "vehicles.odometer_km: 1 values are no bigint"),
        (dim_route, "depot 4 is skipped: no_sellers"),
        (dim_route, "depot 4 has no provinces in its region"),
        (dim_outlet, "dim_outlet has no rows"),
        (dim_seller, "dim_seller has no rows"),
    ],
)
def test_master_data_issues_log_warnings(spark, data_dir, caplog, job, warning):
    input_dir = data_dir(
        provinces=[{"province_id": 1, "name": "Norte", "weight": 1.1}],
        depots=[{"depot_id": 4, "province_name": "NORTE"}],
        master_lists=[
            {"entry_id": 9, "list_name": "job", "name": "Chofer", "parent": "Flota"}
        ],
        vehicles=[
            {
                "vehicle_id": 1,
                "depot_id": 4,
                "status": "Operativo",
                "odometer_km": "1,5",
            }
        ],
    )
    job(spark, input_dir)
    assert warning in caplog.text
