"""Tests for the invariants of allocations, plan shares and goal probabilities."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest

from cratemart.catalog import JOBS
from cratemart.plans.dimensions.routes import dim_route
from cratemart.plans.planning.balancing import projection_balancing
from cratemart.plans.planning.goals import goal_probability
from cratemart.plans.planning.schedule import (
    compute_province_demand,
    route_schedule,
    schedule_routes,
)
from cratemart.plans.planning.territory import (
    outlet_segment_allocation,
    outlet_weighted_allocation,
)
from cratemart.plans.sales.promotions import (
    PROMOTION_BUDGETS,
    promotion_budget_allocation,
)
from cratemart.sources.literal import create_literal_df
from tests.support import query_rows, collect_sorted_rows, make_sale


def assert_matches_distribution(counts, shares):
    """Assert that counts match the shares within sampling error, with no unexpected outcomes."""
    sample_size = sum(counts.values())
    assert set(counts) <= set(shares)
    for outcome, share in shares.items():
        assert abs(counts[outcome] - sample_size * share) <= 4 * math.sqrt(
            sample_size * share
        ), outcome


def make_list_entry(entry_id, list_name, name, weight, parent=None):
    return dict(
        entry_id=entry_id, list_name=list_name, name=name, weight=weight, parent=parent
    )


def provinces(*weights):
    return [
        {"province_id": n, "name": "P", "weight": weight}
        for n, weight in enumerate(weights)
    ]


def test_outlet_allocation_samples_province_and_channel_independently(spark, data_dir):
    data_path = data_dir(
        outlets=[{"outlet_id": 64 * n} for n in range(30_000)],
        provinces=provinces(3.0, 0.0, None, -1.0, 0.99, 0.01),
        master_lists=[
            make_list_entry(7, "channel", "A", 0.2),
            make_list_entry(8, "channel", "B", 0.3),
        ],
    )
    allocations = outlet_weighted_allocation(spark, data_path).collect()
    assert len({row.outlet_id for row in allocations}) == len(allocations) == 30_000
    shares = {
        (province, channel): province_share * channel_share
        for province, province_share in {0: 0.75, 4: 0.2475, 5: 0.0025}.items()
        for channel, channel_share in {7: 0.4, 8: 0.6}.items()
    }
    assert_matches_distribution(
        Counter((row.province_id, row.channel_id) for row in allocations), shares
    )


def test_allocation_is_uniform_without_positive_weights_and_null_for_empty_list(
    spark, data_dir
):
    outlets = [{"outlet_id": n} for n in range(3000)]
    data_path = data_dir(outlets=outlets, provinces=provinces(0.0, None, -2.0))
    allocations = outlet_weighted_allocation(spark, data_path).collect()
    shares = {(province, None): 1 / 3 for province in range(3)}
    assert_matches_distribution(
        Counter((row.province_id, row.channel_id) for row in allocations), shares
    )


def test_outlet_allocation_is_stable_when_other_outlets_are_removed(spark, data_dir):
    outlets = [{"outlet_id": n} for n in range(300)]

    def collect_allocations(outlet_rows):
        data_path = data_dir(outlets=outlet_rows, provinces=provinces(0.5, 0.3, 0.2))
        return set(collect_sorted_rows(outlet_weighted_allocation(spark, data_path)))

    assert collect_allocations(outlets[::-7]) < collect_allocations(outlets)


def test_segments_are_weighted_per_channel_and_clusters_per_segment(spark, data_dir):
    data_path = data_dir(
        outlets=[
            {"outlet_id": n, "channel_id": [1, 1, 2, 3, None][n % 5]}
            for n in range(20_000)
        ],
        master_lists=[
            make_list_entry(1, "channel", "Bodega", None),
            make_list_entry(2, "channel", "Hotel", 0.5),
            make_list_entry(3, "segment", "A", 0.1, parent="Bodega"),
            make_list_entry(4, "segment", "A", 0.1, parent="Bodega"),
            make_list_entry(5, "segment", "E", 0.6, parent="Bodega"),
            make_list_entry(6, "segment", "B", 0.0, parent="Hotel"),
            make_list_entry(7, "segment", "B", 1.0, parent="hotel"),
        ],
    )
    outlets = outlet_segment_allocation(spark, data_path).collect()
    counts = Counter(row[2:] for row in outlets if row.channel_id == 1)
    shares = {
        ("A", 1): 0.25 * 0.6,
        ("A", 2): 0.25 * 0.4,
        ("E", 3): 0.75 * 0.7,
        ("E", 4): 0.75 * 0.3,
    }
    assert_matches_distribution(
        counts, {(*outcome, False): share for outcome, share in shares.items()}
    )
    assert Counter(row[2:] for row in outlets if row.channel_id != 1) == {
        ("E", 4, True): 12_000
    }


@pytest.mark.parametrize("dataset", ["sf0.1", "messy", "empty"])
def test_schedule_has_name_and_weekly_totals_for_every_route(spark, datasets, dataset):
    data_path = datasets[dataset]
    routes = {
        route.route_code: route for route in dim_route(spark, data_path).collect()
    }
    regions = dict(
        query_rows(data_path, "SELECT depot_id, region FROM dim_depot", ["dim_depot"])
    )
    schedule = sorted(route_schedule(spark, data_path).collect())
    assert [row.route_code for row in schedule] == sorted(routes)
    for route_number, row in enumerate(schedule, start=1):
        route = routes[row.route_code]
        region = (regions[route.depot_id] or "Unknown")[:3].upper()
        assert (
            row.route_name == f"Ruta {region}-{route_number:04d}-{route.province_name}"
        )
        assert (row.depot_id, row.seller_id) == (route.depot_id, route.seller_id)
        weekly_legs = 2 * row.weekly_visits
        expected = [
            one_way and weekly_legs * one_way
            for one_way in (route.distance_km, route.travel_hours)
        ]
        assert [row.weekly_km, row.weekly_hours] == pytest.approx(expected)


def test_route_frequency_covers_its_share_of_province_demand(spark):
    monday = date(2024, 1, 1)
    weekdays_by_outlet = {1: [4], 2: [1, 1, 5], 3: [0, 2, 4, 6], 4: [0, 3]}
    sale_rows = [
        (outlet, monday + timedelta(7 * week + day))
        for outlet, days in weekdays_by_outlet.items()
        for week in range(52)
        for day in days
    ]
    sales_df = create_literal_df(spark, sale_rows, "outlet_id bigint, sale_date date")
    outlets_df = spark.range(9).selectExpr("id AS outlet_id", "id AS province_id")
    route_rows = [(province, 10.0, 0.5) for province in (1, 2, 3, 4, 4, 5)]
    routes_df = create_literal_df(
        spark, route_rows, "province_id int, distance_km float, travel_hours float"
    )
    schedule_df = schedule_routes(
        routes_df, compute_province_demand(sales_df, outlets_df, 2024), stops_per_run=1
    )
    assert collect_sorted_rows(
        schedule_df.select("province_id", "frequency", "operating_days", "weekly_km")
    ) == [
        (1, "Semanal", "V", 20.0),
        (2, "Interdiaria", "L-M-S", 60.0),
        (3, "Diaria", "L-M-X-J-V-D", 120.0),
        *[(4, "Semanal", "L", 20.0)] * 2,
        (5, "Sin demanda", None, 0.0),
    ]


@pytest.mark.parametrize("dataset", ["sf0.01", "messy", "empty"])
def test_budgets_are_allocated_pro_rata_to_the_cent(spark, datasets, dataset):
    lines = collect_sorted_rows(promotion_budget_allocation(spark, datasets[dataset]))
    assert [line[:4] for line in lines] == query_rows(
        datasets[dataset],
        """
        SELECT line_id, year(sale_date), promo_id, net FROM sales
        WHERE promo_id IS NOT NULL AND net > 0 AND year(sale_date) BETWEEN 2021 AND 2025 ORDER BY 1
        """,
        uses=["sales"],
    )
    amounts_by_year = defaultdict(list)
    for _, year, _, net, allocated in lines:
        amounts_by_year[year].append((Fraction(net), Fraction(allocated)))
    for year, amounts in amounts_by_year.items():
        total_net, allocated = map(sum, zip(*amounts))
        assert allocated == PROMOTION_BUDGETS[year]
        assert all(
            abs(actual - allocated * net / total_net) < Fraction(1, 100)
            for net, actual in amounts
        )


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01", "messy", "no_feeds"])
def test_plan_shares_match_both_marginals_and_preserve_sales_odds_ratios(
    spark, datasets, dataset
):
    cells = query_rows(
        datasets[dataset],
        """
        SELECT p.province_id, entry_id, coalesce(sum(net), 0), p.weight, c.weight
        FROM provinces p
        JOIN master_lists c ON list_name = 'channel' AND p.weight > 0 AND c.weight > 0
        LEFT JOIN located_sales s
               ON s.province_id = p.province_id AND channel_id = entry_id AND year(sale_date) = 2025
        GROUP BY ALL ORDER BY ALL
        """,
        uses=["located_sales"],
    )
    plan = collect_sorted_rows(projection_balancing(spark, datasets[dataset]))
    assert [row[:3] for row in plan] == [cell[:3] for cell in cells]

    def to_matrix(rows, column_index):
        values = np.array([float(row[column_index]) for row in rows])
        return values.reshape(len({row[0] for row in rows}), -1)

    shares = to_matrix(plan, 3)
    net = to_matrix(cells, 2)
    province_weights = to_matrix(cells, 3)[:, 0]
    channel_weights = to_matrix(cells, 4)[0]
    assert shares.sum(axis=1) == pytest.approx(
        province_weights / province_weights.sum(), abs=1e-11
    )
    assert shares.sum(axis=0) == pytest.approx(
        channel_weights / channel_weights.sum(), abs=1e-11
    )
    factors = shares / (net / (net.sum() or 1) + 0.0001)
    assert factors == pytest.approx(
        np.outer(factors[:, 0], factors[0]) / factors[0, 0], rel=1e-9
    )


def test_projection_balancing_is_empty_without_weights(spark, datasets):
    assert projection_balancing(spark, datasets["no_masters"]).isEmpty()


@pytest.mark.parametrize("dataset", ["sf0.001", "messy", "empty"])
def test_goal_probability_matches_exhaustive_enumeration(spark, datasets, dataset):
    cents_by_depot = defaultdict(Counter)
    for depot, year, month, net in query_rows(
        datasets[dataset],
        """
        SELECT depot_id, year(sale_date), month(sale_date), sum(net) FROM sales
        WHERE depot_id IN (SELECT depot_id FROM sales WHERE year(sale_date) = 2025) GROUP BY ALL
        """,
        uses=["sales"],
    ):
        cents_by_depot[depot][year, month] = int(net * 100)

    result = {
        depot: rest
        for depot, *rest in goal_probability(spark, datasets[dataset]).collect()
    }
    assert result.keys() == cents_by_depot.keys()
    for depot, net in cents_by_depot.items():
        totals = np.zeros(1, dtype=np.int64)
        for m in range(1, 13):
            outcomes = [
                max(0, net[2025, m] + net[y, m] - net[y - 1, m])
                for y in (2023, 2024, 2025)
            ]
            totals = np.add.outer(totals, outcomes).ravel()
        baseline = sum(net[2025, month] for month in range(1, 13))
        expected = [
            1.07 * baseline / 100,
            totals.mean() / 100,
            np.mean(100 * totals >= 107 * baseline),
        ]
        assert result[depot] == pytest.approx(expected, rel=1e-12)


def test_goal_threshold_is_inclusive(spark, data_dir):
    lines = [
        make_sale(year, date(year, 5, 1), depot_id=1, unit_price=Decimal(price))
        for year, price in {2022: 93, 2023: 93, 2024: 93, 2025: 100}.items()
    ]
    result = goal_probability(spark, data_dir(invoice_lines=lines)).first()
    assert (result.goal, result.probability) == (107, pytest.approx(1 / 3))


@pytest.mark.parametrize(
    "name",
    [
        "outlet_weighted_allocation",
        "outlet_segment_allocation",
        "promotion_budget_allocation",
        "projection_balancing",
        "goal_probability",
        "route_schedule",
    ],
)
def test_planning_jobs_are_independent_of_row_order_and_partitioning(
    spark, datasets, request, name
):
    expected = collect_sorted_rows(JOBS[name](spark, datasets["sf0.01"]))
    request.getfixturevalue("as_if_large")
    assert collect_sorted_rows(JOBS[name](spark, datasets["reshuffled"])) == expected
