"""Tests for inventory, delivery and fleet jobs, using small inputs and hand-computed results."""

from datetime import date
from decimal import Decimal

from tests.support import make_record, make_sale


def day(day_of_month):
    return date(2025, 12, day_of_month)


def make_stock_move(move_id, day_of_month, units_in=None, units_out=None, cost=None):
    measures = {
        "units_in": units_in,
        "units_out": units_out,
        "unit_cost": cost and Decimal(cost),
    }
    return {
        "move_id": move_id,
        "move_date": day(day_of_month),
        "depot_id": 1,
        "sku": "A",
        **measures,
    }


STOCK_MOVES = [
    make_stock_move(1, 1, 10, cost=2),
    *[make_stock_move(2, 2, 10, 5, cost=4)] * 2,
    make_stock_move(3, 10, units_out=15),
    make_stock_move(4, 12, units_out=3),
    make_stock_move(5, 15, 4, cost=7),
    make_stock_move(6, 31, units_out=1),
]


def test_closing_stock_is_valued_at_catalogue_cost(report):
    products = [{"sku": "A", "unit_cost": Decimal(3)}]
    rows = report("fact_inventory", stock_moves=STOCK_MOVES, products=products)
    assert [row[-2:] for row in rows] == [
        (10, 30),
        (15, 45),
        (0, 0),
        (-3, -9),
        (1, 3),
        (0, 0),
    ]


def test_stockout_spans_consecutive_days_of_non_positive_stock(report):
    assert report("stockout_spells", stock_moves=STOCK_MOVES) == [
        (1, "A", day(10), day(14), 5, -3, False),
        (1, "A", day(31), day(31), 1, 0, True),
    ]


def test_moving_average_cost_resets_after_stockout(report):
    assert [
        row[-3:] for row in report("inventory_moving_cost", stock_moves=STOCK_MOVES)
    ] == [
        (10, 2.0, 0.0),
        (15, 3.0, 15.0),
        (0, 3.0, 45.0),
        (-3, 3.0, 9.0),
        (1, 7.0, 0.0),
        (0, 7.0, 7.0),
    ]


def test_invoice_matches_first_trip_within_three_days(report):
    lines = [
        make_sale(1, day(3), route_id=6),
        *[make_sale(2, day(2), invoice_id=1, route_id=5)] * 2,
        *(
            make_sale(n, day(sale_day), route_id=5)
            for n, sale_day in ((3, 1), (4, 6), (5, 7))
        ),
        make_sale(6, day(5)),
    ]
    trips = [
        {
            "trip_id": n,
            "trip_date": day(trip_day),
            "route_id": route_id,
            "vehicle_id": 10 * n,
        }
        for n, trip_day, route_id in ((9, 5, 5), (8, 5, 5), (7, 6, 5), (6, 5, None))
    ]
    rows = report("invoice_delivery_match", invoice_lines=lines, trips=trips)
    assert [(row[0], *row[5:]) for row in rows] == [
        (1, 20, 8, 80, None, 3, "matched"),
        (3, 10, None, None, None, None, "no_trip"),
        (4, 10, 7, 70, None, 0, "matched"),
        (5, 10, None, None, None, None, "no_trip"),
        (6, 10, None, None, None, None, "no_route"),
    ]


def test_idle_vehicle_detection_ignores_status_case_and_whitespace(report):
    statuses = ("Operativo", "OPERATIVO ", "Baja")
    vehicles = [
        {"vehicle_id": n, "status": status} for n, status in enumerate(statuses)
    ]
    rows = report("fleet_utilisation", vehicles=vehicles)
    assert [row[-1] for row in rows] == ["idle", "idle", None]


def test_invalid_trip_measures_are_ignored(report):
    base_trip = {
        "trip_date": day(2),
        "route_id": 5,
        "vehicle_id": 1,
        "fuel_cost": Decimal(2),
    }
    columns = ("trip_id", "stops_planned", "stops_done", "distance_km", "fuel_gallons")
    trip_values = [(1, 4, 3, 30.0, 2.0), (2, 4, 65535, -9.0, 1.0)]
    trips = [base_trip | dict(zip(columns, values)) for values in trip_values] * 2
    assert report("delivery_kpi", trips=trips) == [
        (5, day(1), 2, 4, 3, 1, 0.75, 1, 15.0, 4, 0.0)
    ]
    assert [row[-3:] for row in report("fact_trips", trips=trips)] == [
        (4, 3, 1),
        (None,) * 3,
    ]

    trips.append(base_trip | {"trip_id": 3, "route_id": None})
    vehicles = [{"vehicle_id": 1, "daily_cost": Decimal(9)}]
    rows = report("route_profitability", trips=trips, vehicles=vehicles)
    assert rows == [(5, 2025, 0, 0, 2, 4, 6.0, -10.0)]


def test_pareto_flags_route_when_preceding_share_is_below_80_percent(report):
    lines = [make_sale(n, day(1), route_id=n // 4, ordered_qty=3) for n in range(5)]
    assert report("stockout_pareto", invoice_lines=lines) == [
        (0, 4, 4, 8, 1, 0.5, 0.8, True),
        (1, 1, 1, 2, 2, 1.0, 1.0, False),
    ]


def test_consumption_is_compared_only_with_previous_calendar_month(report):
    readings = [
        make_record(
            month, date(2025, month, 9), "reading", {"water_m3": water}, depot_id=1
        )
        for month, water in ((1, 4.0), (2, 6.0), (4, 9.0))
    ]
    rows = report("site_consumption", office_records=readings)
    assert [row[7] for row in rows] == [None, 1.5, None]


def test_severities_are_conformed(report):
    raw_severities = (" ALTO", "crítico", "grave", None)
    incidents = [
        make_record(n, day(1), "incident", {"severity": text})
        for n, text in enumerate(raw_severities)
    ]
    rows = report("fact_incidents", office_records=incidents)
    assert [row[6] for row in rows] == ["high", "critical", "other", "other"]
