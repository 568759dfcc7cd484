"""Tests for customer lifecycle reports, using synthetic rows and hand-computed results."""

from datetime import date

from cratemart.plans.planning.growth import plan_acquisition
from cratemart.plans.staging.feeds import stage_valid_sales
from cratemart.sources.raw import RawTables
from tests.support import collect_sorted_rows, make_sale

MAY, LAST_MAY = date(2025, 5, 1), date(2024, 5, 1)

# Outlet 1 skips a year, outlet 2 churns, and the walk-in sale (null outlet_id) has no customer.
YEARLY_SALES = [
    make_sale(n, date(year, 5, 1), outlet_id=outlet)
    for n, (outlet, year) in enumerate(
        [(1, 2023), (1, 2025), (2, 2023), (2, 2024), (None, 2022)]
    )
]


def test_call_list_ranks_top_five_outlets_idle_for_one_and_a_half_order_intervals(
    report,
):
    def make_sale_pair(outlet, first_day):
        earlier, later = (date(2025, 12, day) for day in (first_day, first_day + 10))
        yield make_sale(
            2 * outlet, earlier, outlet_id=outlet, seller_id=9, quantity=min(outlet, 5)
        )
        yield make_sale(2 * outlet + 1, later, outlet_id=outlet)

    lines = [line for outlet in range(1, 8) for line in make_sale_pair(outlet, 6)]
    actual = report(
        "seller_call_list",
        invoice_lines=[*lines, *make_sale_pair(8, 7)],
        outlets=[
            {"outlet_id": n, "active": False if n == 7 else None} for n in range(1, 9)
        ],
    )
    assert actual == [
        (9, 1, 5, None, 15, 60),
        (9, 2, 6, None, 15, 60),
        (9, 3, 4, None, 15, 50),
        (9, 4, 3, None, 15, 40),
        (9, 5, 2, None, 15, 30),
    ]


def test_outlet_inactive_for_a_year_counts_as_churned_then_reactivated(report):
    assert report("outlet_retention", invoice_lines=YEARLY_SALES) == [
        (2023, 2023, 2, 2, 0, 0, 0, None),
        (2023, 2024, 2, 1, 2, 1, 0, 0.5),
        (2023, 2025, 2, 1, 1, 1, 1, 1.0),
    ]


def test_acquisition_plan_allocates_target_to_provinces_in_whole_outlets(
    spark, data_dir
):
    input_dir = data_dir(
        invoice_lines=YEARLY_SALES,
        outlets=[{"outlet_id": n, "province_id": 1} for n in (1, 2)],
        provinces=[{"province_id": n, "name": "P", "weight": float(n)} for n in (1, 3)],
    )
    raw = RawTables(spark, input_dir)
    targets = {2024: 4, 2025: 10}
    plan = plan_acquisition(
        stage_valid_sales(raw.invoice_lines), raw.outlets, raw.provinces, targets
    )
    assert collect_sorted_rows(plan) == [
        (2024, 1, 1, 1, 1, 0, 1, 0),
        (2024, 3, 3, 0, 0, 0, 0, 3),
        (2025, 1, 3, 0, 1, 1, 1, 2),
        (2025, 3, 8, 0, 0, 0, 0, 8),
    ]


def test_flag_refresh_deactivates_only_established_outlets_and_never_reactivates(
    report,
):
    actual = report(
        "outlet_flag_refresh",
        invoice_lines=[
            make_sale(1, LAST_MAY, outlet_id=1, seller_id=8),
            make_sale(2, LAST_MAY, outlet_id=1, seller_id=9, sku="A"),
            *(
                make_sale(n, MAY, outlet_id=2, sku=sku)
                for n, sku in enumerate("aBa", start=3)
            ),
        ],
        outlets=[
            {"outlet_id": 1, "signup_date": date(2024, 12, 31)},
            {"outlet_id": 2, "active": False},
            {"outlet_id": 3, "signup_date": date(2025, 1, 1)},
            {"outlet_id": 4},
        ],
    )
    assert actual == [
        (1, True, True, False, LAST_MAY, None, 8, []),
        (2, False, False, False, MAY, "a", None, ["B", "a"]),
        (3, True, False, True, None, None, None, []),
        (4, True, False, True, None, None, None, []),
    ]
