"""Revenue trend and target reports on synthetic data with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

from pytest import approx

from tests.support import make_list_entry, make_sale

MAY, LAST_MAY = date(2025, 5, 1), date(2024, 5, 1)


def test_basic_fact_is_unrounded_and_keeps_returns_and_nulls(report):
    low_price_sale = make_sale(
        1, MAY, quantity=3, unit_price=Decimal("0.07"), discount_pct=Decimal("0.5")
    )
    lines = [
        low_price_sale,
        low_price_sale,
        make_sale(2, MAY, quantity=-1),
        make_sale(3, MAY, unit_price=None),
    ]
    assert [row[-3:] for row in report("sales_fact_basic", invoice_lines=lines)] == [
        (Decimal("0.21"), Decimal("0.0378"), Decimal("0.1995")),
        (-10, Decimal("-1.8"), Decimal("-9.5")),
        (None, None, None),
    ]


def test_target_attainment_includes_years_without_sales(report):
    lines = [make_sale(n, MAY, invoice_id=1, outlet_id=1) for n in (1, 2, 2)] + [
        make_sale(3, MAY)
    ]
    first_year, *_, last_year = report("yearly_target_attainment", invoice_lines=lines)
    assert first_year == (2021, 0, 0, 0, 0, 4_406_499_000, 0.0, 0.0, 0.0, 61_500)
    assert last_year[:6] == (2025, 30, 3, 2, 1, 7_361_065_500)
    assert last_year[6:] == approx(
        (30 / 7_361_065_500, 3 / 8_674_000, 6 / 8_674_000, 70_999)
    )


def test_day_between_two_holidays_applies_both_factors(report):
    holidays = [
        make_list_entry(n, "holiday", "Feriado", holiday_date=date(2025, 6, day))
        for n, day in enumerate((1, 3, 3))
    ]
    lines = [make_sale(day, date(2025, 6, day)) for day in (1, 2)]
    actual = report(
        "fiscal_revenue_deseasonalized", invoice_lines=lines, master_lists=holidays
    )
    assert actual[0] == (2020, 3, 90, 90, 0, 0.0)
    assert actual[-3] == (
        2024,
        4,
        91,
        89,
        20,
        approx((10 / 0.6 + 10 / (1.1 * 0.9)) / 1.15),
    )


def test_fiscal_ytd_resets_in_july_but_rolling_year_does_not(report):
    units_by_date = {date(2024, 6, 30): 1, date(2024, 7, 1): 2, date(2025, 6, 1): 4}
    lines = [
        make_sale(units, day, sku="A", quantity=units)
        for day, units in units_by_date.items()
    ]
    products = [{"sku": "A"}, {"sku": "B"}]
    rows = report("sales_time_intelligence", invoice_lines=lines, products=products)
    measures = {row[:2]: row[2:] for row in rows}
    assert len(rows) == 120
    assert measures["A", date(2021, 12, 1)] == (0, 0, 0, None, None, 1)
    assert measures["A", date(2025, 6, 1)] == (40, 60, 60, 10, 4.0, 1)
    assert measures["A", date(2025, 7, 1)] == (0, 0, 40, 20, 0.0, 1)
    assert measures["B", date(2025, 6, 1)] == (0, 0, 0, 0, None, 2)


def test_market_share_excludes_sales_only_from_unmatched_dimensions(report):
    actual = report(
        "market_share_vs_weight",
        invoice_lines=[
            make_sale(1, MAY, sku="A"),
            make_sale(2, MAY, sku="a", outlet_id=1, quantity=3),
        ],
        outlets=[{"outlet_id": 1, "province_id": 5, "channel_id": 99}],
        provinces=[{"province_id": 5, "name": "Centro"}],
        products=[{"sku": "A", "weight": 1.0}, {"sku": "B", "weight": 3.0}],
        master_lists=[make_list_entry(7, "channel", "Bar", weight=2.0)],
    )
    assert actual == [
        ("channel", "7", 0, None, 1.0, None),
        ("product", "A", 10, 1.0, 0.25, 4.0),
        ("product", "B", 0, 0.0, 0.75, 0.0),
        ("province", "5", 30, 1.0, None, None),
    ]


def test_uplift_compares_only_lines_with_same_month_baseline(report):
    sales = [
        (MAY, None, 1),
        (MAY, None, 4),
        (MAY, 99, 50),
        (MAY, 1, 5),
        (LAST_MAY, 1, 70),
    ]
    lines = [
        make_sale(n, day, sku="A", promo_id=promo_id, quantity=units)
        for n, (day, promo_id, units) in enumerate(sales)
    ]
    promotions = [
        make_list_entry(1, "promotion", "2x1", rate=Decimal("0.5")),
        make_list_entry(2, "promotion", "Combo"),
    ]
    assert report("promotion_uplift", invoice_lines=lines, master_lists=promotions) == [
        (1, 1.5, 2, 1, 5, 2.5, 2.0),
        (2, None, 0, 0, 0, 0.0, None),
    ]


def test_streamed_sale_is_late_from_eighth_day(report):
    on_time_sale = make_sale(
        1, MAY, quantity=2, received_at=datetime(2025, 5, 8, 23, 59)
    )
    late_sale = make_sale(2, MAY, received_at=datetime(2025, 5, 9))
    actual = report(
        "stream_daily_region_sales", invoice_lines=[on_time_sale, late_sale, late_sale]
    )
    assert actual == [(MAY, "Unknown", 1, 2, 20, 1, 10)]
