"""Tests for the finance jobs, using small synthetic inputs and hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from cratemart.catalog import JOBS
from cratemart.plans.finance.ledger import assert_balanced
from cratemart.sources.literal import create_literal_df
from cratemart.sources.sink import MartTable
from tests.support import make_header, make_record, collect_sorted_rows, make_sale

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))
NOON = datetime(2025, 1, 1, 12)

# Depreciates by 100.00 over twelve months, starting in November 2024.
VAN = {
    "vehicle_id": 1,
    "depot_id": 7,
    "acquired_on": date(2024, 10, 31),
    "cost": Decimal(110),
    "residual_value": Decimal(10),
    "life_years": 1,
}


def test_unbalanced_entry_aborts_write(spark, output_dir):
    table = MartTable("postings", "entry int, debit int, credit int")
    postings_df = create_literal_df(
        spark, [(1, 5, 0), (1, 0, 5), (2, 5, 0), (2, 0, 4)], table.columns
    )
    with pytest.raises(PySparkException, match="entry 2 doesn't balance"):
        table.write(assert_balanced(postings_df, "entry"), output_dir)
    assert not table.exists(spark, output_dir)
    assert (
        table.write(
            assert_balanced(postings_df.where("entry = 1"), "entry"), output_dir
        )
        == 2
    )


def test_trial_balance_carries_balances_forward_and_uses_latest_payslip(report):
    payslips = [
        make_record(
            n,
            JAN,
            "payslip",
            {"base": Decimal(base), "bonus": Decimal(1)},
            employee_id=4,
        )
        for n, base in ((1, 90), (2, 70))
    ]
    records = [*payslips, make_record(3, FEB, "purchase", {"cost": Decimal(-6)})]
    lines = [make_sale(1, JAN), make_sale(1, JAN), make_sale(2, MAR, quantity=2)]
    assert report(
        "ledger_trial_balance", invoice_lines=lines, office_records=records
    ) == [
        (JAN, "receivables", 10, 0, 10),
        (JAN, "revenue", 0, 10, -10),
        (JAN, "wages", 71, 0, 71),
        (JAN, "wages_payable", 0, 71, -71),
        (FEB, "payables", 0, -6, 6),
        (FEB, "raw_materials", -6, 0, -6),
        (MAR, "receivables", 20, 0, 30),
        (MAR, "revenue", 0, 20, -30),
    ]


def test_receivable_is_overdue_only_after_due_date(report):
    terms = {"payment_type": "Crédito", "due_on": date(2025, 1, 31)}
    headers = [
        make_header(1, 2, "Pagada", NOON, paid_on=date(2025, 3, 31), **terms),
        make_header(2, 1, "Pagada", NOON, paid_on=date(2024, 1, 1), **terms),
        make_header(3, 1, "Emitida", NOON, payment_type="Contado"),
        make_header(4, 1, "Emitida", datetime(2025, 3, 31), **terms),
    ]
    snapshots = report(
        "receivables_month_end",
        invoice_headers=headers,
        invoice_lines=[make_sale(1, JAN)],
    )
    assert snapshots[47:51] == [
        (date(2024, 12, 31), 0, 0, 0, 0, None),
        (date(2025, 1, 31), 1, 10, 0, 1, 0.0),
        (date(2025, 2, 28), 1, 10, 10, 0, None),
        (date(2025, 3, 31), 1, 0, 0, 1, 89.0),
    ]


def test_ageing_and_alerts_use_point_in_time_invoice_state(spark, data_dir):
    def make_revision(invoice_id, revision, status, month, **overrides):
        defaults = {"created_on": JAN, "due_on": date(2025, 1, 30), "outlet_id": 8}
        return make_header(
            invoice_id,
            revision,
            status,
            datetime(2025, month, 5),
            **defaults | overrides
        )

    input_dir = data_dir(
        invoice_headers=[
            *(
                make_revision(invoice_id, 1, "Emitida", 1)
                for invoice_id in (1, 2, 3, 5)
            ),
            make_revision(1, 2, "Pagada", 4, paid_on=date(2025, 3, 2)),
            make_revision(2, 2, "Pagada", 4, paid_on=MAR),
            make_revision(3, 2, "Anulada", 3),
            make_revision(
                4, 2, "Pagada", 4, paid_on=date(2025, 4, 4), due_on=date(2025, 1, 29)
            ),
            make_revision(5, 2, "Pagada", 2),
            make_revision(5, 3, "Emitida", 6),
        ],
        invoice_lines=[make_sale(1, JAN)],
    )
    ageing_df = JOBS["invoice_ageing"](spark, input_dir, as_of=MAR).drop(
        "outlet_id", "due_on"
    )
    assert collect_sorted_rows(ageing_df) == [
        (1, 30, "1-30", Decimal("11.8")),
        (3, 30, "1-30", 0),
        (4, 31, "31-60", 0),
    ]
    assert collect_sorted_rows(
        JOBS["invoice_ageing"](spark, input_dir).select("invoice_id")
    ) == [(5,)]
    alerts_df = JOBS["action_center_alerts"](spark, input_dir, today=MAR)
    assert collect_sorted_rows(alerts_df) == [("overdue_outlet", 8, "", 1)]


def test_depreciation_starts_month_after_acquisition_and_ends_at_residual_value(report):
    vehicles = [VAN, VAN | {"vehicle_id": 2, "life_years": 0}]
    assert report("asset_depreciation", vehicles=vehicles) == [
        (1, 2024, Decimal("16.67"), Decimal("16.67"), Decimal("93.33")),
        (1, 2025, Decimal("83.33"), 100, 10),
    ]
    postings = report("depreciation_postings", vehicles=vehicles)
    entry = ("DEP-1-20241101", 1, date(2024, 11, 30))
    charge = Decimal("8.33")
    assert postings[:2] == [
        (*entry, "accumulated_depreciation", "Depreciación", 7, 0, charge),
        (*entry, "depreciation_expense", "Depreciación", 7, charge, 0),
    ]
    assert [str(row[-2]) for row in postings[1::2]] == ["8.33", "8.34", "8.33"] * 4


def test_taxes_are_rounded_per_line_and_reduced_by_returns(report):
    pricing = {"unit_price": Decimal("0.25"), "isc_pct": Decimal("0.1")}
    lines = [make_sale(n, JAN, **pricing) for n in (1, 1, 2)] + [
        make_sale(3, JAN, quantity=-1, **pricing)
    ]
    lines += [
        make_sale(4, JAN, quantity=-1),
        make_sale(5, JAN),
        make_sale(6, JAN, quantity=0),
    ]
    voided_header = make_header(5, 1, "Anulada", NOON)
    actual = report(
        "tax_statement", invoice_lines=lines, invoice_headers=[voided_header]
    )
    assert [" ".join(map(str, row[1:])) for row in actual] == [
        "ISC 0.0000 1 0.00 0.00 10.00 0.00 0.00",
        "ISC 0.1000 3 0.50 0.06 0.25 0.03 0.03",
        "ITBIS 0.1800 4 0.50 0.10 10.25 1.85 -1.75",
    ]


def test_payables_follow_payment_terms_and_tied_spend_shares_rank(report):
    order_date = date(2025, 12, 30)
    orders = [(1, 30, 1), (1, 10, 2), (2, 50, -9), (2, -10, None), (3, 20, 0)]
    records = [
        make_record(
            n,
            order_date,
            "purchase",
            {
                "material": "Azúcar",
                "kg": 10.0,
                "cost": Decimal(cost),
                "terms_days": terms,
            },
            supplier_id=supplier_id,
        )
        for n, (supplier_id, cost, terms) in enumerate(orders)
    ]
    dec_1 = date(2025, 12, 1)
    dec_31 = date(2025, 12, 31)
    jan_1 = date(2026, 1, 1)
    assert report("supplier_payables", office_records=records) == [
        (1, dec_1, 1, 30, dec_31, dec_31, 0),
        (1, jan_1, 1, 10, jan_1, jan_1, 10),
        (2, dec_1, 2, 40, order_date, order_date, 0),
        (3, dec_1, 1, 20, order_date, order_date, 0),
    ]
    assert report("supplier_spend", office_records=records) == [
        ("Azúcar", 1, 2, 40, 2.0, 0.4, 1),
        ("Azúcar", 2, 2, 40, 5.0, 0.4, 1),
        ("Azúcar", 3, 1, 20, 2.0, 0.2, 3),
    ]


def test_depot_costs_reduce_matching_pnl_margin_and_generate_postings(report):
    tables = {
        "invoice_lines": [
            make_sale(n, JAN, depot_id=7, sku="A", quantity=10) for n in (1, 2)
        ],
        "invoice_headers": [make_header(2, 1, "Anulada", NOON)],
        "products": [{"sku": "A", "unit_cost": Decimal(4)}],
        "trips": [
            {"trip_id": 1, "trip_date": JAN, "depot_id": 7, "fuel_cost": Decimal(5)}
        ]
        * 2,
        "office_records": [
            make_record(1, JAN, "incident", {"cost": Decimal(3)}, depot_id=7),
            make_record(
                2, JAN, "payslip", {"base": Decimal(20)}, depot_id=7, employee_id=1
            ),
        ],
        "vehicles": [VAN],
    }
    assert report("depot_pnl", **tables)[0][-3:] == (60, 52, Decimal("23.67"))
    assert report("expense_postings", **tables) == [
        ("incidents", 1, 7, "cash", JAN, 0, 3),
        ("incidents", 1, 7, "losses", JAN, 3, 0),
        ("payroll", 2, 7, "wages", date(2025, 1, 31), 20, 0),
        ("payroll", 2, 7, "wages_payable", date(2025, 1, 31), 0, 20),
        ("trips", 1, 7, "cash", JAN, 0, 5),
        ("trips", 1, 7, "fuel", JAN, 5, 0),
    ]


def test_corrected_payslip_fully_replaces_original(report):
    payslips = [
        {"base": Decimal(90), "bonus": Decimal(9)},
        {"deductions": Decimal(5), "overtime": 3},
    ]
    records = [
        make_record(n, JAN, "payslip", payslip, employee_id=4)
        for n, payslip in enumerate(payslips)
    ]
    assert report("fact_payroll", office_records=records * 2) == [
        (4, JAN, None, 2, 0, 5, -5, 3)
    ]


def test_dim_fixed_asset_reports_remaining_useful_life(report):
    (asset,) = report(
        "dim_fixed_asset", vehicles=[VAN | {"life_years": 2, "status": "EN TALLER"}]
    )
    assert asset[-4:] == (Decimal("58.33"), Decimal("51.67"), 10, "En Mantenimiento")


def test_suppliers_are_derived_from_orders_and_inactive_after_one_year(report):
    cutoff = date(2024, 12, 31)
    before_cutoff = date(2024, 12, 30)
    orders = [
        (
            5,
            cutoff,
            {"material": "PET", "kg": 4.0, "cost": Decimal(10), "terms_days": 1},
        ),
        (5, cutoff, {"material": "CO2", "kg": 1.0, "cost": Decimal(-3)}),
        (6, before_cutoff, {"material": "PET", "cost": Decimal(1)}),
    ]
    records = [
        make_record(n, order_date, "purchase", order, supplier_id=supplier_id)
        for n, (supplier_id, order_date, order) in enumerate(orders)
    ]
    assert report("dim_supplier", office_records=records) == [
        (5, "PROV-0002", "PET", cutoff, cutoff, 1, 2, 7, "Activo"),
        (6, "PROV-0001", "PET", before_cutoff, before_cutoff, None, 1, 1, "Inactivo"),
    ]
    facts = [row[-3:] for row in report("fact_purchases", office_records=records)]
    assert facts == [
        (2.5, False, JAN),
        (None, True, cutoff),
        (None, False, before_cutoff),
    ]
