"""Sales and customer reports on small synthetic datasets with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

from tests.support import make_list_entry, make_header, make_sale

MAY, LAST_MAY = date(2025, 5, 1), date(2024, 5, 1)
NOON = datetime(2025, 5, 1, 12)


def test_low_margin_unit_growth_is_flagged_as_volume_trap(report):
    lines = [
        make_sale(1, LAST_MAY, sku="A", quantity=10),
        make_sale(2, MAY, sku="A", quantity=5, unit_price=Decimal(11)),
        make_sale(3, MAY, sku="B", quantity=15),
        make_sale(4, MAY, sku="uncosted"),
    ]
    products = [
        {"sku": "A", "unit_cost": Decimal(6)},
        {"sku": "B", "unit_cost": Decimal(9)},
    ]
    actual = report("price_volume_mix", invoice_lines=lines, products=products)
    assert actual == [("Unknown", 10, 20, 40, 40, 40.0, 5.0, -45.0, True)]


def test_commission_is_rounded_per_month_and_excludes_voided_invoices(report):
    profile = {"monthly_target": Decimal(80), "rate": Decimal("0.0125")}
    actual = report(
        "seller_commission",
        invoice_lines=[make_sale(n, MAY, seller_id=1) for n in (1, 2, 3)]
        + [make_sale(4, MAY, seller_id=2)],
        invoice_headers=[
            make_header(3, 2, "Anulada", NOON),
            make_header(3, 1, "Emitida", NOON),
        ],
        employees=[{"employee_id": 1, "job_id": 1}, {"employee_id": 2}],
        master_lists=[
            {"entry_id": 1, "list_name": "job", "name": "Vendedor Junior"},
            {
                "entry_id": 2,
                "list_name": "profile",
                "name": "Vendedor_Preventista",
                **profile,
            },
        ],
    )
    assert actual == [(1, MAY, "Vendedor_Preventista", 20, 0.25, Decimal("0.25"))]


def test_payment_mix_counts_distinct_invoices_and_reports_unpaid_amount(report):
    lines = [
        make_sale(n, MAY, invoice_id=1, sale_type="Preventa") for n in (1, 2, 2, 3)
    ]
    headers = [
        make_header(1, 1, "Emitida", NOON, payment_type="Crédito"),
        make_header(5, 1, "Anulada", NOON),
    ]
    lines += [make_sale(4, MAY), make_sale(5, MAY)]
    assert report(
        "sales_payment_mix", invoice_lines=lines, invoice_headers=headers
    ) == [
        (MAY, None, "Preventa", "Crédito", "Unknown", 3, 1, 3, 30, 30, 0.75),
        (MAY, None, "Unknown", "Unknown", "Unknown", 1, 1, 1, 10, 0, 0.25),
    ]


def test_converts_units_to_cases_when_case_size_is_known(report):
    products = [
        {
            "sku": "A",
            "category": "Agua",
            "units_per_case": 6,
            "litres": 0.5,
            "weight": 1.0,
        },
        {"sku": "B", "category": "Agua", "units_per_case": 0, "litres": 2.0},
    ]
    lines = [
        make_sale(1, MAY, sku="A", quantity=9),
        make_sale(2, MAY, sku="B", quantity=2),
    ]
    actual = report("case_volume_attainment", invoice_lines=lines, products=products)
    assert actual[-1][:-1] == (2025, "Agua", 1.5, 2, 8.5, 110, 90_000_000)


def test_competitor_prices_match_by_province_with_country_fallback(report, caplog):
    observations = [(5, "Other", 7), (5, "OTHER", 8), (5, " Other", 9), (6, "Far", 16)]
    observations += [(5, "Other", 192), (5, "own ", 1), (5, " ", 1), (5, "Other", 0)]
    lines = [
        make_sale(1, MAY, outlet_id=1, sku="A"),
        make_sale(2, MAY, sku="A"),
        make_sale(3, LAST_MAY),
    ]
    common_fields = {"seen_on": MAY, "category": "agua", "litres": 2.0}
    actual = report(
        "competitor_price_fact",
        invoice_lines=lines,
        outlets=[{"outlet_id": 1, "province_id": 5}],
        products=[{"sku": "A", "brand": "Own", "category": "Agua", "litres": 2.0}],
        competitor_prices=[
            {
                "price_id": n,
                "province_id": province_id,
                "brand": brand,
                "price": Decimal(price),
                **common_fields,
            }
            for n, (province_id, brand, price) in [*enumerate(observations)] * 2
        ],
    )
    assert actual == [
        (LAST_MAY, None, None, 1, 10.0, None, 0, 0, None, None, None, "uncontested"),
        (MAY, 5, "A", 1, 10.0, "province", 1, 3, 8.0, 2.0, 1.25, "dearer"),
        (MAY, None, "A", 1, 10.0, "country", 2, 4, 10.0, 0.0, 1.0, "level"),
    ]
    for reason in ("case_price", "own_brand", "no_brand", "bad_price"):
        assert f"1 competitor prices are rejected as {reason}" in caplog.text


def test_interaction_fact_reports_invoice_match_and_follow_up_status(report):
    columns = (
        "contact_id",
        "contacted_at",
        "outlet_id",
        "kind",
        "outcome",
        "follow_up_on",
    )
    contacts = [
        *[(1, NOON, 1, "visita", "PEDIDO ", date(2025, 5, 9))] * 2,
        (2, NOON, 1, "Llamada", "No Atendió", date(2025, 5, 8)),
        (3, datetime(2025, 5, 9), 1, "Mensaje", "", date(2025, 12, 30)),
        (4, NOON, 2, None, "Reclamo", date(2025, 12, 31)),
        (5, NOON, None, "Visita", "Cobro", MAY),
    ]
    actual = report(
        "outlet_interaction_fact",
        outlet_contacts=[dict(zip(columns, contact)) for contact in contacts],
        invoice_headers=[
            make_header(1, 2, "Pagada", NOON, outlet_id=1),
            make_header(2, 1, "Anulada", NOON, outlet_id=2),
        ],
    )
    assert [(*row[7:10], row[-1]) for row in actual] == [
        ("visit", "order", True, "kept"),
        ("call", "not_reached", True, "late"),
        ("other", "unknown", False, "overdue"),
        ("unknown", "complaint", False, "open"),
        ("visit", "collection", False, None),
    ]


def test_abc_class_boundaries_are_exactly_80_and_95_percent(report):
    lines = [
        make_sale(n, MAY, outlet_id=n, quantity=units)
        for n, units in enumerate((80, 15, 5))
    ]
    assert [row[-1] for row in report("outlet_abc_ranking", invoice_lines=lines)] == [
        "A",
        "B",
        "C",
    ]


def test_average_ticket_attributes_invoice_total_to_first_sale_date(report):
    lines = [
        make_sale(n, sale_date, outlet_id=1)
        for n, sale_date in enumerate((LAST_MAY, MAY, MAY))
    ]
    lines.append(make_sale(9, MAY, outlet_id=1, invoice_id=0, quantity=3))
    actual = report("outlet_average_ticket", invoice_lines=lines)
    assert actual == [(1, LAST_MAY, 1, 1, 40, 40.0), (1, MAY, 2, 3, 60, 20.0)]


def test_discount_at_policy_limit_is_allowed(report):
    discounts = ((1, "0.1"), (1, "0.1005"), (None, "0.02"))
    lines = [
        make_sale(n, MAY, outlet_id=o, discount_pct=Decimal(d))
        for n, (o, d) in enumerate(discounts)
    ]
    outlets = [{"outlet_id": 1, "segment": " b"}]
    actual = report("discount_policy_audit", invoice_lines=lines, outlets=outlets)
    assert [(row[0], row[4], str(row[-1])) for row in actual] == [
        (1, "B", "0.01"),
        (2, "E", "0.20"),
    ]


def test_cube_counts_distinct_invoices_in_every_subtotal(report):
    lines = [
        make_sale(n, MAY, invoice_id=1, outlet_id=7, sku=sku)
        for n, sku in enumerate("AB")
    ]
    products = [{"sku": "A", "category": "Agua", "unit_cost": Decimal(4)}]
    cube = report(
        "sales_cube",
        invoice_lines=[*lines * 2, make_sale(5, LAST_MAY)],
        products=products,
    )
    measures = {row[:4]: row[4:] for row in cube}
    assert measures[None, None, None, None] == (3, 30, 6, 2, 1)
    assert measures[2025, None, None, None] == (2, 20, 6, 1, 1)
    assert measures[2024, "Unknown", "Unknown", "Unknown"] == (1, 10, 0, 1, 0)


def test_cube_merges_equal_labels_and_groups_missing_labels_with_unknown(report):
    purchases = [(1, "A"), (2, "B"), (3, "C"), (4, "D"), (9, "unlisted"), (None, None)]
    lines = [
        make_sale(n, MAY, invoice_id=1, outlet_id=o, sku=sku)
        for n, (o, sku) in enumerate(purchases)
    ]
    lines.append(make_sale(6, LAST_MAY, invoice_id=None, outlet_id=5, sku="E"))
    labels = dict(enumerate(["Norte", "Norte", "Unknown", None, ""], start=1))
    cube = report(
        "sales_cube",
        invoice_lines=lines * 2,
        outlets=[{"outlet_id": n, "province_id": n, "channel_id": n} for n in labels],
        provinces=[{"province_id": n, "region": label} for n, label in labels.items()],
        master_lists=[
            make_list_entry(n, "channel", label) for n, label in labels.items()
        ],
        products=[
            {"sku": sku, "category": label}
            for sku, label in zip("ABCDE", labels.values())
        ],
    )
    measures = {row[:4]: row[4:] for row in cube}
    assert len(measures) == len(cube) == 45
    assert measures[None, None, None, None] == (7, 70, 0, 1, 6)
    assert measures[2025, "Norte", "Norte", "Norte"] == (2, 20, 0, 1, 2)
    assert measures[2025, "Unknown", "Unknown", "Unknown"] == (4, 40, 0, 1, 3)
    assert measures[2024, "", "", ""] == (1, 10, 0, 0, 1)
