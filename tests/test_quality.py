"""Data quality checks and audits on small synthetic datasets with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

from tests.support import make_list_entry, make_header, make_sale

MAY, LAST_MAY = date(2025, 5, 1), date(2024, 5, 1)
NOON = datetime(2025, 5, 1, 12)


def test_quality_rules_count_raw_rows_and_pass_null_comparisons(report):
    valid_sale = make_sale(1, MAY, outlet_id=1, sku="A", discount_pct=Decimal(1))
    invalid_amounts = {
        "quantity": 0,
        "unit_price": Decimal(0),
        "discount_pct": Decimal("1.0001"),
    }
    invalid_sale = make_sale(
        2, MAY, received_at=datetime(2025, 4, 30, 23, 59), **invalid_amounts
    )
    actual = report(
        "data_quality_report",
        invoice_lines=[valid_sale, valid_sale, invalid_sale],
        invoice_headers=[
            make_header(1, 1, "Emitida", NOON, outlet_id=1),
            make_header(1, 2, "Pagada", NOON, outlet_id=2, due_on=LAST_MAY),
        ],
        outlets=[
            {"outlet_id": 1, "latitude": 18.0, "longitude": -68.5},
            {"outlet_id": 2},
        ],
    )
    assert actual == [
        ("depots", "coordinates", 0, 0, None),
        ("invoice_headers", "dates", 2, 1, 0.5),
        ("invoice_headers", "paid_undated", 2, 1, 0.5),
        ("invoice_lines", "discount", 3, 1, 2 / 3),
        ("invoice_lines", "early", 3, 1, 2 / 3),
        ("invoice_lines", "header_mismatch", 3, 2, 1 / 3),
        ("invoice_lines", "incomplete", 3, 1, 2 / 3),
        ("invoice_lines", "price", 3, 1, 2 / 3),
        ("invoice_lines", "quantity", 3, 1, 2 / 3),
        ("outlets", "coordinates", 2, 1, 0.5),
        ("trips", "distance", 0, 0, None),
        ("trips", "stops", 0, 0, None),
    ]


def test_weight_check_thresholds_are_inclusive(report):
    weights = {None: None, "a": 0.98, "b": 1.03, "c": 0.969999}
    entries = [
        make_list_entry(n, "segment", "A", parent=parent, weight=weight)
        for n, (parent, weight) in enumerate(weights.items())
    ]
    assert report("master_weight_check", master_lists=entries) == [
        ("segment:", "0", 0.0, 0.0, None, "zero"),
        ("segment:a", "1", 0.98, 0.98, 1.0, "ok"),
        ("segment:b", "2", 1.03, 1.03, 1.0, "warn"),
        ("segment:c", "3", 0.969999, 0.969999, 1.0, "forced"),
    ]


def test_excise_match_ignores_case_but_not_whitespace(report):
    excise_rate = Decimal("0.1")
    lines = [make_sale(1, MAY, sku="A", isc_pct=excise_rate)] * 2
    lines += [
        make_sale(2, MAY, sku="A"),
        make_sale(3, MAY, sku="A"),
        make_sale(4, LAST_MAY, sku="A"),
    ]
    actual = report(
        "excise_match_audit",
        invoice_lines=lines,
        products=[{"sku": "A", "brand": "Sol", "category": "Refrescos"}, {"sku": "B"}],
        master_lists=[
            make_list_entry(1, "excise", "SOL", parent="csd", rate=excise_rate),
            make_list_entry(2, "excise", "sol", parent="CSD"),
            make_list_entry(3, "excise", "Sol ", parent="CSD", rate=excise_rate),
        ],
    )
    assert actual == [
        ("A", 1, 2, excise_rate, True, 2),
        ("A", 2, 2, 0, True, 1),
        ("B", None, 0, 0, False, 0),
    ]


def test_schema_conform_fills_missing_columns_and_nulls_invalid_casts(report):
    headers = [
        make_header(12, 128, "Emitida", NOON, recurring=" TRUE "),
        make_header(13, 127, "Pagada", NOON, recurring="yes", outlet_id=5),
    ]
    common_values = (MAY, None, date(1900, 1, 1), 0, 0.0, "DOP", None)
    assert report("invoice_schema_conform", invoice_headers=headers) == [
        ("12", None, "", "Emitida", None, *common_values, True, False),
        ("13", "5", "", "Pagada", 127, *common_values, None, False),
    ]
