"""Tests for the master data jobs, using synthetic inputs and hand-calculated results."""

from decimal import Decimal

from pytest import approx

from tests.support import make_list_entry


def test_dim_channel_assigns_sequential_codes_and_normalizes_non_null_weights(report):
    entries = [
        make_list_entry(
            7, "channel", "Bar", weight=3.0, segments=["A", None, "A"], flag=True
        ),
        make_list_entry(3, "channel", "Bar", weight=1.0, segments=[]),
        make_list_entry(5, "segment", "A", weight=9.0),
        make_list_entry(9, "channel", "Kiosco"),
    ]
    assert report("dim_channel", master_lists=entries) == [
        (3, "CAN-01", "Bar", 1.0, 0.25, "", None, "Activo"),
        (7, "CAN-02", "Bar", 3.0, 0.75, "A,A", True, "Activo"),
        (9, "CAN-03", "Kiosco", None, None, None, None, "Activo"),
    ]


def test_dim_promotion_prepends_default_row_and_preserves_nulls(report):
    entries = [
        make_list_entry(4, "promotion", "2x1", rate=Decimal("0.25"), pct=50),
        make_list_entry(5, "promotion", "X"),
    ]
    default_description = "Venta regular sin descuento ni incentivo promocional"
    promo_description = (
        "Promoción '2x1' con impacto estimado de 50.0% sobre la venta base"
    )
    assert report("dim_promotion", master_lists=entries) == [
        ("PROM-000", None, "Sin Promoción", default_description, 1.0, 0.0, True),
        ("PROM-001", 4, "2x1", promo_description, 1.25, 0.5, True),
        ("PROM-002", 5, "X", None, None, None, True),
    ]


def test_department_type_uses_first_case_sensitive_keyword_match(report):
    names = ("Gerencia_Ventas_Planta", "PostVentas", "Dirección_de_ventas")
    entries = [make_list_entry(n, "department", name) for n, name in enumerate(names)]
    assert report("dim_department", master_lists=entries) == [
        (0, "DEP-01", "Gerencia Ventas Planta", "Operativo", "Dirección"),
        (1, "DEP-02", "PostVentas", "Comercial", "Operativo"),
        (2, "DEP-03", "Dirección de ventas", "Administrativo", "Operativo"),
    ]


def test_headcount_plan_caps_managers_at_two_and_counts_only_active_employees(report):
    salary_band = {"salary_min": Decimal(100), "salary_max": Decimal(200)}
    jobs = [
        make_list_entry(1, "job", "Gerente de Zona", headcount=5, **salary_band),
        make_list_entry(2, "job", "Subgerente", headcount=5),
        make_list_entry(3, "job", "Director"),
    ]
    employees = [
        {"employee_id": n, "job_id": 1, "status": "Activo", "salary": salary}
        for n, salary in enumerate([Decimal(100), Decimal("200.01"), None])
    ]
    employees.append(
        {"employee_id": 9, "job_id": 1, "status": "activo", "salary": Decimal(1)}
    )
    assert report("headcount_plan", master_lists=jobs, employees=employees) == [
        (1, "Gerente de Zona", 2, 3, 0, Decimal("300.01"), 1),
        (2, "Subgerente", 5, 0, 5, 0, 0),
        (3, "Director", None, 0, None, 0, 0),
    ]


def test_delivery_distance_breaks_ties_by_lowest_depot_id_and_applies_5_km_minimum(
    report,
):
    coords = {"latitude": 18.0, "longitude": -70.0}
    actual = report(
        "delivery_distance",
        depots=[{"depot_id": 0}, {"depot_id": 2, **coords}, {"depot_id": 1, **coords}],
        provinces=[{"province_id": 1, "name": "Centro", "region": "Orvelia"}],
        outlets=[
            {"outlet_id": 1, "province_id": 1, **coords},
            {"outlet_id": 2, **coords},
            {"outlet_id": 3, **coords, "latitude": 19.0},
            {"outlet_id": 4, **coords, "latitude": 90.5},
        ],
    )
    road_km_per_degree = 111.19493 * 1.45
    assert actual == [
        (1, 1, 5.0, "Urbana Densa", 0.25),
        (2, 1, 5.0, "Urbana Estándar", approx(1 / 6)),
        (
            3,
            1,
            approx(road_km_per_degree),
            "Autopista",
            approx(road_km_per_degree / 70),
        ),
    ]
