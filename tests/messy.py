"""Generate small synthetic raw tables covering the edge cases that the raw schemas allow.

Values have low cardinality, so ties and duplicates are common. The data deliberately includes
nulls in every nullable column, orphaned foreign keys, dates outside the accounting period or
exactly on thresholds, and malformed text.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

SKUS = [f"S{number}" for number in range(8)]
REGIONS = ["Orvelia", "Tesmara", "Sierra", "Llano"]
CHANNELS = ["Bodega", "Kiosco", "Hotel"]
JOB_TITLES = [
    "Vendedor de Camión",
    "vendedor de camión nocturno",
    "Vendedor Junior",
    "Supervisor de Ventas",
    "Gerente de Ventas",
    "Ejecutivo Comercial",
    "Director de Planta",
    "Analista kam",
    "Jefe de Turno",
    "Chofer",
]


class _MessyRandom(random.Random):
    def pick(self, *options):
        return None if self.random() < 0.08 else self.choice(options)

    def money(self, *amounts):
        return self.pick(*map(Decimal, amounts))

    def day(self):
        if self.random() < 0.15:
            return date(2025, 12, 31) - timedelta(
                self.choice([-1, 0, 29, 30, 31, 60, 61, 90, 365])
            )
        return date(2026, 2, 15) - timedelta(int(2000 * self.random() ** 1.5))

    def after(self, day):
        return self.pick(*(day + timedelta(days) for days in (-3, 0, 15, 30, 45, 400)))

    def arrival(self, day):
        hours = self.choice([-30, 0, 0, 12, 24, 36, 48, 191, 192, 2000])
        delay = timedelta(hours=hours, microseconds=self.randrange(2))
        return datetime.combine(day, time()) + delay

    def place(self):
        return {
            "latitude": self.pick(18.0, 18.45, 18.5, 19.1, 19.8, -18.3, 0.0, 95.0),
            "longitude": self.pick(-71.5, -70.2, -69.95, -69.9, -68.4, 0.0, 200.0),
        }

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def generate_messy_tables(seed):
    """Return each raw table as a list of dicts, keyed by table name."""
    rng = _MessyRandom(seed)
    invoices = {
        number: (rng.day(), rng.pick(*[1] * 9, *range(45))) for number in range(400)
    }
    return {
        "invoice_lines": rng.with_copies(
            [_generate_invoice_line(rng, n, invoices) for n in range(1500)]
        ),
        "invoice_headers": rng.with_copies(_generate_invoice_headers(rng, invoices)),
        "stock_moves": rng.with_copies(
            [_generate_stock_move(rng, n) for n in range(300)]
        ),
        "trips": rng.with_copies([_generate_trip(rng, n) for n in range(300)]),
        "office_records": rng.with_copies(
            [_generate_record(rng, n) for n in range(700)]
        ),
        "outlets": [_generate_outlet(rng, n) for n in range(1, 60) if n % 11],
        "employees": [_generate_employee(rng, n) for n in range(1, 70)],
        "vehicles": [_generate_vehicle(rng, n) for n in range(1, 70)],
        "products": [_generate_product(rng, sku) for sku in [*SKUS, *"tuvwxyz"]],
        "provinces": [_generate_province(rng, n) for n in range(1, 10)],
        "depots": [_generate_depot(rng, n) for n in range(1, 9)],
        "master_lists": _generate_master_lists(rng),
        "competitor_prices": rng.with_copies(
            [_generate_price(rng, n) for n in range(2000)]
        ),
        "outlet_contacts": rng.with_copies(
            [_generate_contact(rng, n, invoices) for n in range(400)]
        ),
    }


def _generate_price(rng, price_id):
    day = rng.day()
    return {
        "price_id": price_id,
        "seen_on": day,
        "province_id": rng.pick(1, 2, 3, 99),
        "brand": rng.pick("Rival", " RIVAL", "Otra", "otra", "", "nube"),
        "category": rng.pick("Refrescos", "refrescos", "Té", "Licor"),
        "litres": rng.pick(0.0, 0.33, 0.33, 2.0, 2.0),
        "price": rng.money("-1", "0", *["9.5", "10.05", "12"] * 4, "240"),
        "received_at": rng.arrival(day),
    }


def _generate_contact(rng, contact_id, invoices):
    day, outlet_id = (
        invoices[contact_id] if contact_id % 2 else (rng.day(), rng.pick(*range(70)))
    )
    return {
        "contact_id": contact_id,
        "contacted_at": datetime.combine(day, time(rng.choice([0, 9, 23]))),
        "outlet_id": outlet_id,
        "employee_id": rng.pick(1, 2, 3, 999),
        "kind": rng.pick("Visita", "llamada ", "Mensaje", ""),
        "outcome": rng.pick(
            "Pedido", "NO ATENDIÓ", " Cobro", "Sin Pedido", "Reclamo", "?", " "
        ),
        "follow_up_on": rng.after(day),
        "received_at": rng.arrival(day),
    }


def _generate_invoice_line(rng, index, invoices):
    invoice = rng.choice([0, *rng.sample(range(380), 9)])
    day, outlet_id = invoices[invoice if rng.random() < 0.9 else rng.randrange(400)]
    return {
        "line_id": index - 5,
        "invoice_id": invoice * 9001 - 9001,
        "sale_date": day,
        "outlet_id": outlet_id,
        "seller_id": rng.pick(*range(60, 72), 1, 2, 3),
        "depot_id": rng.pick(1, 1, 2, 3, 99),
        "route_id": rng.pick(*range(25)),
        "sku": rng.pick(*SKUS, "s1", "Ñ9"),
        "promo_id": rng.pick(None, None, None, 401, 402, 999),
        "ordered_qty": rng.pick(1, 3, 12),
        "quantity": rng.pick(-2, 0, 1, 1, 1, 3, 3, 3, 7, 7, 12, 5000),
        "unit_price": rng.money(
            "0", "-1", "0.01", "0.25", "10.05", "10.05", "99.99", "262144.13"
        ),
        "discount_pct": rng.money(
            "0", "0", "0.02", "0.05", "0.1", "0.5", "1", "1.0001", "-0.1"
        ),
        "isc_pct": rng.money("0", "0.1", "0.125"),
        "sale_type": rng.pick("Preventa", "Directa"),
        "received_at": rng.arrival(day),
    }


def _generate_invoice_headers(rng, invoices):
    return [
        {
            "invoice_id": invoice * 9001 - 9001,
            "revision": revision,
            "outlet_id": rng.pick(*[outlet_id] * 9, 2),
            "payment_type": rng.pick("Crédito", "Crédito", "Contado", "credito"),
            "payment_means": rng.pick("Efectivo", "Transferencia"),
            "status": rng.choice(
                ["Emitida", "Emitida", "Pagada", "Pagada", "Anulada", "pagada"]
            ),
            "created_on": day,
            "due_on": rng.after(day),
            "paid_on": rng.after(day),
            "recurring": rng.pick("true", " FALSE ", "yes", "1", "", "true\n"),
            "notes": rng.pick("", "nota"),
            "received_at": rng.arrival(day),
        }
        for invoice, (day, outlet_id) in invoices.items()
        for revision in rng.sample(
            [-1, 1, 2, 3, 127, 128], rng.choice([0, 1, 1, 1, 2, 4])
        )
    ]


def _generate_stock_move(rng, move_id):
    day = rng.day()
    return {
        "move_id": move_id,
        "move_date": day,
        "depot_id": rng.choice([1, 1, 1, 2, 7_000_000]),
        "sku": rng.choice(["S0", "S0", "S0", "S1", "S2", "s1"]),
        "units_in": rng.pick(0, 0, 10, 20, 30, -10),
        "units_out": rng.pick(0, 0, 10, 20, 20, -10),
        "unit_cost": rng.money("0", "3.33", "5", "120.5"),
        "received_at": rng.arrival(day),
    }


def _generate_trip(rng, trip_id):
    day = rng.day()
    return {
        "trip_id": trip_id,
        "trip_date": day,
        "route_id": rng.pick(*range(20, 30)),
        "depot_id": rng.pick(1, 2),
        "vehicle_id": rng.pick(1, 1, 2, 999),
        "driver_id": rng.pick(1, 999),
        "distance_km": rng.pick(-4.0, 0.0, 33.3, 120.0),
        "fuel_gallons": rng.pick(0.0, 2.5, 7.1),
        "fuel_cost": rng.money("0", "-20", "700.75"),
        "stops_planned": rng.pick(0, 20, 20, 20),
        "stops_done": rng.pick(-1, 0, 16, 17, 17, 20, 20, 65535),
        "hours": rng.pick(1.5, 6.25),
        "received_at": rng.arrival(day),
    }


def _generate_record(rng, record_id):
    kind = rng.choice(["purchase", "payslip", "incident", "reading"])
    day = rng.day()
    payloads = {
        "purchase": {
            "material": rng.pick("Azúcar", "azúcar", "Resina"),
            "kg": rng.pick(0.0, -1.0, 12.5, 400.0),
            "cost": rng.money("0", "-100", "100", "100", "200"),
            "terms_days": rng.pick(-5, 0, 1, 30, 90),
        },
        "payslip": {
            **{
                part: rng.money("0", "250.5", "9000")
                for part in ("base", "commission", "bonus")
            },
            "deductions": rng.money("10", "99999"),
            "hours": rng.pick(160, 2**31 - 1),
            "overtime": rng.pick(0, 12),
        },
        "incident": {
            "area": rng.pick("Ventas", "ventas", "Unknown"),
            "incident_type": rng.pick("Derrame"),
            "severity": rng.pick(
                "Bajo", " MEDIO ", "alto", "CRÍTICO", "Critico", "\tAlto"
            ),
            "cost": rng.money("0", "150.25"),
            "hours": rng.pick(0.5, 8.0),
            "description": rng.pick("", "texto"),
        },
        "reading": {
            metric: rng.pick(None, 0.0, 1.5, 40.0)
            for metric in ("water_m3", "energy_kwh", "waste_kg", "co2_ton")
        },
    }
    payload_kind = rng.choice([*[kind] * 12, *payloads])
    return {
        "record_id": record_id,
        "kind": kind,
        "record_date": day,
        "depot_id": rng.pick(1, 1, 2),
        "supplier_id": rng.pick(*range(25)),
        "employee_id": rng.pick(1, 2, 3, 999),
        payload_kind: payloads[payload_kind],
        "received_at": rng.arrival(day),
    }


def _generate_outlet(rng, outlet_id):
    return {
        "outlet_id": outlet_id,
        "name": rng.pick("", " Punto ", "Kiosco 🥤"),
        "province_id": rng.pick(*range(1, 8), 99),
        "channel_id": rng.pick(100, 101, 102, 103, 401),
        "segment": rng.pick("A", " b ", "C+", "c-", "D", "E", "Z", ""),
        "signup_date": rng.pick(date(2011, 5, 1), date(2024, 12, 31), date(2025, 1, 1)),
        "active": rng.pick(True, True, True, False),
        **rng.place(),
    }


def _generate_employee(rng, emp_id):
    return {
        "employee_id": emp_id,
        "full_name": rng.pick(f"Persona {emp_id}"),
        "job_id": rng.pick(*range(600, 600 + len(JOB_TITLES)), 100),
        "province_id": rng.pick(*range(1, 8), 99),
        "depot_id": rng.pick(None, 1, 1, 2, 3, 4, 5, 99),
        "reports_to": rng.pick(
            *[emp_id - 1] * 8, emp_id, emp_id + 2, rng.randrange(70), 999
        ),
        "hire_date": rng.pick(rng.day()),
        "salary": rng.money("19999.99", "20000", "30000", "455700.01"),
        "status": rng.pick(*["Activo"] * 6, "activo", "Activo ", "Retirado"),
        "contract_type": rng.pick("Temporal"),
    }


def _generate_vehicle(rng, vehicle_id):
    return {
        "vehicle_id": vehicle_id,
        "depot_id": rng.pick(1, 1, 1, 2, 2, 3, 4, 6, 99),
        "plate": rng.pick("AB-1", "ab-1", f"P{vehicle_id}"),
        "model": rng.pick("Ligero", "Pesado"),
        "vehicle_type": rng.pick("Camión"),
        "capacity_ton": rng.pick(0.4, 11.5),
        "km_per_litre": rng.pick(3.1),
        "daily_cost": rng.money("100", "333.33"),
        "model_year": rng.pick(
            "2019", " +2020 ", "-7", "32768", "2019.0", "2019\n", "٢٠١٩", ""
        ),
        "odometer_km": rng.pick(
            "0" * 25 + "12", "12,500", "9223372036854775808", "1e3", "80"
        ),
        "has_gps": rng.pick("true", " False", "t", "sí"),
        "status": rng.pick(*["Operativo"] * 5, "OPERATIVO", "En Taller", "Baja"),
        "acquired_on": rng.pick(rng.day()),
        "cost": rng.money("0", "0.06", "1000.01", "6204385.35"),
        "residual_value": rng.money("-5", "0", "100", "9999999"),
        "life_years": rng.pick(0, 1, 3, 7, 2**31 - 1),
    }


def _generate_product(rng, sku):
    return {
        "sku": sku,
        "name": rng.pick(f"Bebida {sku}"),
        "brand": rng.pick("Ríosol", "RÍOSOL", " Ríosol", "Nube", "Palma"),
        "category": rng.pick(
            *["Refrescos"] * 5, "Té", "Isotónicos", "RTD Café", "Unknown"
        ),
        "litres": rng.pick(0.0, 0.33, 0.33, 2.0, 2.0),
        "units_per_case": (None, 0, 6, 24)[ord(sku[-1]) % 4],
        "list_price": rng.money("10", "99.99"),
        "unit_cost": rng.money("0", "4.07", "60"),
        "weight": rng.pick(0.0, 0.125, 0.25, -0.125),
    }


def _generate_province(rng, province_id):
    return {
        "province_id": province_id,
        "name": f"Provincia {province_id % 7}",
        "region": None if province_id == 2 else rng.pick(*REGIONS),
        "population": rng.pick(5, 29, 1_000_000),
        "area_km2": rng.pick(0, 4, 20, 333),
        "weight": rng.pick(0.0, 0.125, 0.25, 0.25, -0.125),
        **rng.place(),
    }


def _generate_depot(rng, depot_id):
    return {
        "depot_id": depot_id,
        "name": rng.pick(f"Centro {depot_id}"),
        "province_name": (
            f"Provincia {depot_id}" if depot_id < 5 else rng.pick("PROVINCIA 3")
        ),
        "site_type": rng.pick("cruce de ANDÉN", "Anexo PRINCIPAL", "édificio", ""),
        "capacity_pallets": rng.pick(-70, 320, 649, 9000),
        "status": rng.pick("Activo", "En Obras"),
        **rng.place(),
    }


def _generate_master_lists(rng):
    holidays = [date(2020, 12, 31), date(2026, 1, 1), None]
    holidays += [date(2024, 3, day) for day in (1, 1, 2, 4)] + [
        rng.day() for _ in range(40)
    ]
    weights = (0.0, 0.25, 0.25, 0.48, 0.53, -0.25)
    master_lists = {
        "holiday": [
            {"name": f"Fiesta {n}", "holiday_date": d} for n, d in enumerate(holidays)
        ],
        "channel": [
            {
                "name": name,
                "weight": weight,
                "flag": rng.pick(True, False),
                "segments": segments,
            }
            for name, weight, segments in zip(
                [*CHANNELS, "Bodega", "Otro"],
                [0.5, 0.25, None, 0.22, 0.0],
                [["A", None, "B", "A"], [], None, [None], [""]],
            )
        ],
        "segment": [
            {"name": name, "parent": parent, "weight": rng.pick(*weights)}
            for parent in ["Bodega", "Kiosco", "bodega", None]
            for name in ["A", "A", "C+", "E"]
        ],
        "income": [
            {"name": name, "parent": parent, "weight": rng.pick(*weights)}
            for parent in [*REGIONS[:2], None]
            for name in ["Alto", "Medio", "Bajo"]
        ],
        "promotion": [
            {"name": "2 por 1", "rate": Decimal("0.25"), "pct": None},
            {"name": "100% 'gratis'", "rate": None, "pct": 8},
            {"name": "Verano", "rate": Decimal("-0.1"), "pct": -12_345_678},
        ],
        "department": [
            {"name": name}
            for name in [
                "Ventas_Norte",
                "Ventas Norte",
                "Gerencia_Logistica_Ventas",
                "Dirección",
            ]
        ],
        "job": [
            {
                "name": title,
                "parent": rng.pick(
                    "Ventas_Norte", "Gerencia Logistica_Ventas", "Dirección", "x"
                ),
                "salary_min": rng.money("20000"),
                "salary_max": rng.money("30000", "30000.01"),
                "headcount": rng.pick(1, 5, 40),
            }
            for title in JOB_TITLES
        ],
        "profile": [
            {
                "name": name,
                "parent": rng.pick("Calle"),
                "monthly_target": rng.money("0", "5000"),
                "rate": rng.money("0.005", "0.025"),
                "flag": name.startswith("Gerente") or rng.pick(False),
                "visits": rng.pick(10, 40),
            }
            for name in [
                "CAMIÓN",
                "Vendedor de Camión",
                "Vendedor de Camión",
                "Gerente de",
                "Vendedor_Preventista",
                "ka",
            ]
        ],
        "excise": [
            {
                "name": rng.choice(["ríosol", "Nube"]),
                "parent": rng.pick("csd", "CSD", "OTRO", "Isotónico", "RTD Café"),
                "flag": rng.pick(True, False),
                "rate": rng.money("0.1", "0.1", "0.125"),
            }
            for _ in range(12)
        ],
    }
    entries = [
        {"entry_id": 100 * list_index + entry_index, "list_name": list_name, **entry}
        for list_index, (list_name, list_entries) in enumerate(master_lists.items())
        for entry_index, entry in enumerate(list_entries)
    ]
    rng.shuffle(entries)
    return entries
