"""Declared schemas of the raw tables.

The first seven are feeds: they grow daily and contain late-arriving rows and exact duplicates.
Outlets, employees and vehicles are master tables that grow with the business. Products, provinces,
depots and master lists are small, manually maintained reference tables.
"""

# Maps each feed with a single-column key to its (key column, business date column).
EVENT_FEEDS = {
    "invoice_lines": ("line_id", "sale_date"),
    "stock_moves": ("move_id", "move_date"),
    "trips": ("trip_id", "trip_date"),
    "office_records": ("record_id", "record_date"),
    "competitor_prices": ("price_id", "seen_on"),
    "outlet_contacts": ("contact_id", "contacted_at"),
}

# Key column metadata that marks a feed as already deduplicated.
UNIQUE_METADATA = {"unique": True}

RAW_SCHEMAS = {
    "invoice_lines": """
        line_id bigint, invoice_id bigint, sale_date date, outlet_id bigint, seller_id bigint,
        depot_id bigint, route_id bigint, sku string, promo_id bigint, ordered_qty int,
        quantity int, unit_price decimal(12,2), discount_pct decimal(5,4), isc_pct decimal(5,4),
        sale_type string, received_at timestamp_ntz
    """,
    "invoice_headers": """
        invoice_id bigint, revision int, outlet_id bigint, payment_type string,
        payment_means string, status string, created_on date, due_on date, paid_on date,
        recurring string, notes string, received_at timestamp_ntz
    """,
    "stock_moves": """
        move_id bigint, move_date date, depot_id bigint, sku string, units_in int, units_out int,
        unit_cost decimal(12,2), received_at timestamp_ntz
    """,
    "trips": """
        trip_id bigint, trip_date date, route_id bigint, depot_id bigint, vehicle_id bigint,
        driver_id bigint, distance_km double, fuel_gallons double, fuel_cost decimal(12,2),
        stops_planned int, stops_done int, hours double, received_at timestamp_ntz
    """,
    "office_records": """
        record_id bigint, kind string, record_date date, depot_id bigint, supplier_id bigint,
        employee_id bigint,
        purchase struct<material: string, kg: double, cost: decimal(12,2), terms_days: int>,
        payslip struct<base: decimal(12,2), commission: decimal(12,2), bonus: decimal(12,2),
                       deductions: decimal(12,2), hours: int, overtime: int>,
        incident struct<area: string, incident_type: string, severity: string,
                        cost: decimal(12,2), hours: double, description: string>,
        reading struct<water_m3: double, energy_kwh: double, waste_kg: double, co2_ton: double>,
        received_at timestamp_ntz
    """,
    "competitor_prices": """
        price_id bigint, seen_on date, province_id bigint, brand string, category string,
        litres double, price decimal(12,2), received_at timestamp_ntz
    """,
    "outlet_contacts": """
        contact_id bigint, contacted_at timestamp_ntz, outlet_id bigint, employee_id bigint,
        kind string, outcome string, follow_up_on date, received_at timestamp_ntz
    """,
    "outlets": """
        outlet_id bigint, name string, province_id bigint, channel_id bigint, segment string,
        signup_date date, active boolean, latitude double, longitude double
    """,
    "employees": """
        employee_id bigint, full_name string, job_id bigint, province_id bigint, depot_id bigint,
        reports_to bigint, hire_date date, salary decimal(12,2), status string,
        contract_type string
    """,
    "vehicles": """
        vehicle_id bigint, depot_id bigint, plate string, model string, vehicle_type string,
        capacity_ton double, km_per_litre double, daily_cost decimal(12,2), model_year string,
        odometer_km string, has_gps string, status string, acquired_on date, cost decimal(12,2),
        residual_value decimal(12,2), life_years int
    """,
    "products": """
        sku string, name string, brand string, flavor string, category string, litres double,
        package string, units_per_case int, list_price decimal(12,2), unit_cost decimal(12,2),
        weight double
    """,
    "provinces": """
        province_id bigint, name string, region string, population int, area_km2 int,
        latitude double, longitude double, weight double
    """,
    "depots": """
        depot_id bigint, name string, province_name string, site_type string, latitude double,
        longitude double, capacity_pallets int, status string
    """,
    "master_lists": """
        entry_id bigint, list_name string, name string, parent string, holiday_date date,
        weight double, rate decimal(5,4), pct int, flag boolean, segments array<string>,
        salary_min decimal(12,2), salary_max decimal(12,2), headcount int,
        monthly_target decimal(12,2), visits int
    """,
}
