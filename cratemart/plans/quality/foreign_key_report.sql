WITH links(table_name, column_name, target) AS (
    VALUES ('invoice_lines', 'invoice_id', 'invoice_headers'),
           ('invoice_lines', 'outlet_id', 'outlets'), ('invoice_lines', 'seller_id', 'employees'),
           ('invoice_lines', 'depot_id', 'depots'), ('invoice_lines', 'sku', 'products'),
           ('invoice_lines', 'promo_id', 'list promotion'),
           ('outlets', 'province_id', 'provinces'), ('outlets', 'channel_id', 'list channel'),
           ('employees', 'job_id', 'list job'), ('employees', 'reports_to', 'employees'),
           ('vehicles', 'depot_id', 'depots'), ('trips', 'vehicle_id', 'vehicles'),
           ('trips', 'driver_id', 'employees'), ('stock_moves', 'sku', 'products')
), used(table_name, column_name, value) AS (
    SELECT 'invoice_lines',
           unnest(['invoice_id', 'outlet_id', 'seller_id', 'depot_id', 'promo_id']),
           unnest([invoice_id, outlet_id, seller_id, depot_id, promo_id])::VARCHAR
    FROM invoice_lines
    UNION ALL SELECT 'invoice_lines', 'sku', sku FROM invoice_lines
    UNION ALL SELECT 'outlets', unnest(['province_id', 'channel_id']),
                     unnest([province_id, channel_id]) FROM outlets
    UNION ALL SELECT 'employees', unnest(['job_id', 'reports_to']),
                     unnest([job_id, reports_to]) FROM employees
    UNION ALL SELECT 'vehicles', 'depot_id', depot_id FROM vehicles
    UNION ALL SELECT 'trips', unnest(['vehicle_id', 'driver_id']),
                     unnest([vehicle_id, driver_id]) FROM trips
    UNION ALL SELECT 'stock_moves', 'sku', sku FROM stock_moves
), known(target, key) AS (
    SELECT 'products', sku FROM products
    UNION SELECT 'invoice_headers', invoice_id FROM invoice_headers
    UNION SELECT 'outlets', outlet_id FROM outlets
    UNION SELECT 'employees', employee_id FROM employees
    UNION SELECT 'depots', depot_id FROM depots
    UNION SELECT 'provinces', province_id FROM provinces
    UNION SELECT 'vehicles', vehicle_id FROM vehicles
    UNION SELECT 'list ' || list_name, entry_id FROM master_lists
)
SELECT l.table_name, l.column_name,
       count(u.table_name) AS row_count,
       count(u.table_name) - count(value) AS null_rows,
       count(value) FILTER (key IS NULL) AS orphan_rows,
       count(DISTINCT value) FILTER (key IS NULL) AS orphan_keys,
       orphan_rows = 0 AS intact
FROM links l
LEFT JOIN used u ON u.table_name = l.table_name AND u.column_name = l.column_name
LEFT JOIN known k ON k.target = l.target AND key = value
GROUP BY l.table_name, l.column_name
