-- Per raw table: the rows that are left without re-sent ones, and how many those were.
SELECT table_name, row_count, raw_rows - row_count AS copies
FROM (
    SELECT 'invoice_lines', count(DISTINCT line_id), count(*) FROM invoice_lines
    UNION ALL
    SELECT 'invoice_headers', count(DISTINCT (invoice_id, revision)), count(*) FROM invoice_headers
    UNION ALL
    SELECT 'stock_moves', count(DISTINCT move_id), count(*) FROM stock_moves
    UNION ALL
    SELECT 'trips', count(DISTINCT trip_id), count(*) FROM trips
    UNION ALL
    SELECT 'office_records', count(DISTINCT record_id), count(*) FROM office_records
    UNION ALL
    SELECT 'competitor_prices', count(DISTINCT price_id), count(*) FROM competitor_prices
    UNION ALL
    SELECT 'outlet_contacts', count(DISTINCT contact_id), count(*) FROM outlet_contacts
    UNION ALL
    SELECT 'outlets', count(*), count(*) FROM outlets
    UNION ALL
    SELECT 'employees', count(*), count(*) FROM employees
    UNION ALL
    SELECT 'vehicles', count(*), count(*) FROM vehicles
    UNION ALL
    SELECT 'products', count(*), count(*) FROM products
    UNION ALL
    SELECT 'provinces', count(*), count(*) FROM provinces
    UNION ALL
    SELECT 'depots', count(*), count(*) FROM depots
    UNION ALL
    SELECT 'master_lists', count(*), count(*) FROM master_lists
) counts(table_name, row_count, raw_rows)
