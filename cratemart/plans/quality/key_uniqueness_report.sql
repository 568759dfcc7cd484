WITH checked(table_name, key_column) AS (
    VALUES ('invoice_lines', 'line_id'), ('invoice_headers', 'invoice_id'),
           ('stock_moves', 'move_id'), ('trips', 'trip_id'), ('office_records', 'record_id'),
           ('outlets', 'outlet_id'), ('vehicles', 'plate'), ('products', 'sku'),
           ('provinces', 'province_id'), ('provinces', 'name')
), keys(key_column, is_null, row_count, variants) AS (
    SELECT 'line_id', line_id IS NULL, count(*), count(DISTINCT t)
    FROM invoice_lines t GROUP BY line_id
    UNION ALL SELECT 'invoice_id', invoice_id IS NULL, count(*), count(DISTINCT t)
    FROM invoice_headers t GROUP BY invoice_id
    UNION ALL SELECT 'move_id', move_id IS NULL, count(*), count(DISTINCT t)
    FROM stock_moves t GROUP BY move_id
    UNION ALL SELECT 'trip_id', trip_id IS NULL, count(*), count(DISTINCT t)
    FROM trips t GROUP BY trip_id
    UNION ALL SELECT 'record_id', record_id IS NULL, count(*), count(DISTINCT t)
    FROM office_records t GROUP BY record_id
    UNION ALL SELECT 'outlet_id', outlet_id IS NULL, count(*), count(DISTINCT t)
    FROM outlets t GROUP BY outlet_id
    UNION ALL SELECT 'plate', plate IS NULL, count(*), count(DISTINCT t)
    FROM vehicles t GROUP BY plate
    UNION ALL SELECT 'sku', sku IS NULL, count(*), count(DISTINCT t)
    FROM products t GROUP BY sku
    UNION ALL SELECT 'province_id', province_id IS NULL, count(*), count(DISTINCT t)
    FROM provinces t GROUP BY province_id
    UNION ALL SELECT 'name', name IS NULL, count(*), count(DISTINCT t)
    FROM provinces t GROUP BY name
)
SELECT table_name, key_column,
       coalesce(sum(k.row_count), 0)::BIGINT AS row_count,
       coalesce(sum(k.row_count) FILTER (is_null), 0)::BIGINT AS null_keys,
       count(*) FILTER (NOT is_null) AS distinct_keys,
       count(*) FILTER (NOT is_null AND k.row_count > 1) AS repeated_keys,
       coalesce(sum(k.row_count - 1) FILTER (NOT is_null), 0)::BIGINT AS surplus_rows,
       count(*) FILTER (NOT is_null AND variants > 1) AS conflicting_keys,
       surplus_rows = 0 AS is_unique
FROM checked LEFT JOIN keys k USING (key_column)
GROUP BY table_name, key_column
