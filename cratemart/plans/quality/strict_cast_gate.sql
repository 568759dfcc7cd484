WITH columns(table_name, column_name, target_type) AS (
    VALUES ('trips', 'stops_planned', 'smallint'), ('trips', 'stops_done', 'smallint'),
           ('vehicles', 'model_year', 'smallint'), ('vehicles', 'odometer_km', 'bigint'),
           ('vehicles', 'has_gps', 'boolean'), ('invoice_headers', 'recurring', 'boolean'),
           ('invoice_lines', 'unit_price', 'float'), ('employees', 'salary', 'float'),
           ('vehicles', 'cost', 'float'), ('trips', 'fuel_cost', 'float')
), texts(column_name, text) AS (
    SELECT unnest(['stops_planned', 'stops_done', 'fuel_cost']),
           unnest([stops_planned::VARCHAR, stops_done::VARCHAR, fuel_cost::VARCHAR])
    FROM trips
    UNION ALL
    SELECT unnest(['model_year', 'odometer_km', 'has_gps', 'cost']),
           trim(unnest([model_year, odometer_km, has_gps, cost::VARCHAR]), ' ')
    FROM vehicles
    UNION ALL SELECT 'recurring', trim(recurring, ' ') FROM invoice_headers
    UNION ALL SELECT 'unit_price', unit_price::VARCHAR FROM invoice_lines
    UNION ALL SELECT 'salary', salary::VARCHAR FROM employees
), counted AS (
    SELECT table_name, column_name, target_type,
           count(text) AS checked,
           count(text) - count(*) FILTER (CASE target_type
               WHEN 'boolean' THEN lower(text) IN ('true', 'false')
               WHEN 'float' THEN abs(try_cast(text AS FLOAT)::DOUBLE * 100
                                     - try_cast(replace(text, '.', '') AS DOUBLE)) < 0.5
               ELSE regexp_full_match(text, '[+-]?[0-9]+')
                    AND try_cast(text AS BIGINT) IS NOT NULL
                    AND (target_type = 'bigint' OR try_cast(text AS SMALLINT) IS NOT NULL)
           END) AS failed
    FROM columns LEFT JOIN texts USING (column_name)
    GROUP BY ALL
)
SELECT *, sum(failed) OVER (PARTITION BY table_name) = 0 AS table_publishable FROM counted
