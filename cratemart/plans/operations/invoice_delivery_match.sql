-- uses: sales
WITH invoices AS (
    SELECT invoice_id, sale_date, seller_id, depot_id, route_id,
           sum(s.net) OVER (PARTITION BY invoice_id)::DECIMAL(18, 2) AS net
    FROM sales s
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY sale_date, line_id) = 1
)
SELECT i.*, trip_id, vehicle_id, driver_id, (trip_date - sale_date)::INT AS days_to_deliver,
       CASE WHEN i.route_id IS NULL THEN 'no_route' WHEN trip_id IS NULL THEN 'no_trip'
            ELSE 'matched' END AS match_status
FROM invoices i
LEFT JOIN trips t ON t.route_id = i.route_id AND trip_date BETWEEN sale_date AND sale_date + 3
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY trip_date, trip_id) = 1
