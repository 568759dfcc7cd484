-- uses: churn_risk, open_invoices, moves
SELECT 'silent_outlet' AS alert_type, outlet_id AS subject_id, '' AS sku,
       days_silent::BIGINT AS measure
FROM churn_risk
WHERE days_silent BETWEEN 90 AND 365
UNION ALL
SELECT 'overdue_outlet', outlet_id, '', count(*)
FROM open_invoices
WHERE outlet_id IS NOT NULL AND due_on < DATE '2025-12-01'
GROUP BY outlet_id
UNION ALL
SELECT 'out_of_stock', depot_id, sku, sum(units_in - units_out)::BIGINT AS stock
FROM moves
WHERE year(move_date) <= 2025
GROUP BY depot_id, sku
HAVING stock <= 0
UNION ALL
SELECT 'failing_route', route_id, '', sum(stops_planned - stops_done)::BIGINT
FROM (SELECT DISTINCT * FROM trips)
WHERE route_id IS NOT NULL AND year(trip_date) = 2025 AND stops_done BETWEEN 0 AND stops_planned
GROUP BY route_id
HAVING 100 * sum(stops_done) < 85 * sum(stops_planned)
