-- uses: current_invoices
WITH counts(table_name, checked, rule_name, failed) AS (
    SELECT 'invoice_lines', count(*),
           unnest(['incomplete', 'quantity', 'price', 'discount', 'early', 'header_mismatch']),
           unnest([
               count(*) FILTER (
                   l.outlet_id IS NULL OR sku IS NULL OR quantity IS NULL OR unit_price IS NULL),
               count(*) FILTER (quantity <= 0),
               count(*) FILTER (unit_price <= 0),
               count(*) FILTER (discount_pct < 0 OR discount_pct > 1),
               count(*) FILTER (l.received_at < sale_date),
               count(*) FILTER (sale_date <> created_on OR l.outlet_id <> h.outlet_id)])
    FROM invoice_lines l LEFT JOIN current_invoices h USING (invoice_id)
    UNION ALL
    SELECT 'invoice_headers', count(*), unnest(['dates', 'paid_undated']),
           unnest([count(*) FILTER (due_on < created_on OR paid_on < created_on),
                   count(*) FILTER (status = 'Pagada' AND paid_on IS NULL)])
    FROM invoice_headers
    UNION ALL
    SELECT 'trips', count(*), unnest(['stops', 'distance']),
           unnest([count(*) FILTER (stops_done > stops_planned),
                   count(*) FILTER (distance_km <= 0)])
    FROM trips
    UNION ALL
    SELECT 'outlets', count(*), 'coordinates',
           count(*) - count(*) FILTER (
               latitude BETWEEN 18 AND 19.8 AND longitude BETWEEN -71.5 AND -68.5)
    FROM outlets
    UNION ALL
    SELECT 'depots', count(*), 'coordinates',
           count(*) - count(*) FILTER (
               latitude BETWEEN 18 AND 19.8 AND longitude BETWEEN -71.5 AND -68.5)
    FROM depots
)
SELECT table_name, rule_name, checked, failed, (checked - failed) / nullif(checked, 0) AS pass_rate
FROM counts
