-- uses: located_sales, current_invoices
SELECT line_id, invoice_id, sale_date,
       strftime(sale_date, '%Y%m%d')::INT AS time_id,
       s.outlet_id, seller_id, depot_id, route_id, sku, promo_id, channel_id, province_id,
       status AS invoice_status,
       quantity,
       s.gross::DECIMAL(18, 2) AS gross,
       (s.gross - s.net)::DECIMAL(18, 2) AS discount,
       s.net::DECIMAL(18, 2) AS net,
       s.isc::DECIMAL(18, 2) AS isc,
       s.itbis::DECIMAL(18, 2) AS itbis,
       s.cost::DECIMAL(18, 2) AS cost,
       (s.net - s.cost)::DECIMAL(18, 2) AS margin
FROM located_sales s LEFT JOIN current_invoices USING (invoice_id)
