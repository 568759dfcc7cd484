-- uses: sales, current_invoices
SELECT invoice_id, i.outlet_id, payment_type, payment_means, status, created_on, due_on, paid_on,
       count(line_id) AS line_count,
       coalesce(sum(s.gross), 0)::DECIMAL(18, 2) AS gross,
       coalesce(sum(s.gross - s.net), 0)::DECIMAL(18, 2) AS discount,
       coalesce(sum(s.net), 0)::DECIMAL(18, 2) AS net,
       coalesce(sum(s.isc), 0)::DECIMAL(18, 2) AS isc,
       coalesce(sum(s.itbis), 0)::DECIMAL(18, 2) AS itbis,
       coalesce(sum(s.net + s.isc + s.itbis), 0)::DECIMAL(18, 2) AS payable
FROM current_invoices i LEFT JOIN sales s USING (invoice_id)
GROUP BY ALL
