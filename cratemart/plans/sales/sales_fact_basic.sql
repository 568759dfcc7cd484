SELECT DISTINCT line_id, sale_date, sku, unit_price, quantity,
       (quantity * unit_price)::DECIMAL(18, 2) AS gross,
       (quantity * unit_price::DECIMAL(24, 2) * 0.18)::DECIMAL(24, 4) AS itbis,
       (quantity * unit_price::DECIMAL(24, 2) * 0.95)::DECIMAL(24, 4) AS net
FROM invoice_lines
