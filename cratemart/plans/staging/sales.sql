-- Every sale once, with its amounts in whole cents.
SELECT *,
       round(net * coalesce(isc_pct, 0), 2) AS isc,
       round(net * 0.18, 2) AS itbis
FROM (
    SELECT DISTINCT *,
           quantity * unit_price::DECIMAL(24, 2) AS gross,
           round(quantity * unit_price::DECIMAL(24, 2) * (1 - coalesce(discount_pct, 0)), 2) AS net
    FROM invoice_lines
    WHERE quantity > 0 AND unit_price > 0 AND coalesce(discount_pct, 0) BETWEEN 0 AND 1
)
