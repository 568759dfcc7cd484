-- The highest revision of every invoice.
SELECT *
FROM invoice_headers
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY revision DESC) = 1
