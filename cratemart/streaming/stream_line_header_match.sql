SELECT DISTINCT line_id, invoice_id, sale_date, received_at
FROM invoice_lines l
WHERE NOT EXISTS (
    SELECT 1 FROM invoice_headers h
    WHERE h.invoice_id = l.invoice_id
      AND h.received_at BETWEEN l.received_at - INTERVAL 24 HOUR
                            AND l.received_at + INTERVAL 24 HOUR
)
