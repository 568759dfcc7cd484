-- uses: current_invoices
SELECT outlet_id,
       count(*) AS invoice_count,
       count(*) FILTER (status = 'Emitida') AS open_count,
       count(*) FILTER (status = 'Pagada') AS paid_count,
       count(*) FILTER (status = 'Anulada') AS void_count,
       min(due_on) FILTER (status = 'Emitida') AS oldest_due
FROM current_invoices
WHERE outlet_id IS NOT NULL
GROUP BY ALL
