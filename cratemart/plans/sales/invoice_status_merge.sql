-- uses: current_invoices
WITH first_load AS (
    SELECT invoice_id, max(revision) AS loaded
    FROM invoice_headers
    WHERE received_at < TIMESTAMP '2025-01-01'
    GROUP BY ALL
)
SELECT invoice_id, revision, outlet_id, status, payment_means, due_on, paid_on,
       CASE WHEN loaded IS NULL THEN 'inserted' WHEN revision > loaded THEN 'updated' ELSE 'kept'
       END AS merge_action
FROM current_invoices LEFT JOIN first_load USING (invoice_id)
