-- uses: dim_invoice, open_invoices
SELECT invoice_id, outlet_id, due_on,
       (DATE '2025-12-31' - due_on)::INT AS days_overdue,
       CASE WHEN days_overdue > 90 THEN 'over_90'
            WHEN days_overdue > 60 THEN '61-90'
            WHEN days_overdue > 30 THEN '31-60'
            WHEN days_overdue > 0 THEN '1-30'
            WHEN due_on IS NOT NULL THEN 'current'
            ELSE 'no_due_date'
       END AS bucket,
       payable AS amount_due
FROM open_invoices JOIN (SELECT invoice_id, payable FROM dim_invoice) USING (invoice_id)
WHERE created_on <= DATE '2025-12-31'
