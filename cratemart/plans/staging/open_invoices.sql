-- The invoices that were open on the report day. From the closing day on, all revisions count.
WITH revisions AS (
    SELECT *, DATE '2025-12-31' AS day, strftime(day, '%Y%m%d') >= '20251231' AS closed,
           closed OR CASE WHEN revision = 1 THEN created_on
                          WHEN status = 'Pagada' AND paid_on IS NOT NULL THEN paid_on
                          ELSE received_at::DATE END <= day AS holds
    FROM invoice_headers
)
SELECT invoice_id, outlet_id, created_on, due_on
FROM revisions
WHERE closed OR created_on <= day
WINDOW invoice AS (PARTITION BY invoice_id)
QUALIFY row_number() OVER (PARTITION BY invoice_id, revision) = 1
    AND if(bool_or(holds) OVER invoice,
           status = 'Emitida' AND revision = max(revision) FILTER (holds) OVER invoice,
           revision = min(revision) OVER invoice)
