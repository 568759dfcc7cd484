-- uses: dim_invoice
WITH credit AS (
    SELECT created_on, due_on, net,
           if(status = 'Pagada', greatest(coalesce(paid_on, created_on), created_on), NULL)
               AS settled_on
    FROM dim_invoice
    WHERE payment_type = 'Crédito' AND status IN ('Emitida', 'Pagada')
), standing AS (
    SELECT last_day(month) AS month_end, credit.*,
           created_on IS NOT NULL AND (settled_on IS NULL OR settled_on > month_end) AS is_open,
           last_day(settled_on) = month_end AS is_settled
    FROM range(DATE '2021-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) months(month)
    LEFT JOIN credit ON created_on <= last_day(month)
)
SELECT month_end,
       count(*) FILTER (is_open) AS open_invoices,
       coalesce(sum(net) FILTER (is_open), 0)::DECIMAL(18, 2) AS open_net,
       coalesce(sum(net) FILTER (is_open AND due_on < month_end), 0)::DECIMAL(18, 2) AS overdue_net,
       count(*) FILTER (is_settled) AS settled_invoices,
       avg(settled_on - created_on) FILTER (is_settled) AS mean_days_to_pay
FROM standing
GROUP BY ALL
