-- uses: sales, current_invoices
SELECT *, net::DOUBLE / nullif(sum(net) OVER (PARTITION BY month_start, depot_id), 0) AS net_share
FROM (
    SELECT date_trunc('month', sale_date)::DATE AS month_start, depot_id,
           coalesce(sale_type, 'Unknown') AS sale_type,
           coalesce(payment_type, 'Unknown') AS payment_type,
           coalesce(payment_means, 'Unknown') AS payment_means,
           count(*) AS line_count, count(DISTINCT invoice_id) AS invoice_count,
           sum(quantity)::BIGINT AS units, sum(s.net)::DECIMAL(18, 2) AS net,
           sum(if(status = 'Emitida', s.net, 0))::DECIMAL(18, 2) AS unpaid_net
    FROM sales s LEFT JOIN current_invoices USING (invoice_id)
    WHERE status IS DISTINCT FROM 'Anulada'
    GROUP BY 1, 2, 3, 4, 5
)
