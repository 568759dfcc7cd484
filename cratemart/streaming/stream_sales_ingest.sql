-- uses: sales
SELECT date_trunc('month', l.sale_date)::DATE AS month_start,
       CASE WHEN coalesce(l.quantity, 0) <= 0 THEN 'bad_quantity'
            WHEN coalesce(l.unit_price, 0) <= 0 THEN 'bad_price'
            WHEN l.discount_pct NOT BETWEEN 0 AND 1 THEN 'bad_discount'
            ELSE 'loaded'
       END AS outcome,
       count(*) AS line_count,
       sum(net)::DECIMAL(18, 2) AS net
FROM (SELECT DISTINCT * FROM invoice_lines) l LEFT JOIN sales USING (line_id)
GROUP BY ALL
