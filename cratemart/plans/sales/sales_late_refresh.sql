-- uses: sales
SELECT date_trunc('month', sale_date)::DATE AS month_start,
       count(*) FILTER (early) AS lines_before,
       coalesce(sum(net) FILTER (early), 0)::DECIMAL(18, 2) AS net_before,
       count(*) AS lines_after,
       sum(net)::DECIMAL(18, 2) AS net_after,
       count(*) > count(*) FILTER (early) AS refreshed
FROM (SELECT *, received_at < TIMESTAMP '2025-12-01' AS early FROM sales)
GROUP BY ALL
