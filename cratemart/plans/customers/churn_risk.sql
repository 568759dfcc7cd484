-- uses: sales
SELECT outlet_id,
       count(DISTINCT sale_date) AS purchase_days,
       max(sale_date) AS last_purchase,
       (DATE '2025-12-31' - last_purchase)::INT AS days_silent,
       (last_purchase - min(sale_date)) / nullif(purchase_days - 1, 0) AS mean_gap,
       days_silent * (purchase_days - 1) / nullif(last_purchase - min(sale_date), 0) AS risk_ratio,
       CASE WHEN risk_ratio >= 3 THEN 'high'
            WHEN risk_ratio >= 1.5 THEN 'medium'
            WHEN risk_ratio IS NOT NULL THEN 'low'
            ELSE 'unrated'
       END AS risk_level,
       sum(if(year(sale_date) = 2025, net, 0))::DECIMAL(18, 2) AS net_2025
FROM sales
WHERE outlet_id IS NOT NULL AND year(sale_date) <= 2025
GROUP BY outlet_id
