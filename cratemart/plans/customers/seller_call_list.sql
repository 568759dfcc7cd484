-- uses: sales, churn_risk
WITH last_sellers AS (
    SELECT outlet_id, seller_id
    FROM sales
    WHERE seller_id IS NOT NULL AND year(sale_date) <= 2025
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY sale_date DESC, line_id DESC) = 1
)
SELECT seller_id,
       (row_number() OVER (PARTITION BY seller_id ORDER BY net_2025 DESC, outlet_id))::INT
           AS call_rank,
       outlet_id, name AS outlet_name, days_silent, net_2025
FROM churn_risk JOIN outlets USING (outlet_id) JOIN last_sellers USING (outlet_id)
WHERE active IS NOT FALSE AND risk_ratio >= 1.5 AND net_2025 > 0
QUALIFY call_rank <= 5
