-- uses: purchases
SELECT material, supplier_id,
       count(*) AS order_count,
       sum(cost)::DECIMAL(18, 2) AS spend,
       sum(cost) FILTER (cost > 0 AND kg > 0) / sum(kg) FILTER (cost > 0 AND kg > 0) AS cost_per_kg,
       (sum(cost) / nullif(sum(sum(cost)) OVER (PARTITION BY material), 0))::DOUBLE AS spend_share,
       rank() OVER (PARTITION BY material ORDER BY sum(cost) DESC) AS spend_rank
FROM purchases
WHERE material IS NOT NULL AND supplier_id IS NOT NULL AND cost IS NOT NULL
GROUP BY material, supplier_id
