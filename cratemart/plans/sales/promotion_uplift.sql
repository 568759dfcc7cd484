-- uses: sales
WITH compared AS (
    SELECT promo_id, line_id, quantity,
           avg(quantity) FILTER (promo_id IS NULL AND sku IS NOT NULL)
               OVER (PARTITION BY sku, date_trunc('month', sale_date)) AS baseline
    FROM sales
)
SELECT entry_id AS promo_id,
       (1 + rate)::DOUBLE AS planned_factor,
       count(line_id) AS promoted_lines,
       count(baseline) AS compared_lines,
       coalesce(sum(quantity) FILTER (baseline IS NOT NULL), 0)::BIGINT AS units,
       coalesce(sum(baseline), 0) AS baseline_units,
       sum(quantity) FILTER (baseline IS NOT NULL) / sum(baseline) AS observed_factor
FROM master_lists LEFT JOIN compared ON compared.promo_id = entry_id
WHERE list_name = 'promotion'
GROUP BY entry_id, rate
