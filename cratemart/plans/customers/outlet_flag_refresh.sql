-- uses: sales
WITH firsts AS (
    SELECT * FROM sales
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY sale_date, line_id) = 1
), recent AS (
    SELECT outlet_id, count(*) AS lines,
           list(DISTINCT sku ORDER BY sku) FILTER (sku IS NOT NULL) AS skus
    FROM sales
    WHERE year(sale_date) = 2025
    GROUP BY ALL
)
SELECT outlet_id,
       o.active IS NOT FALSE AS was_active,
       (was_active AND year(signup_date) < 2025 AND lines IS NULL) IS TRUE AS churned,
       was_active AND NOT churned AS active,
       sale_date AS first_sale_date,
       sku AS first_sku,
       seller_id AS first_seller_id,
       coalesce(skus, []) AS skus_2025
FROM outlets o LEFT JOIN firsts USING (outlet_id) LEFT JOIN recent USING (outlet_id)
