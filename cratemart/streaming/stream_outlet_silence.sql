-- uses: sales
WITH marked AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY outlet_id ORDER BY sale_date) AS pause
    FROM sales
    WHERE outlet_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 60) OVER (PARTITION BY outlet_id ORDER BY sale_date) AS spell
    FROM marked
)
SELECT outlet_id,
       min(sale_date) AS first_sale,
       max(sale_date) AS last_sale,
       count(*) AS line_count,
       sum(net)::DECIMAL(18, 2) AS net,
       DATE '2025-12-31' - last_sale > 60 OR spell < max(spell) OVER (PARTITION BY outlet_id)
           AS went_silent
FROM numbered
GROUP BY outlet_id, spell
