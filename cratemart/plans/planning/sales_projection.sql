-- uses: located_sales, month_factors
WITH cells AS (
    SELECT sku, channel_id, province_id, year(sale_date) AS year_no,
           sum(quantity) AS units, sum(net) AS net
    FROM located_sales
    WHERE sku IS NOT NULL AND channel_id IS NOT NULL AND province_id IS NOT NULL
    GROUP BY ALL
), trend AS (
    SELECT coalesce(sum(units) FILTER (year_no = 2025) / sum(units) FILTER (year_no = 2024), 1)
               AS growth
    FROM cells
)
SELECT make_date(2026, month_no, 1) AS month_start, sku, channel_id, province_id,
       units * growth * factor / 12.95 AS projected_units,
       net * growth * factor / 12.95 AS projected_net
FROM cells, trend, month_factors
WHERE year_no = 2025
