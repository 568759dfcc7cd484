-- uses: located_sales
WITH by_product AS (
    SELECT region, sku, year(sale_date) AS year_no,
           sum(quantity) AS units, sum(net) AS net, sum(net - cost) AS margin
    FROM located_sales
    WHERE cost IS NOT NULL
    GROUP BY ALL
), by_region AS (
    SELECT region, year_no, sum(units) AS units, sum(net) AS net, sum(margin) AS margin
    FROM by_product
    GROUP BY ALL
), prices AS (
    SELECT region, sum(b.units * (b.net / b.units - a.net / a.units)) AS effect
    FROM by_product a JOIN by_product b USING (region, sku)
    WHERE a.year_no = 2024 AND b.year_no = 2025
    GROUP BY ALL
)
SELECT region,
       a.units::BIGINT AS units_2024,
       b.units::BIGINT AS units_2025,
       a.margin::DECIMAL(18, 2) AS margin_2024,
       b.margin::DECIMAL(18, 2) AS margin_2025,
       ((b.units - a.units) * (a.margin / a.units))::DOUBLE AS volume_effect,
       coalesce(effect, 0)::DOUBLE AS price_effect,
       margin_2025 - margin_2024 - volume_effect - price_effect AS mix_effect,
       b.units > a.units AND a.net > 0 AND b.net > 0 AND b.margin * a.net < a.margin * b.net
           AS volume_trap
FROM by_region a JOIN by_region b USING (region) LEFT JOIN prices USING (region)
WHERE a.year_no = 2024 AND b.year_no = 2025
