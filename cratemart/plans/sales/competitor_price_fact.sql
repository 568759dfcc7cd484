-- uses: sales
WITH plausible AS (
    SELECT *,
           price / exp(avg(ln(price)) OVER (PARTITION BY year(seen_on), category, litres)) AS times
    FROM (SELECT DISTINCT * REPLACE (upper(trim(brand)) AS brand, upper(trim(category)) AS category)
          FROM competitor_prices) c
    WHERE brand <> '' AND litres > 0 AND price > 0
      AND NOT EXISTS (FROM products p WHERE upper(trim(p.brand)) = c.brand)
      AND EXISTS (FROM products p WHERE upper(trim(p.category)) = c.category)
), own AS (
    SELECT date_trunc('month', sale_date)::DATE AS month_start, province_id, sku,
           upper(trim(category)) AS category, litres,
           sum(quantity)::BIGINT AS units, sum(net)::DOUBLE / sum(quantity) AS own_price
    FROM sales LEFT JOIN outlets USING (outlet_id) LEFT JOIN products USING (sku)
    GROUP BY ALL
), rivals AS (
    SELECT o.*, r.brand, r.price, coalesce(r.province_id = o.province_id, false) AS here
    FROM own o
    LEFT JOIN plausible r ON r.category = o.category AND r.litres = o.litres
         AND date_trunc('month', seen_on)::DATE = month_start AND round(times, 6) < 4
    QUALIFY here = bool_or(here) OVER (PARTITION BY month_start, o.province_id, sku)
)
SELECT month_start, province_id, sku, units, own_price,
       CASE WHEN bool_or(here) THEN 'province' WHEN count(price) > 0 THEN 'country' END AS basis,
       count(DISTINCT brand) AS rival_brands, count(price) AS observations,
       avg(price)::DOUBLE AS competitor_price,
       own_price - competitor_price AS price_gap, own_price / competitor_price AS price_index,
       CASE WHEN price_index IS NULL THEN 'uncontested'
            WHEN round(abs(price_index - 1), 6) <= 0.05 THEN 'level'
            WHEN price_index > 1 THEN 'dearer' ELSE 'cheaper' END AS price_position
FROM rivals
GROUP BY 1, 2, 3, 4, 5
