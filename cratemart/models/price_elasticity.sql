-- uses: sales
SELECT sku,
       count(*) AS line_count,
       if(count(DISTINCT quantity) > 1, regr_slope(ln(quantity), ln(paid)), 0) AS elasticity,
       regr_intercept(ln(quantity), ln(paid)) AS intercept,
       if(count(DISTINCT quantity) > 1, regr_r2(ln(quantity), ln(paid)), NULL) AS r_squared
FROM (SELECT *, unit_price::DECIMAL(24, 2) * (1 - coalesce(discount_pct, 0)) AS paid FROM sales)
WHERE sku IS NOT NULL AND paid > 0
GROUP BY sku
HAVING count(*) >= 30 AND count(DISTINCT paid) > 1
