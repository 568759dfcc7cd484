-- uses: located_sales
SELECT year(sale_date)::INT AS sale_year, region, channel, category,
       sum(quantity)::BIGINT AS units,
       sum(s.net)::DECIMAL(18, 2) AS net,
       coalesce(sum(s.net - cost), 0)::DECIMAL(18, 2) AS margin,
       count(DISTINCT invoice_id) AS invoice_count,
       count(DISTINCT outlet_id) AS outlet_count
FROM located_sales s
GROUP BY CUBE (sale_year, region, channel, category)
HAVING count(*) > 0
