-- Every sale with the place and channel of its outlet and the category and cost of its product.
-- uses: sales
SELECT s.*, o.province_id, o.channel_id,
       coalesce(g.region, 'Unknown') AS region,
       coalesce(c.name, 'Unknown') AS channel,
       coalesce(p.category, 'Unknown') AS category,
       quantity * p.unit_cost::DECIMAL(24, 2) AS cost
FROM sales s
LEFT JOIN outlets o USING (outlet_id)
LEFT JOIN provinces g USING (province_id)
LEFT JOIN master_lists c ON c.list_name = 'channel' AND c.entry_id = o.channel_id
LEFT JOIN products p USING (sku)
