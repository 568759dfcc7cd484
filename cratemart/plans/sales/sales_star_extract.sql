-- uses: located_sales
SELECT line_id, sale_date,
       coalesce(o.name, 'Unknown') AS outlet_name,
       coalesce(g.name, 'Unknown') AS province_name,
       s.region, channel,
       coalesce(p.name, 'Unknown') AS product_name,
       s.category,
       coalesce(e.full_name, 'Unknown') AS seller_name,
       coalesce(d.name, 'Unknown') AS depot_name,
       if(promo_id IS NULL, 'Sin Promoción', coalesce(m.name, 'Unknown')) AS promotion,
       quantity,
       net::DECIMAL(18, 2) AS net
FROM located_sales s
LEFT JOIN outlets o ON o.outlet_id = s.outlet_id
LEFT JOIN provinces g ON g.province_id = s.province_id
LEFT JOIN products p ON p.sku = s.sku
LEFT JOIN employees e ON e.employee_id = s.seller_id
LEFT JOIN depots d ON d.depot_id = s.depot_id
LEFT JOIN master_lists m ON m.list_name = 'promotion' AND m.entry_id = s.promo_id
