-- uses: located_sales
WITH members AS (
    SELECT 'province' AS axis, province_id::VARCHAR AS member_key, weight, sum(net) AS sold
    FROM provinces LEFT JOIN located_sales USING (province_id)
    GROUP BY ALL
    UNION ALL
    SELECT 'channel', entry_id::VARCHAR, weight, sum(net)
    FROM master_lists LEFT JOIN located_sales ON channel_id = entry_id
    WHERE list_name = 'channel'
    GROUP BY ALL
    UNION ALL
    SELECT 'product', sku, weight, sum(net)
    FROM products LEFT JOIN located_sales USING (sku)
    GROUP BY ALL
), shares AS (
    SELECT axis, member_key,
           coalesce(sold, 0)::DECIMAL(18, 2) AS net,
           (coalesce(sold, 0) / nullif(sum(sold) OVER on_axis, 0))::DOUBLE AS actual_share,
           coalesce(weight, 0) / nullif(sum(weight) OVER on_axis, 0) AS planned_share
    FROM members
    WINDOW on_axis AS (PARTITION BY axis)
)
SELECT *, actual_share / nullif(planned_share, 0) AS share_index FROM shares
