WITH members(weight_set, member_key, weight) AS (
    SELECT 'provinces', province_id::VARCHAR, coalesce(weight, 0) FROM provinces
    UNION ALL SELECT 'products', sku, coalesce(weight, 0) FROM products
    UNION ALL
    SELECT if(list_name = 'channel', 'channel', concat(list_name, ':', parent)),
           entry_id::VARCHAR, coalesce(weight, 0)
    FROM master_lists
    WHERE list_name IN ('channel', 'segment', 'income')
)
SELECT *,
       round(weight / nullif(set_total, 0), 6) AS normalized,
       CASE WHEN set_total = 0 THEN 'zero'
            WHEN set_total BETWEEN 0.98 AND 1.02 THEN 'ok'
            WHEN set_total BETWEEN 0.97 AND 1.03 THEN 'warn'
            ELSE 'forced'
       END AS verdict
FROM (SELECT *, round(sum(weight) OVER (PARTITION BY weight_set), 6) AS set_total FROM members)
