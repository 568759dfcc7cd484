SELECT printf('PROM-%03d', row_number() OVER (ORDER BY entry_id)) AS promo_code,
       entry_id AS promo_id,
       name,
       'Promoción ''' || name || ''' con impacto estimado de ' || pct
           || '.0% sobre la venta base' AS description,
       (1 + rate)::FLOAT AS uplift_factor,
       (pct / 100)::FLOAT AS use_probability,
       true AS active
FROM master_lists
WHERE list_name = 'promotion'
UNION ALL
SELECT 'PROM-000', NULL, 'Sin Promoción', 'Venta regular sin descuento ni incentivo promocional',
       1, 0, true
