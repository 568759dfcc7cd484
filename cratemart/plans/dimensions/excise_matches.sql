-- Every product with each excise entry that it matches, or once with none.
SELECT p.sku, e.entry_id, e.flag, e.rate
FROM products p
LEFT JOIN master_lists e
       ON e.list_name = 'excise'
      AND upper(e.name) = upper(p.brand)
      AND upper(e.parent) = CASE
              WHEN category IN ('Refrescos', 'Refrescos_Lig') THEN 'CSD'
              WHEN category IN ('Agua', 'Agua_Embotellada') THEN 'AGUA'
              WHEN category = 'Jugos' THEN 'JUGO'
              WHEN category = 'Energizantes' THEN 'ENERGIZANTE'
              WHEN category = 'Isotónicos' THEN 'ISOTÓNICO'
              WHEN category = 'Té' THEN 'TÉ LISTO PARA BEBER'
              WHEN category IN ('Lácteos', 'Bebida Vegetal RTD') THEN 'BEBIDA VEGETAL'
              WHEN category = 'Malta' THEN 'MALTA'
              WHEN category = 'Agua Saborizada' THEN 'AGUA SABORIZADA'
              ELSE coalesce(category, 'OTRO')
          END
