-- uses: excise_matches
WITH first_match AS (
    SELECT * FROM excise_matches
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY entry_id) = 1
)
SELECT sku, name, upper(brand) AS brand, category,
       CASE WHEN category IN ('Refrescos', 'Refrescos_Lig') THEN 'CSD (Gaseosas)'
            WHEN category IN ('Agua', 'Agua_Embotellada') THEN 'Agua Purificada'
            WHEN category = 'Jugos' THEN 'Jugos/Néctares'
            WHEN category = 'Té' THEN 'Té y RTD Té'
            WHEN category IN ('Lácteos', 'Bebida Vegetal RTD') THEN 'Lácteos y Bebida Vegetal RTD'
            ELSE coalesce(category, 'Otros')
       END AS global_category,
       list_price, unit_cost,
       coalesce(flag, false) AS isc_applies,
       coalesce(rate, 0)::DECIMAL(5, 4) AS isc_rate,
       (CASE category WHEN 'Energizantes' THEN 1.15 WHEN 'Isotónicos' THEN 1.1
                      WHEN 'RTD Café' THEN 0.85 ELSE 1 END)::FLOAT AS season_factor,
       (weight / nullif(sum(weight) OVER (), 0))::FLOAT AS weight_share
FROM products JOIN first_match USING (sku)
