-- uses: purchases
WITH placed AS (
    SELECT *, coalesce(sum(cost) OVER (PARTITION BY supplier_id, material), 0) AS material_spend
    FROM purchases
    WHERE supplier_id IS NOT NULL AND record_date <= DATE '2025-12-31'
)
SELECT supplier_id,
       printf('PROV-%04d', row_number() OVER (ORDER BY min(record_date), supplier_id))
           AS supplier_code,
       first(material ORDER BY material_spend DESC, material) FILTER (material IS NOT NULL)
           AS main_material,
       min(record_date) AS first_order,
       max(record_date) AS last_order,
       last(terms_days ORDER BY record_date, record_id) FILTER (terms_days >= 0) AS terms_days,
       count(*) AS order_count,
       coalesce(sum(cost), 0)::DECIMAL(18, 2) AS spend,
       if(DATE '2025-12-31' - max(record_date) > 365, 'Inactivo', 'Activo') AS status
FROM placed
GROUP BY supplier_id
