-- uses: asset_depreciation
SELECT vehicle_id,
       printf('ACT-%06d', vehicle_id) AS asset_code,
       model, vehicle_type, depot_id, acquired_on, life_years,
       cost::DECIMAL(18, 2) AS cost,
       least(greatest(coalesce(residual_value, 0), 0), cost)::DECIMAL(18, 2) AS residual_value,
       accumulated, book_value,
       greatest(12 * life_years::BIGINT - date_diff('month', acquired_on, DATE '2025-12-31'), 0)
           AS months_left,
       CASE lower(trim(status, ' '))
            WHEN 'operativo' THEN 'Operativo'
            WHEN 'en taller' THEN 'En Mantenimiento'
            WHEN 'baja' THEN 'Fuera de Servicio'
            ELSE 'Unknown'
       END AS asset_status
FROM vehicles JOIN asset_depreciation USING (vehicle_id)
WHERE year_no = 2025
