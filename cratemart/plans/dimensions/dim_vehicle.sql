SELECT vehicle_id,
       printf('VEH-%04d', row_number() OVER (ORDER BY depot_id NULLS LAST, vehicle_id))
           AS vehicle_code,
       depot_id,
       (depot_id = (SELECT min(depot_id) FROM depots) OR site_type ILIKE '%principal%') IS TRUE
           AS at_principal,
       plate, model,
       capacity_ton::FLOAT AS capacity_ton,
       km_per_litre::FLOAT AS km_per_litre,
       try_cast(regexp_extract(model_year, '^ *([+-]?[0-9]+) *$', 1) AS SMALLINT) AS model_year,
       try_cast(regexp_extract(odometer_km, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS odometer_km,
       CASE lower(trim(has_gps, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS has_gps,
       v.status
FROM vehicles v LEFT JOIN depots USING (depot_id)
