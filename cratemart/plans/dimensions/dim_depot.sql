WITH sites AS (
    SELECT *,
           depot_id = min(depot_id) OVER () AS is_plant,
           (SELECT max(province_id) FROM provinces p WHERE p.name = d.province_name) AS named_id
    FROM depots d
)
SELECT depot_id,
       if(is_plant, 'CEDI Principal - ' || s.name, s.name) AS depot_name,
       if(is_plant, 'Principal',
          coalesce(upper(site_type[1]) || lower(site_type[2:]), 'Regional')) AS depot_type,
       p.province_id,
       named_id IS NULL AS province_defaulted,
       p.region,
       if(is_plant, depot_id, NULL) AS plant_id,
       coalesce(s.latitude, 0)::FLOAT AS latitude,
       coalesce(s.longitude, 0)::FLOAT AS longitude,
       if(is_plant, 45000, coalesce(capacity_pallets, 2000)) AS capacity_pallets,
       if(is_plant, 'Activo', coalesce(status, 'Activo')) AS status
FROM sites s
LEFT JOIN provinces p
       ON p.province_id = coalesce(named_id, (SELECT min(province_id) FROM provinces))
