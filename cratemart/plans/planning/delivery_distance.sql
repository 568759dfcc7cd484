WITH nearest AS (
    SELECT outlet_id, depot_id, region,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(d.latitude - o.latitude) / 2) ** 2
               + cos(radians(o.latitude)) * cos(radians(d.latitude))
                 * sin(radians(d.longitude - o.longitude) / 2) ** 2))) AS straight
    FROM outlets o LEFT JOIN provinces USING (province_id), depots d
    WHERE abs(o.latitude) <= 90 AND abs(o.longitude) <= 180
      AND abs(d.latitude) <= 90 AND abs(d.longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY straight, depot_id) = 1
)
SELECT outlet_id, depot_id,
       greatest(straight * 1.45, 5) AS distance_km,
       CASE WHEN distance_km < 25 AND region IN ('Orvelia', 'Tesmara') THEN 'Urbana Densa'
            WHEN distance_km < 50 THEN 'Urbana Estándar'
            WHEN distance_km < 150 THEN 'Interurbana Regular'
            ELSE 'Autopista'
       END AS road_type,
       distance_km / CASE road_type WHEN 'Urbana Densa' THEN 20 WHEN 'Urbana Estándar' THEN 30
                                    WHEN 'Interurbana Regular' THEN 50 ELSE 70 END AS travel_hours
FROM nearest
