-- Every vehicle with its trips, fuel economy and running cost of 2025.
WITH driven AS (
    SELECT vehicle_id, v.depot_id, model, status, km_per_litre AS rated,
           count(trip_id) AS trip_count,
           count(DISTINCT trip_date) AS days_driven,
           coalesce(sum(distance_km) FILTER (distance_km > 0), 0) AS km,
           sum(distance_km) FILTER (distance_km > 0 AND fuel_gallons > 0)
               / sum(fuel_gallons) FILTER (distance_km > 0 AND fuel_gallons > 0)
               / 3.785411784 AS economy,
           coalesce(sum(fuel_cost), 0) + days_driven * coalesce(max(daily_cost), 0) AS cost
    FROM vehicles v
    LEFT JOIN (SELECT DISTINCT * FROM trips WHERE year(trip_date) = 2025) USING (vehicle_id)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT vehicle_id, depot_id, model, trip_count, days_driven, km AS distance_km,
       economy AS km_per_litre,
       economy / nullif(rated, 0) AS economy_index,
       cost::DECIMAL(18, 2) AS running_cost,
       cost / nullif(km, 0) AS cost_per_km,
       CASE WHEN lower(trim(status)) = 'operativo' AND trip_count = 0 THEN 'idle'
            WHEN economy_index < 0.8 THEN 'thirsty' END AS finding
FROM driven
