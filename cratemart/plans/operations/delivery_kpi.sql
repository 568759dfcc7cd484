WITH runs AS (
    SELECT DISTINCT *,
           stops_done BETWEEN 0 AND stops_planned AS counts,
           distance_km > 0 AND fuel_gallons > 0 AS metered
    FROM trips
    WHERE route_id IS NOT NULL
)
SELECT route_id,
       date_trunc('month', trip_date)::DATE AS month_start,
       count(*) AS trip_count,
       sum(if(counts, stops_planned, 0))::BIGINT AS planned,
       sum(if(counts, stops_done, 0))::BIGINT AS delivered,
       planned - delivered AS failed,
       delivered / nullif(planned, 0) AS success_rate,
       count(*) FILTER (counts IS NOT TRUE) AS bad_stop_trips,
       sum(distance_km) FILTER (metered) / sum(fuel_gallons) FILTER (metered) AS km_per_gallon,
       coalesce(sum(fuel_cost), 0)::DECIMAL(18, 2) AS fuel_cost,
       coalesce(sum(hours), 0) AS total_hours
FROM runs
GROUP BY route_id, month_start
