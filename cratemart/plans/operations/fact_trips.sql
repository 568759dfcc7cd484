-- Every delivery run once, with null for figures that can't be true.
SELECT trip_id, trip_date, strftime(trip_date, '%Y%m%d')::INT AS time_id, route_id, depot_id,
       vehicle_id, driver_id,
       if(distance_km > 0, distance_km, NULL) AS distance_km,
       if(fuel_gallons > 0, fuel_gallons, NULL) AS fuel_gallons,
       fuel_cost, hours,
       if(plausible, stops_planned, NULL) AS planned,
       if(plausible, stops_done, NULL) AS delivered,
       planned - delivered AS failed
FROM (SELECT DISTINCT *, stops_done BETWEEN 0 AND stops_planned AS plausible FROM trips)
