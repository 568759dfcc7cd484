-- uses: located_sales
WITH items AS (
    SELECT route_id, year(sale_date) AS year_no, net, cost FROM located_sales
    UNION ALL BY NAME
    SELECT route_id, year(trip_date) AS year_no, trip_id, fuel_cost,
           daily_cost / count(*) OVER (PARTITION BY vehicle_id, trip_date) AS vehicle_part
    FROM (SELECT DISTINCT * FROM trips) LEFT JOIN vehicles USING (vehicle_id)
), totals AS (
    SELECT route_id, year_no::INT AS year_no,
           coalesce(sum(net), 0)::DECIMAL(18, 2) AS net,
           coalesce(sum(cost), 0)::DECIMAL(18, 2) AS product_cost,
           count(trip_id) AS trip_count,
           coalesce(sum(fuel_cost), 0)::DECIMAL(18, 2) AS fuel_cost,
           coalesce(sum(vehicle_part), 0)::DOUBLE AS vehicle_cost
    FROM items
    WHERE route_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, net - product_cost - fuel_cost - vehicle_cost AS contribution FROM totals
