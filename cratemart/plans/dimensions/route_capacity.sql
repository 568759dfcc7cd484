-- uses: dim_depot, sales_staff
WITH counted AS (
    SELECT depot_id, capacity_pallets,
           (SELECT count(*) FROM vehicles v WHERE v.depot_id = d.depot_id) AS fleet_size,
           (SELECT count(*) FROM vehicles v
            WHERE v.depot_id = d.depot_id AND v.status = 'Operativo') AS operational,
           (SELECT count(*) FROM sales_staff s WHERE s.depot_id = d.depot_id) AS sellers,
           coalesce((SELECT list(p.province_id ORDER BY p.province_id) FROM provinces p
                     WHERE p.region = d.region), []) AS province_ids
    FROM dim_depot d
)
SELECT depot_id, fleet_size, operational, sellers, province_ids,
       if(operational = 0 OR sellers = 0, 0,
          greatest(10, least(2 * operational, capacity_pallets // 50)))::BIGINT AS routes,
       CASE WHEN operational = 0 THEN 'no_vehicles' WHEN sellers = 0 THEN 'no_sellers' END
           AS skip_reason
FROM counted
