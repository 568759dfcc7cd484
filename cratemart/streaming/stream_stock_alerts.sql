-- uses: moves
SELECT depot_id, sku,
       sum(units_in - units_out)::BIGINT AS stock,
       max(move_date) AS last_move,
       sum(if(move_date >= DATE '2025-12-02', units_out, 0))::BIGINT AS recent_out,
       if(recent_out > 0, 30 * greatest(stock, 0) / recent_out, NULL) AS days_of_cover,
       CASE WHEN stock <= 0 THEN 'out' WHEN days_of_cover < 7 THEN 'low' ELSE 'ok' END AS alert
FROM moves
WHERE year(move_date) <= 2025
GROUP BY depot_id, sku
