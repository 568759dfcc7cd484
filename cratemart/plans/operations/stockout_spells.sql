-- uses: fact_inventory
WITH stretches AS (
    SELECT *,
           lead(move_date, 1, DATE '2026-01-01')
               OVER (PARTITION BY depot_id, sku ORDER BY move_date) AS next_move
    FROM fact_inventory
    WHERE move_date <= DATE '2025-12-31'
), empty_days AS (
    SELECT depot_id, sku, closing_stock,
           unnest(range(move_date, next_move, INTERVAL 1 DAY))::DATE AS day
    FROM stretches
    WHERE closing_stock <= 0
), runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY depot_id, sku ORDER BY day))::INT AS run
    FROM empty_days
)
SELECT depot_id, sku,
       min(day) AS start_date,
       max(day) AS end_date,
       count(*)::INT AS days_out,
       min(closing_stock) AS lowest_stock,
       max(day) = DATE '2025-12-31' AS ongoing
FROM runs
GROUP BY depot_id, sku, run
