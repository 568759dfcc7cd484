-- uses: moves
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY depot_id, sku ORDER BY move_date, move_id) AS step
    FROM moves
), replay(depot_id, sku, step, stock, average) AS (
    SELECT DISTINCT depot_id, sku, 0::BIGINT, 0::BIGINT, NULL::DOUBLE FROM moves
    UNION ALL
    SELECT m.depot_id, m.sku, m.step, stock + units_in - units_out,
           CASE WHEN units_in <= 0 OR unit_cost IS NULL THEN average
                WHEN stock <= 0 OR average IS NULL THEN unit_cost
                ELSE (stock * average + units_in * unit_cost) / (stock + units_in)
           END
    FROM replay r
    JOIN numbered m ON m.depot_id = r.depot_id AND m.sku = r.sku AND m.step = r.step + 1
)
SELECT move_id, depot_id, sku, move_date,
       stock AS stock_after, average AS average_cost, units_out * average AS issue_cost
FROM numbered JOIN replay USING (depot_id, sku, step)
