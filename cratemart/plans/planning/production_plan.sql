-- uses: sales, moves, month_factors
WITH basis AS (
    SELECT sku, unit_cost, litres,
           (SELECT coalesce(sum(quantity), 0) FROM sales s
            WHERE s.sku = p.sku AND year(sale_date) = 2025) AS sold,
           (SELECT greatest(sum(units_in - units_out), 0) FROM moves m
            WHERE m.sku = p.sku AND year(move_date) <= 2025) AS stock
    FROM products p
), demand AS (
    SELECT *, ((sold * (factor * 100)::INT + 1294) // 1295)::BIGINT AS demand_units
    FROM basis, month_factors
), remaining AS (
    SELECT *,
           greatest(stock + demand_units - sum(demand_units) OVER in_turn, 0) AS stock_left
    FROM demand
    WINDOW in_turn AS (PARTITION BY sku ORDER BY month_no)
)
SELECT sku, make_date(2026, month_no, 1) AS month_start, demand_units,
       greatest(demand_units - stock_left, 0)::BIGINT AS planned_units,
       (planned_units * unit_cost)::DECIMAL(18, 2) AS planned_cost,
       planned_units * litres AS planned_litres
FROM remaining
