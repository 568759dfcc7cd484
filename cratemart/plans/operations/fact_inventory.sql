-- uses: moves
WITH daily AS (
    SELECT depot_id, sku, move_date,
           sum(m.units_in)::BIGINT AS units_in,
           sum(m.units_out)::BIGINT AS units_out,
           (sum(sum(m.units_in - m.units_out))
                OVER (PARTITION BY depot_id, sku ORDER BY move_date))::BIGINT AS closing_stock
    FROM moves m
    GROUP BY depot_id, sku, move_date
)
SELECT daily.*, (closing_stock * unit_cost)::DECIMAL(18, 2) AS stock_value
FROM daily LEFT JOIN products USING (sku)
