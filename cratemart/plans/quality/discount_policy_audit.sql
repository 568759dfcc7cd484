-- uses: sales
WITH ceilings(segment, ceiling) AS (
    VALUES ('A', 0.15), ('B', 0.10), ('C+', 0.07), ('C-', 0.05), ('D', 0.02)
)
SELECT line_id, sale_date, outlet_id, seller_id,
       coalesce(c.segment, 'E') AS segment,
       discount_pct,
       coalesce(ceiling, 0)::DECIMAL(5, 4) AS ceiling_pct,
       round(gross * (discount_pct - ceiling_pct), 2)::DECIMAL(18, 2) AS excess_amount
FROM sales
LEFT JOIN outlets o USING (outlet_id)
LEFT JOIN ceilings c ON c.segment = upper(trim(o.segment, ' '))
WHERE discount_pct > ceiling_pct
