-- uses: located_sales, month_factors
WITH regions AS (
    SELECT region, sum(quantity) AS sold, sum(net) AS earned, coalesce(sum(cost), 0) AS spent
    FROM located_sales
    WHERE year(sale_date) = 2025
    GROUP BY ALL
), scenarios(scenario, on_volume, on_price, on_cost) AS (
    VALUES ('pessimistic', 0.9, 0.98, 1.05), ('base', 1, 1, 1), ('optimistic', 1.1, 1.03, 0.98)
)
SELECT scenario, region, make_date(2026, month_no, 1) AS month_start,
       sold * k AS units,
       earned * k * on_price AS revenue,
       spent * k * on_cost AS cost,
       revenue - cost AS margin
FROM (SELECT *, on_volume::DOUBLE * factor / 12.95 AS k FROM regions, scenarios, month_factors)
