-- Per year and category: cases and litres sold, against its part of the volume target.
-- uses: sales
WITH targets AS (
    SELECT sale_year, coalesce(category, 'Unknown') AS category,
           coalesce(sum(target * weight) FILTER (weight > 0)
               / (SELECT sum(weight) FROM products WHERE weight > 0), 0) AS case_target
    FROM products,
         (VALUES (2021, 66490000), (2022, 72800000), (2023, 72800000), (2024, 80040000),
                 (2025, 90000000)) years(sale_year, target)
    GROUP BY 1, 2
), sold AS (
    SELECT year(sale_date) AS sale_year, coalesce(category, 'Unknown') AS category,
           sum(if(units_per_case > 0, quantity / units_per_case, 0)) AS cases,
           sum(if(units_per_case > 0, 0, quantity)) AS loose_units,
           sum(quantity * greatest(litres, 0)) AS litres,
           sum(net) AS net
    FROM sales JOIN products USING (sku)
    GROUP BY 1, 2
)
SELECT sale_year::INT AS sale_year, category,
       coalesce(cases, 0) AS cases,
       coalesce(loose_units, 0)::BIGINT AS loose_units,
       coalesce(litres, 0) AS litres,
       coalesce(net, 0)::DECIMAL(18, 2) AS net,
       case_target,
       coalesce(cases, 0) / nullif(case_target, 0) AS attainment
FROM targets LEFT JOIN sold USING (sale_year, category)
