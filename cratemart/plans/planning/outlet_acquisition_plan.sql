-- Per year and province: the movement of buying outlets, against its part of the outlet target.
-- uses: located_sales
WITH targets AS (
    SELECT sale_year, province_id,
           ceil(round(target * coalesce(
               greatest(weight, 0) / (SELECT sum(weight) FROM provinces WHERE weight > 0), 0), 6))
               ::BIGINT AS outlet_target
    FROM provinces,
         (VALUES (2021, 61500), (2022, 63000), (2023, 65000), (2024, 67800), (2025, 71000))
             years(sale_year, target)
), activity AS (
    SELECT sale_year, province_id, outlet_target, outlet_id,
           bool_or(year(sale_date) = sale_year) AS buys,
           bool_or(year(sale_date) = sale_year - 1) AS bought
    FROM targets LEFT JOIN located_sales USING (province_id)
    GROUP BY ALL
)
SELECT sale_year, province_id, outlet_target,
       count(*) FILTER (bought AND buys) AS retained,
       count(*) FILTER (bought AND NOT buys) AS lost,
       count(*) FILTER (buys AND NOT bought) AS gained,
       retained + gained AS buying,
       greatest(outlet_target - buying, 0) AS shortfall
FROM activity
GROUP BY 1, 2, 3
