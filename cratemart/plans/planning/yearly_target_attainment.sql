-- uses: sales
WITH targets(sale_year, revenue, lines, outlets) AS (
    VALUES (2021, 4638420000, 7027200, 61500),
           (2022, 5598080000, 7488000, 63000),
           (2023, 6692772000, 7488000, 65000),
           (2024, 6966500000, 7978800, 67800),
           (2025, 7748490000, 8674000, 71000)
)
SELECT sale_year,
       coalesce(sum(s.net), 0)::DECIMAL(18, 2) AS net,
       count(line_id) AS line_count,
       count(DISTINCT invoice_id) AS invoice_count,
       count(DISTINCT outlet_id) AS buying_outlets,
       (revenue * 0.95)::DECIMAL(18, 2) AS net_target,
       (coalesce(sum(s.net), 0) / net_target)::DOUBLE AS net_attainment,
       line_count / lines AS line_attainment,
       3 * invoice_count / lines AS invoice_attainment,
       greatest(outlets - buying_outlets, 0) AS outlet_shortfall
FROM targets LEFT JOIN sales s ON year(sale_date) = sale_year
GROUP BY sale_year, revenue, lines, outlets
