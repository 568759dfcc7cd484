-- uses: sales_fact_basic
SELECT 'fact_sales' AS table_name, count(*) AS row_count,
       sum(gross)::DECIMAL(24, 4) AS gross_total,
       sum(itbis)::DECIMAL(24, 4) AS itbis_total,
       sum(net)::DECIMAL(24, 4) AS net_total
FROM sales_fact_basic
UNION ALL SELECT 'dim_product', count(*), NULL, NULL, NULL FROM products
UNION ALL SELECT 'dim_geography', count(*), NULL, NULL, NULL FROM provinces
UNION ALL SELECT 'dim_calendar', DATE '2027-01-01' - DATE '2022-01-01', NULL, NULL, NULL
