-- uses: dim_job, fact_payroll, sales
WITH members AS (
    SELECT 'employee_attributes' AS table_name,
           ['job_id', 'department_id', 'province_id'] AS names,
           [j.job_id::TEXT, department_id::TEXT, p.province_id::TEXT] AS texts,
           (SELECT sum(gross_pay) FROM fact_payroll f WHERE f.employee_id = e.employee_id) AS own
    FROM employees e
    LEFT JOIN dim_job j ON j.job_id = e.job_id
    LEFT JOIN provinces p ON p.province_id = e.province_id
    UNION ALL
    SELECT 'product_attributes', ['flavor', 'litres', 'package', 'units_per_case'],
           [flavor, litres::TEXT::DECIMAL(18, 2)::TEXT, package, units_per_case::TEXT],
           (SELECT sum(net) FROM sales s WHERE s.sku = p.sku)
    FROM products p
    UNION ALL
    SELECT 'vehicle_attributes', ['vehicle_type', 'daily_cost'], [vehicle_type, daily_cost::TEXT],
           (SELECT sum(fuel_cost) FROM (SELECT DISTINCT * FROM trips) t
            WHERE t.vehicle_id = v.vehicle_id)
    FROM vehicles v
)
SELECT table_name, column_name, value_text, count(*) AS member_count,
       coalesce(sum(own), 0)::DECIMAL(18, 2) AS amount
FROM (SELECT *, unnest(names) AS column_name, unnest(texts) AS value_text FROM members)
GROUP BY ALL
