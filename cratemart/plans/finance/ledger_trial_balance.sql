-- uses: sales, purchases, fact_payroll
WITH entries(day, amount, debited, credited) AS (
    SELECT sale_date, net, 'receivables', 'revenue' FROM sales
    UNION ALL SELECT record_date, cost, 'raw_materials', 'payables' FROM purchases
    UNION ALL SELECT trip_date, fuel_cost, 'fuel', 'cash' FROM (SELECT DISTINCT * FROM trips)
    UNION ALL SELECT month_start, gross_pay, 'wages', 'wages_payable' FROM fact_payroll
), postings(day, account, debit, credit) AS (
    SELECT day, debited, coalesce(amount, 0), 0 FROM entries
    UNION ALL SELECT day, credited, 0, coalesce(amount, 0) FROM entries
), monthly AS (
    SELECT date_trunc('month', day)::DATE AS month_start, account,
           sum(debit)::DECIMAL(18, 2) AS debit, sum(credit)::DECIMAL(18, 2) AS credit
    FROM postings
    GROUP BY ALL
)
SELECT *,
       (sum(debit - credit) OVER (PARTITION BY account ORDER BY month_start))::DECIMAL(18, 2)
           AS balance
FROM monthly
