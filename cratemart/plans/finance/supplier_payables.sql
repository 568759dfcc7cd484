-- uses: purchases
SELECT supplier_id,
       date_trunc('month', due_on)::DATE AS due_month,
       count(*) AS order_count,
       sum(cost)::DECIMAL(18, 2) AS amount_due,
       min(due_on) AS first_due,
       max(due_on) AS last_due,
       sum(if(year(record_date) <= 2025 AND year(due_on) > 2025, cost, 0))::DECIMAL(18, 2)
           AS open_at_year_end
FROM purchases
WHERE supplier_id IS NOT NULL AND cost IS NOT NULL
GROUP BY ALL
