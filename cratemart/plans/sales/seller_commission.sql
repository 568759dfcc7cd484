-- uses: sales, current_invoices, job_profiles
SELECT seller_id,
       date_trunc('month', sale_date)::DATE AS month_start,
       seller_type,
       sum(s.net)::DECIMAL(18, 2) AS net,
       (sum(s.net) / nullif(monthly_target, 0))::DOUBLE AS attainment,
       round(sum(s.net) * coalesce(commission_rate, 0), 2)::DECIMAL(18, 2) AS commission
FROM sales s JOIN employees ON employee_id = seller_id JOIN job_profiles USING (job_id)
WHERE invoice_id NOT IN (SELECT invoice_id FROM current_invoices WHERE status = 'Anulada')
GROUP BY seller_id, month_start, seller_type, monthly_target, commission_rate
