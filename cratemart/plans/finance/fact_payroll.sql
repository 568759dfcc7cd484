WITH slips AS (
    SELECT employee_id, date_trunc('month', record_date)::DATE AS month_start,
           count(DISTINCT record_id) AS slip_count, arg_max(payslip, record_id) AS slip
    FROM office_records
    WHERE kind = 'payslip' AND employee_id IS NOT NULL AND payslip IS NOT NULL
    GROUP BY ALL
)
SELECT employee_id, month_start, parent AS department, slip_count,
       (coalesce(slip.base, 0) + coalesce(slip.commission, 0)
        + coalesce(slip.bonus, 0))::DECIMAL(18, 2) AS gross_pay,
       coalesce(slip.deductions, 0)::DECIMAL(18, 2) AS deductions,
       (gross_pay - deductions)::DECIMAL(18, 2) AS net_pay,
       coalesce(slip.hours, 0)::BIGINT + coalesce(slip.overtime, 0) AS hours_worked
FROM slips
LEFT JOIN employees USING (employee_id)
LEFT JOIN master_lists ON list_name = 'job' AND entry_id = job_id
