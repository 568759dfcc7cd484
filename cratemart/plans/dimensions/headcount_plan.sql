WITH jobs AS (
    SELECT entry_id AS job_id, name AS title, salary_min, salary_max,
           if(regexp_matches(name, 'Gerente|Director') AND headcount > 2, 2, headcount) AS planned
    FROM master_lists
    WHERE list_name = 'job'
)
SELECT j.job_id, title, planned,
       count(employee_id) AS staff,
       if(planned IS NULL, NULL, greatest(planned - count(employee_id), 0)) AS vacancies,
       coalesce(sum(salary), 0)::DECIMAL(18, 2) AS monthly_payroll,
       count(*) FILTER (salary < salary_min OR salary > salary_max) AS outside_band
FROM jobs j LEFT JOIN employees e ON e.job_id = j.job_id AND e.status = 'Activo'
GROUP BY j.job_id, title, planned
