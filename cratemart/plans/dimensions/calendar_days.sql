-- Every day of the books with its holiday and its exact demand factors.
-- uses: month_factors
WITH days AS (
    SELECT day::DATE AS calendar_date,
           (SELECT arg_max(name, entry_id) FROM master_lists
            WHERE list_name = 'holiday' AND holiday_date = day::DATE) AS holiday
    FROM generate_series(DATE '2021-01-01', DATE '2025-12-31', INTERVAL 1 DAY) span(day)
)
SELECT calendar_date, holiday,
       year(calendar_date) - (month_no < 7)::INT AS fiscal_year,
       (month_no + 5) % 12 + 1 AS fiscal_month,
       factor AS month_factor,
       CASE WHEN holiday IS NOT NULL THEN 0.6
            ELSE if(lead(holiday) OVER by_date IS NULL, 1, 1.1)
                 * if(lag(holiday) OVER by_date IS NULL, 1, 0.9)
       END AS holiday_factor
FROM days JOIN month_factors ON month_no = month(calendar_date)
WINDOW by_date AS (ORDER BY calendar_date)
