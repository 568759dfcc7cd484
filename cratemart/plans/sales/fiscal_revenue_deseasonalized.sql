-- uses: sales, calendar_days
SELECT fiscal_year::INT AS fiscal_year,
       ((fiscal_month + 2) // 3)::INT AS fiscal_quarter,
       count(DISTINCT calendar_date) AS day_count,
       count(*) FILTER (line_id IS NULL) AS idle_days,
       coalesce(sum(s.net), 0)::DECIMAL(18, 2) AS net,
       coalesce(sum(s.net / (month_factor * holiday_factor)), 0)::DOUBLE AS adjusted_net
FROM calendar_days LEFT JOIN sales s ON sale_date = calendar_date
GROUP BY ALL
