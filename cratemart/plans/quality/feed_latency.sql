WITH arrivals(feed, id, day, received_at) AS (
    SELECT 'invoice_lines', line_id, sale_date, received_at FROM invoice_lines
    UNION SELECT 'stock_moves', move_id, move_date, received_at FROM stock_moves
    UNION SELECT 'trips', trip_id, trip_date, received_at FROM trips
    UNION SELECT 'office_records', record_id, record_date, received_at FROM office_records
)
SELECT feed,
       date_trunc('month', day)::DATE AS month_start,
       count(*) AS row_count,
       count(*) FILTER (lag > 1) AS late_rows,
       avg(lag) AS mean_lag,
       list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag,
       max(lag) AS max_lag,
       max(received_at) AS last_received,
       max(day) AS newest_date
FROM (SELECT *, (received_at::DATE - day)::INT AS lag FROM arrivals)
GROUP BY ALL
