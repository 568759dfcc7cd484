-- Demand in each month against an ordinary month.
SELECT month_no::INT AS month_no,
       [0.95, 0.90, 1.00, 1.05, 1.00, 1.15, 1.25, 1.20, 0.95, 1.00, 1.10, 1.40][month_no] AS factor
FROM range(1, 13) months(month_no)
