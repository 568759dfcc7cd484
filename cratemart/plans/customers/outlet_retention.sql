-- uses: sales
WITH histories AS (
    SELECT outlet_id, min(year(sale_date)) AS cohort, list(DISTINCT year(sale_date)) AS years
    FROM sales
    WHERE outlet_id IS NOT NULL AND year(sale_date) BETWEEN 2021 AND 2025
    GROUP BY ALL
), yearly AS (
    SELECT cohort, year_no, year_no IN years AS buys, year_no - 1 IN years AS bought
    FROM histories, range(cohort, 2026) later(year_no)
)
SELECT cohort::INT AS cohort_year,
       year_no::INT AS sale_year,
       count(*) AS cohort_size,
       count(*) FILTER (buys) AS active,
       count(*) FILTER (bought) AS candidates,
       count(*) FILTER (bought AND NOT buys) AS churned,
       count(*) FILTER (buys AND NOT bought AND year_no > cohort) AS won_back,
       churned / nullif(candidates, 0) AS churn_rate
FROM yearly
GROUP BY cohort, year_no
