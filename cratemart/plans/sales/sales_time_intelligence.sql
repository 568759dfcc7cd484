-- uses: sales
WITH monthly AS (
    SELECT p.sku, month::DATE AS month_start, coalesce(sum(net), 0)::DECIMAL(18, 2) AS net
    FROM (SELECT sku, unnest(range(DATE '2021-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)) AS month
          FROM products) p
    LEFT JOIN sales s ON s.sku = p.sku AND date_trunc('month', sale_date) = month
    GROUP BY ALL
)
SELECT sku, month_start, net,
       (sum(net) OVER (PARTITION BY sku, year(month_start) - (month(month_start) < 7)::INT
                       ORDER BY month_start))::DECIMAL(18, 2) AS fiscal_ytd_net,
       (sum(net) OVER (history ROWS 11 PRECEDING))::DECIMAL(18, 2) AS rolling_12_net,
       lag(net, 12) OVER history AS prior_year_net,
       (net / nullif(lag(net, 12) OVER history, 0))::DOUBLE AS yoy_ratio,
       rank() OVER (PARTITION BY month_start ORDER BY net DESC) AS month_rank
FROM monthly
WINDOW history AS (PARTITION BY sku ORDER BY month_start)
