-- uses: sales
WITH revenue AS (
    SELECT outlet_id, sum(net)::DECIMAL(18, 2) AS net
    FROM sales
    WHERE outlet_id IS NOT NULL AND year(sale_date) = 2025
    GROUP BY ALL
    HAVING sum(net) > 0
), ranking AS (
    SELECT *, row_number() OVER best_first AS outlet_rank,
           sum(net) OVER best_first AS so_far, sum(net) OVER () AS total
    FROM revenue
    WINDOW best_first AS (ORDER BY net DESC, outlet_id)
)
SELECT outlet_id, net, outlet_rank,
       (net / total)::DOUBLE AS net_share,
       (so_far / total)::DOUBLE AS cumulative_share,
       CASE WHEN so_far - net < 0.8 * total THEN 'A' WHEN so_far - net < 0.95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranking
