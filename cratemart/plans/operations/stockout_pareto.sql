WITH routes AS (
    SELECT route_id,
           count(*) AS line_count,
           count(*) FILTER (short) AS stockouts,
           sum(if(short, ordered_qty::BIGINT - quantity, 0))::BIGINT AS units_short
    FROM (SELECT DISTINCT *, quantity >= 0 AND quantity < ordered_qty AS short FROM invoice_lines)
    WHERE route_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       row_number() OVER worst_first AS route_rank,
       row_number() OVER worst_first / count(*) OVER () AS route_share,
       sum(stockouts) OVER worst_first / nullif(sum(stockouts) OVER (), 0) AS cumulative_share,
       5 * (sum(stockouts) OVER worst_first - stockouts) < 4 * sum(stockouts) OVER () AS vital
FROM routes
WINDOW worst_first AS (ORDER BY stockouts DESC, route_id)
