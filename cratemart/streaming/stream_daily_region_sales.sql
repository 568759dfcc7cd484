-- uses: located_sales
SELECT sale_date, region,
       count(*) FILTER (NOT late) AS line_count,
       sum(if(late, 0, quantity))::BIGINT AS units,
       sum(if(late, 0, s.net))::DECIMAL(18, 2) AS net,
       count(*) FILTER (late) AS late_lines,
       sum(if(late, s.net, 0))::DECIMAL(18, 2) AS late_net
FROM (SELECT *, received_at >= sale_date + 8 AS late FROM located_sales) s
GROUP BY ALL
