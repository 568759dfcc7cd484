-- uses: sales
WITH tickets AS (
    SELECT outlet_id, invoice_id, min(sale_date) AS ticket_date, sum(net) AS net
    FROM sales
    WHERE outlet_id IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT outlet_id, ticket_date,
       count(*) OVER (PARTITION BY outlet_id, ticket_date) AS day_tickets,
       count(*) OVER so_far AS tickets_to_date,
       (sum(net) OVER so_far)::DECIMAL(18, 2) AS net_to_date,
       (sum(net) OVER so_far / count(*) OVER so_far)::DOUBLE AS average_ticket
FROM tickets
WINDOW so_far AS (PARTITION BY outlet_id ORDER BY ticket_date)
