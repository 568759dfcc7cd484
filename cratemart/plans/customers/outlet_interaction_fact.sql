-- uses: current_invoices
WITH contacts AS (
    SELECT DISTINCT *, contacted_at::DATE AS day, if(follow_up_on > day, follow_up_on, NULL) AS due
    FROM outlet_contacts
    WHERE contacted_at::DATE <= DATE '2025-12-31'
), followed AS (
    SELECT *, (SELECT min(day) FROM contacts n
               WHERE n.outlet_id = c.outlet_id AND n.day > c.day) AS done
    FROM contacts c
)
SELECT contact_id, contacted_at, day AS interaction_date, outlet_id, o.province_id, employee_id,
       e.depot_id,
       CASE lower(trim(coalesce(kind, ''))) WHEN 'visita' THEN 'visit' WHEN 'llamada' THEN 'call'
            WHEN '' THEN 'unknown' ELSE 'other' END AS contact,
       CASE lower(trim(coalesce(outcome, ''))) WHEN 'pedido' THEN 'order'
            WHEN 'cobro' THEN 'collection' WHEN 'sin pedido' THEN 'no_order'
            WHEN 'no atendió' THEN 'not_reached' WHEN 'reclamo' THEN 'complaint'
            WHEN '' THEN 'unknown' ELSE 'other' END AS outcome,
       EXISTS (FROM current_invoices i
               WHERE i.outlet_id = c.outlet_id AND created_on = day AND i.status <> 'Anulada')
           AS invoiced,
       due AS follow_up_on, done AS next_contact_on,
       CASE WHEN due IS NULL THEN NULL
            WHEN done IS NOT NULL THEN if(done <= due, 'kept', 'late')
            ELSE if(due < DATE '2025-12-31', 'overdue', 'open') END AS follow_up
FROM followed c LEFT JOIN outlets o USING (outlet_id) LEFT JOIN employees e USING (employee_id)
