-- uses: sales
WITH RECURSIVE people AS (
    SELECT e.employee_id, boss.employee_id AS boss_id,
           (SELECT coalesce(sum(net), 0) FROM sales WHERE seller_id = e.employee_id) AS net
    FROM employees e LEFT JOIN employees boss ON boss.employee_id = e.reports_to
), reaches(member, head) AS (
    SELECT employee_id, employee_id FROM people
    UNION
    SELECT member, boss_id FROM reaches JOIN people ON employee_id = head WHERE boss_id IS NOT NULL
), rooted(employee_id, root_id, depth) AS (
    SELECT employee_id, employee_id, 0 FROM people WHERE boss_id IS NULL
    UNION ALL
    SELECT p.employee_id, root_id, depth + 1 FROM rooted r JOIN people p ON boss_id = r.employee_id
)
SELECT p.employee_id, root_id, depth,
       coalesce(bool_or(member = p.boss_id), false) AS in_ring,
       count(*) AS team_size,
       p.net::DECIMAL(18, 2) AS own_net,
       sum(m.net)::DECIMAL(18, 2) AS team_net
FROM people p
LEFT JOIN rooted USING (employee_id)
JOIN reaches ON head = p.employee_id
JOIN people m ON m.employee_id = member
GROUP BY ALL
