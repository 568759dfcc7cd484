-- uses: fact_incidents
SELECT year(incident_date)::INT AS year_no, area,
       count(*) AS incident_count,
       count(*) FILTER (severity = 'low') AS low_count,
       count(*) FILTER (severity = 'medium') AS medium_count,
       count(*) FILTER (severity = 'high') AS high_count,
       count(*) FILTER (severity = 'critical') AS critical_count,
       count(*) FILTER (severity = 'other') AS other_count,
       coalesce(sum(cost), 0)::DECIMAL(18, 2) AS total_cost,
       coalesce(sum(cost) FILTER (severity = 'critical'), 0)::DECIMAL(18, 2) AS critical_cost,
       coalesce(sum(hours), 0) AS total_hours
FROM fact_incidents
GROUP BY ALL
