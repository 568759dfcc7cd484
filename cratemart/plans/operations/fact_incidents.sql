SELECT DISTINCT record_id,
       record_date AS incident_date,
       strftime(record_date, '%Y%m%d')::INT AS time_id,
       depot_id,
       coalesce(incident.area, 'Unknown') AS area,
       incident.incident_type,
       CASE lower(trim(incident.severity, ' '))
            WHEN 'bajo' THEN 'low'
            WHEN 'medio' THEN 'medium'
            WHEN 'alto' THEN 'high'
            WHEN 'crítico' THEN 'critical'
            ELSE 'other'
       END AS severity,
       incident.cost::DECIMAL(18, 2) AS cost,
       incident.hours,
       incident.description
FROM office_records
WHERE kind = 'incident' AND incident IS NOT NULL
