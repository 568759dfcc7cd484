WITH jobs AS (
    SELECT entry_id, name, parent,
           coalesce(salary_min, 0) AS lowest,
           coalesce(salary_max, 0) AS highest,
           (SELECT max(d.entry_id) FROM master_lists d
            WHERE d.list_name = 'department'
              AND replace(d.name, '_', ' ') = replace(j.parent, '_', ' ')) AS department_id
    FROM master_lists j
    WHERE list_name = 'job'
)
SELECT entry_id AS job_id,
       printf('PUE-%03d', row_number() OVER (ORDER BY entry_id)) AS job_code,
       department_id,
       name AS title,
       CASE WHEN regexp_matches(name, 'Gerente|Director|Jefe|Vicepresidente')
                THEN 'Gerencial/Directivo'
            WHEN regexp_matches(
                name, 'Coordinador|Supervisor|Especialista|Ingeniero|Analista|Abogado|Contador|KAM')
                THEN 'Mando Medio/Especialista'
            ELSE 'Operativo/Técnico'
       END AS job_level,
       lowest::DOUBLE AS salary_min,
       highest::DOUBLE AS salary_max,
       (lowest + highest)::DOUBLE / 2 AS salary_mid,
       regexp_matches(parent, 'Ventas|Marketing') AS is_commercial
FROM jobs
WHERE department_id IS NOT NULL
