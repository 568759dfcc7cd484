-- The sales profile of every job.
WITH profiles AS (
    SELECT * FROM master_lists WHERE list_name = 'profile'
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY entry_id) = 1
), typed AS (
    SELECT entry_id AS job_id,
           coalesce(
               (SELECT p.name FROM profiles p WHERE p.name = j.name),
               (SELECT arg_min(p.name, p.entry_id) FROM profiles p
                WHERE contains(lower(j.name), lower(p.name))),
               if(contains(j.name, 'Vendedor'), 'Vendedor_Preventista', 'Promotor/Merchandiser')
           ) AS seller_type
    FROM master_lists j
    WHERE list_name = 'job'
)
SELECT job_id, seller_type, parent AS focus, monthly_target, rate AS commission_rate,
       if(flag, 0, visits) AS daily_visits, coalesce(flag, false) AS is_manager
FROM typed LEFT JOIN profiles ON name = seller_type
