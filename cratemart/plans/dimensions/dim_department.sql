SELECT entry_id AS department_id,
       printf('DEP-%02d', row_number() OVER (ORDER BY entry_id)) AS department_code,
       replace(name, '_', ' ') AS department_name,
       CASE WHEN regexp_matches(name, 'Logis|Planta|Seguridad|Servicios') THEN 'Operativo'
            WHEN regexp_matches(name, 'Ventas|Marketing') THEN 'Comercial'
            ELSE 'Administrativo'
       END AS department_type,
       if(regexp_matches(name, 'Direccion|Gerencia'), 'Dirección', 'Operativo') AS org_level
FROM master_lists
WHERE list_name = 'department'
