-- The active employees in sales jobs.
SELECT e.*, j.name AS title
FROM employees e JOIN master_lists j ON j.list_name = 'job' AND j.entry_id = e.job_id
WHERE e.status = 'Activo'
  AND regexp_matches(
      j.name,
      'Vendedor|Preventista|Ejecutivo Comercial|Cuentas Clave|KAM|Gerente de Territorio|'
      || 'Backoffice_Ventas|Soporte_Comercial|Supervisor de Ventas|Gerente de Ventas|Mercadeo|'
      || 'Merchandiser|Promotor',
      'i')
