SELECT invoice_id::VARCHAR AS invoice_id,
       outlet_id::VARCHAR AS outlet_id,
       '' AS route_code,
       status,
       try_cast(revision AS TINYINT) AS revision,
       created_on, due_on,
       DATE '1900-01-01' AS printed_on,
       0 AS line_count,
       0::FLOAT AS total_payable,
       'DOP' AS currency,
       notes,
       CASE lower(trim(recurring, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END
           AS recurring,
       false AS audited
FROM invoice_headers
