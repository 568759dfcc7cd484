SELECT entry_id AS channel_id,
       printf('CAN-%02d', row_number() OVER (ORDER BY entry_id)) AS channel_code,
       name,
       weight::FLOAT AS weight,
       (weight / nullif(sum(weight) OVER (), 0))::FLOAT AS weight_share,
       if(segments IS NULL, NULL, coalesce(array_to_string(segments, ','), '')) AS target_segments,
       flag AS low_ticket,
       'Activo' AS status
FROM master_lists
WHERE list_name = 'channel'
