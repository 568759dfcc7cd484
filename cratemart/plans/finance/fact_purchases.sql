-- uses: purchases
SELECT record_id,
       printf('OC-%08d', record_id) AS order_code,
       record_date AS order_date,
       strftime(record_date, '%Y%m%d')::INT AS time_id,
       supplier_id, depot_id, material, kg,
       cost::DECIMAL(18, 2) AS cost,
       if(cost > 0 AND kg > 0, cost / kg, NULL) AS cost_per_kg,
       coalesce(cost < 0, false) AS is_credit_note,
       due_on
FROM purchases
