-- Every purchase record once, with its due date.
SELECT DISTINCT record_id, record_date, supplier_id, depot_id, purchase.*,
       record_date + if(purchase.terms_days > 0, purchase.terms_days, 0) AS due_on
FROM office_records
WHERE kind = 'purchase'
