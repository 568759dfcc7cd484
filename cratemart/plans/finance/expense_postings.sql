-- One debit and one credit for every purchase, final payslip, fuelled trip and costly incident.
WITH records AS (
    SELECT DISTINCT * FROM office_records
), documents(module, document_id, depot_id, posting_date, amount, accounts) AS (
    SELECT 'purchases', record_id, depot_id, record_date, purchase.cost,
           ['raw_materials', 'payables']
    FROM records WHERE kind = 'purchase'
    UNION ALL
    SELECT 'payroll', record_id, depot_id, last_day(record_date),
           coalesce(payslip.base, 0) + coalesce(payslip.commission, 0) + coalesce(payslip.bonus, 0),
           ['wages', 'wages_payable']
    FROM records WHERE kind = 'payslip' AND payslip IS NOT NULL AND employee_id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY employee_id, last_day(record_date))
    UNION ALL
    SELECT 'trips', trip_id, depot_id, trip_date, fuel_cost, ['fuel', 'cash']
    FROM (SELECT DISTINCT * FROM trips)
    UNION ALL
    SELECT 'incidents', record_id, depot_id, record_date, incident.cost, ['losses', 'cash']
    FROM records WHERE kind = 'incident'
)
SELECT module, document_id, depot_id, accounts[side] AS account, posting_date,
       if(side = 1, amount, 0)::DECIMAL(18, 2) AS debit,
       if(side = 2, amount, 0)::DECIMAL(18, 2) AS credit
FROM documents, range(1, 3) sides(side)
WHERE amount <> 0
