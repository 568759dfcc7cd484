-- Revenue, costs and margins per depot and month of 2025.
-- uses: located_sales, current_invoices
WITH assets AS (
    SELECT depot_id, day, 12 * life_years::BIGINT AS life,
           (100 * (cost - least(greatest(coalesce(residual_value, 0), 0), cost)))::HUGEINT AS cents,
           date_diff('month', acquired_on, day) AS age
    FROM vehicles, (SELECT make_date(2025, m::INT, 1) AS day FROM range(1, 13) months(m))
    WHERE cost > 0 AND life_years > 0 AND age BETWEEN 1 AND life
), entries AS (
    SELECT depot_id, sale_date AS day, gross, net, cost AS goods
    FROM located_sales
    WHERE invoice_id NOT IN (SELECT invoice_id FROM current_invoices WHERE status = 'Anulada')
    UNION ALL BY NAME
    SELECT depot_id, trip_date AS day, fuel_cost AS fuel FROM (SELECT DISTINCT * FROM trips)
    UNION ALL BY NAME
    SELECT depot_id, record_date AS day, incident.cost AS incidents
    FROM (SELECT DISTINCT * FROM office_records WHERE kind = 'incident' AND incident IS NOT NULL)
    UNION ALL BY NAME
    SELECT depot_id, record_date AS day,
           coalesce(payslip.base, 0) + coalesce(payslip.commission, 0) + coalesce(payslip.bonus, 0)
               AS wages
    FROM office_records
    WHERE kind = 'payslip' AND payslip IS NOT NULL AND employee_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, date_trunc('month', record_date) ORDER BY record_id DESC) = 1
    UNION ALL BY NAME
    SELECT depot_id, day,
           ((2 * cents * age + life) // (2 * life)
               - (2 * cents * (age - 1) + life) // (2 * life))::BIGINT * 0.01 AS depreciation
    FROM assets
)
SELECT *,
       (net - goods)::DECIMAL(18, 2) AS gross_margin,
       (gross_margin - fuel - incidents)::DECIMAL(18, 2) AS contribution,
       (contribution - wages - depreciation)::DECIMAL(18, 2) AS operating_margin
FROM (
    SELECT depot_id, date_trunc('month', day)::DATE AS month_start,
           coalesce(sum(COLUMNS(* EXCLUDE (depot_id, day))), 0)::DECIMAL(18, 2)
    FROM entries
    WHERE year(day) = 2025
    GROUP BY 1, 2
)
