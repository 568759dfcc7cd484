WITH months AS (
    SELECT vehicle_id, depot_id, acquired_on, 12 * life_years::HUGEINT AS life,
           (100 * (cost - least(greatest(coalesce(residual_value, 0), 0), cost)))::HUGEINT AS cents,
           unnest(generate_series(1, date_diff('month', acquired_on, DATE '2025-12-31'))) AS m
    FROM vehicles
    WHERE cost > 0 AND life_years > 0
), charges AS (
    SELECT *, last_day(acquired_on + to_months(m::INT)) AS posting_date,
           (2 * cents * m + life) // (2 * life) - (2 * cents * (m - 1) + life) // (2 * life) AS due
    FROM months
    WHERE m <= life
)
SELECT 'DEP-' || vehicle_id || strftime(posting_date, '-%Y%m01') AS entry_id, vehicle_id,
       posting_date, account, 'Depreciación' AS transaction_type, depot_id AS cost_centre,
       (due::BIGINT * debited * 0.01)::DECIMAL(18, 2) AS debit,
       (due::BIGINT * (1 - debited) * 0.01)::DECIMAL(18, 2) AS credit
FROM charges,
     (VALUES ('depreciation_expense', 1), ('accumulated_depreciation', 0)) sides(account, debited)
WHERE due <> 0
