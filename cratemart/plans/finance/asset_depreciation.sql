WITH years AS (
    SELECT vehicle_id, acquired_on, cost,
           12 * life_years::HUGEINT AS life,
           ((cost - least(greatest(coalesce(residual_value, 0), 0), cost)) * 100)::HUGEINT AS cents,
           unnest(range(year(acquired_on), 2026))::INT AS year_no
    FROM vehicles
    WHERE cost > 0 AND life_years > 0
), written_off AS (
    SELECT *,
           least(date_diff('month', acquired_on, make_date(year_no, 12, 31)), life) AS months,
           ((2 * cents * months + life) // (2 * life))::BIGINT * 0.01 AS so_far
    FROM years
)
SELECT vehicle_id, year_no,
       (so_far - lag(so_far, 1, 0) OVER (PARTITION BY vehicle_id ORDER BY year_no))::DECIMAL(18, 2)
           AS depreciation,
       so_far::DECIMAL(18, 2) AS accumulated,
       (cost - so_far)::DECIMAL(18, 2) AS book_value
FROM written_off
