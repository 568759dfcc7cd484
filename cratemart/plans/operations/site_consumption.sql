WITH monthly AS (
    SELECT depot_id, date_trunc('month', record_date)::DATE AS month_start,
           count(*) AS reading_count,
           sum(reading.water_m3) AS water_m3, sum(reading.energy_kwh) AS energy_kwh,
           sum(reading.waste_kg) AS waste_kg, sum(reading.co2_ton) AS co2_ton
    FROM (SELECT DISTINCT * FROM office_records)
    WHERE kind = 'reading' AND reading IS NOT NULL AND depot_id IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       m.water_m3 / nullif(earlier.water_m3, 0) AS water_ratio,
       m.energy_kwh / nullif(earlier.energy_kwh, 0) AS energy_ratio,
       m.waste_kg / nullif(earlier.waste_kg, 0) AS waste_ratio,
       m.co2_ton / nullif(earlier.co2_ton, 0) AS co2_ratio
FROM monthly m
LEFT JOIN monthly earlier
       ON earlier.depot_id = m.depot_id AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
