-- uses: excise_matches
SELECT sku, entry_id,
       count(entry_id) OVER product AS match_count,
       coalesce(rate, 0)::DECIMAL(5, 4) AS isc_rate,
       count(DISTINCT coalesce(rate, 0)) OVER product > 1 AS conflicting,
       (SELECT count(DISTINCT line_id) FROM invoice_lines l
        WHERE l.sku = m.sku AND year(sale_date) = 2025
          AND coalesce(isc_pct, 0) <> coalesce(rate, 0)) AS lines_differing
FROM excise_matches m
WINDOW product AS (PARTITION BY sku)
