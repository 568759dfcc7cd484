-- uses: current_invoices
WITH lines AS (
    SELECT DISTINCT *,
           round(abs(quantity) * unit_price::DECIMAL(24, 2) * (1 - coalesce(discount_pct, 0)), 2)
               AS base
    FROM invoice_lines
    WHERE quantity <> 0 AND unit_price > 0 AND coalesce(discount_pct, 0) BETWEEN 0 AND 1
      AND invoice_id NOT IN (SELECT invoice_id FROM current_invoices WHERE status = 'Anulada')
), taxed AS (
    SELECT *, if(tax = 'ISC', coalesce(isc_pct, 0), 0.18)::DECIMAL(5, 4) AS rate,
           round(base * rate, 2) AS amount
    FROM lines, (VALUES ('ITBIS'), ('ISC')) taxes(tax)
)
SELECT date_trunc('month', sale_date)::DATE AS month_start, tax, rate, count(*) AS line_count,
       sum(if(quantity > 0, base, 0))::DECIMAL(18, 2) AS sales_base,
       sum(if(quantity > 0, amount, 0))::DECIMAL(18, 2) AS sales_tax,
       sum(if(quantity < 0, base, 0))::DECIMAL(18, 2) AS returns_base,
       sum(if(quantity < 0, amount, 0))::DECIMAL(18, 2) AS returns_tax,
       (sales_tax - returns_tax)::DECIMAL(18, 2) AS tax_due
FROM taxed
GROUP BY 1, 2, 3
