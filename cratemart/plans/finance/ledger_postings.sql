-- uses: located_sales, current_invoices
WITH entries AS (
    SELECT invoice_id, min(sale_date) AS posting_date,
           sum(net + isc + itbis) AS receivables,
           sum(gross - net) AS discounts,
           sum(cost) AS cost_of_sales,
           sum(gross) AS revenue,
           sum(isc) AS isc_payable,
           sum(itbis) AS itbis_payable,
           sum(cost) AS inventory
    FROM located_sales
    WHERE invoice_id NOT IN (SELECT invoice_id FROM current_invoices WHERE status = 'Anulada')
    GROUP BY ALL
)
SELECT invoice_id, account, posting_date,
       if(account IN ('receivables', 'discounts', 'cost_of_sales'), amount, 0)::DECIMAL(18, 2)
           AS debit,
       (amount - debit)::DECIMAL(18, 2) AS credit
FROM entries UNPIVOT (amount FOR account IN (
    receivables, discounts, cost_of_sales, revenue, isc_payable, itbis_payable, inventory))
WHERE amount <> 0
