-- First invoice line per return after the invoice join.
WITH j AS (SELECT w.wsr_id, i.invoice_id, i.invoice_detail_id, i.amount, i.status_code FROM wsr w
           LEFT JOIN invoice_line i ON i.customer_id = w.employer_id AND i.wsr_period = w.period_end)
SELECT wsr_id, invoice_id, invoice_detail_id, amount, status_code, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY wsr_id ORDER BY invoice_id ASC NULLS LAST, invoice_detail_id ASC NULLS LAST) AS r,
         COUNT(DISTINCT invoice_detail_id) OVER (PARTITION BY wsr_id) AS lines FROM j) WHERE r = 1
