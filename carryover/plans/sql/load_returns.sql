-- One target return per return since 202301.
WITH inv AS (SELECT * FROM (
               SELECT *, row_number() OVER (PARTITION BY customer_id, wsr_period
                                            ORDER BY invoice_id ASC NULLS LAST, invoice_detail_id ASC NULLS LAST) AS r
               FROM (SELECT DISTINCT * FROM invoice_line)) WHERE r = 1),
intr AS (SELECT employer_id, SUM(statutory_interest) AS interest FROM adjustment GROUP BY employer_id)
SELECT w.wsr_id::VARCHAR AS external_id, w.employer_id::VARCHAR AS employer_external_id,
       CAST(w.date_received AS DATE) AS submitted, w.event_type_code, w.employer_days AS days_worked,
       w.employer_total_wages AS wages, w.contribution_amount AS charges, intr.interest::DECIMAL(18,2) AS interest,
       inv.amount AS invoice_amount, CAST(inv.payment_due_date AS DATE) AS due_date, inv.status_code AS invoice_status,
       EXISTS (SELECT 1 FROM employer e WHERE e.customer_id = w.employer_id) AS accepted
FROM wsr w
LEFT JOIN inv ON inv.customer_id = w.employer_id AND inv.wsr_period = w.period_end
LEFT JOIN intr ON intr.employer_id = w.employer_id
WHERE w.period_end >= 202301 AND w.employer_id <> 23000
