-- Population, repeated ids and overflow of returns since 202301 joined to invoice lines.
WITH j AS (SELECT w.*, i.amount FROM wsr w LEFT JOIN invoice_line i ON i.wsr_id = w.wsr_id
           WHERE w.period_end >= 202301 AND w.employer_id <> 23000),
tot AS (SELECT COUNT(*) AS n FROM j)
SELECT 'populated' AS metric, 'wsr_id' AS column, COUNT(wsr_id) AS value, round(COUNT(wsr_id) * 100.0 / (SELECT n FROM tot), 2) AS percent, NULL::VARCHAR AS detail FROM j
UNION ALL
SELECT 'populated' AS metric, 'employer_id' AS column, COUNT(employer_id) AS value, round(COUNT(employer_id) * 100.0 / (SELECT n FROM tot), 2) AS percent, NULL::VARCHAR AS detail FROM j
UNION ALL
SELECT 'populated' AS metric, 'date_received' AS column, COUNT(date_received) AS value, round(COUNT(date_received) * 100.0 / (SELECT n FROM tot), 2) AS percent, NULL::VARCHAR AS detail FROM j
UNION ALL
SELECT 'populated' AS metric, 'event_type_code' AS column, COUNT(event_type_code) AS value, round(COUNT(event_type_code) * 100.0 / (SELECT n FROM tot), 2) AS percent, NULL::VARCHAR AS detail FROM j
UNION ALL
SELECT 'populated' AS metric, 'employer_days' AS column, COUNT(employer_days) AS value, round(COUNT(employer_days) * 100.0 / (SELECT n FROM tot), 2) AS percent, NULL::VARCHAR AS detail FROM j
UNION ALL
SELECT 'populated' AS metric, 'employer_total_wages' AS column, COUNT(employer_total_wages) AS value, round(COUNT(employer_total_wages) * 100.0 / (SELECT n FROM tot), 2) AS percent, NULL::VARCHAR AS detail FROM j
UNION ALL
SELECT 'populated' AS metric, 'period_start' AS column, COUNT(period_start) AS value, round(COUNT(period_start) * 100.0 / (SELECT n FROM tot), 2) AS percent, NULL::VARCHAR AS detail FROM j
UNION ALL
SELECT 'populated' AS metric, 'period_end' AS column, COUNT(period_end) AS value, round(COUNT(period_end) * 100.0 / (SELECT n FROM tot), 2) AS percent, NULL::VARCHAR AS detail FROM j
UNION ALL
SELECT 'populated' AS metric, 'contribution_amount' AS column, COUNT(contribution_amount) AS value, round(COUNT(contribution_amount) * 100.0 / (SELECT n FROM tot), 2) AS percent, NULL::VARCHAR AS detail FROM j
UNION ALL
SELECT 'populated' AS metric, 'amount' AS column, COUNT(amount) AS value, round(COUNT(amount) * 100.0 / (SELECT n FROM tot), 2) AS percent, NULL::VARCHAR AS detail FROM j
UNION ALL
SELECT 'repeated_ids', 'wsr_id', COUNT(*), round(COUNT(*) * 100.0 / (SELECT n FROM tot), 2), NULL
FROM (SELECT wsr_id FROM j GROUP BY wsr_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'overflow', 'employer_total_wages', COUNT(*) FILTER (WHERE employer_total_wages > 999999999999.99),
       round(COUNT(*) FILTER (WHERE employer_total_wages > 999999999999.99) * 100.0 / (SELECT n FROM tot), 2),
       printf('%.2f', MAX(employer_total_wages)) FROM j
UNION ALL
SELECT 'overflow', 'contribution_amount', COUNT(*) FILTER (WHERE contribution_amount > 999999999999.99),
       round(COUNT(*) FILTER (WHERE contribution_amount > 999999999999.99) * 100.0 / (SELECT n FROM tot), 2),
       printf('%.2f', MAX(contribution_amount)) FROM j
UNION ALL
SELECT 'overflow', 'amount', COUNT(*) FILTER (WHERE amount > 999999999999.99),
       round(COUNT(*) FILTER (WHERE amount > 999999999999.99) * 100.0 / (SELECT n FROM tot), 2),
       printf('%.2f', MAX(amount)) FROM j
