-- Amounts above the largest currency value.
SELECT 'employer_total_wages' AS column_name, COUNT(employer_total_wages) AS checked,
       COUNT(*) FILTER (WHERE employer_total_wages > 999999999999.99) AS over, MAX(employer_total_wages) AS max_value FROM wsr
UNION ALL SELECT 'contribution_amount', COUNT(contribution_amount),
       COUNT(*) FILTER (WHERE contribution_amount > 999999999999.99), MAX(contribution_amount) FROM wsr
UNION ALL SELECT 'wages', COUNT(wages), COUNT(*) FILTER (WHERE wages > 999999999999.99), MAX(wages) FROM service
UNION ALL SELECT 'amount', COUNT(amount), COUNT(*) FILTER (WHERE amount > 999999999999.99), MAX(amount) FROM invoice_line
UNION ALL SELECT 'statutory_interest', COUNT(statutory_interest),
       COUNT(*) FILTER (WHERE statutory_interest > 999999999999.99), MAX(statutory_interest) FROM adjustment
