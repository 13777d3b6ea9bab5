-- Child rows referring to accounts about to be deleted.
WITH d AS (SELECT DISTINCT customer_id FROM employer WHERE employer_status_code = 'C')
SELECT 'wsr' AS child_table, COUNT(*) AS rows, COUNT(DISTINCT employer_id) AS parents FROM wsr JOIN d ON d.customer_id = wsr.employer_id
UNION ALL SELECT 'employment_period', COUNT(*), COUNT(DISTINCT employer_id) FROM employment_period x JOIN d ON d.customer_id = x.employer_id
UNION ALL SELECT 'invoice_line', COUNT(*), COUNT(DISTINCT x.customer_id) FROM invoice_line x JOIN d ON d.customer_id = x.customer_id
UNION ALL SELECT 'adjustment', COUNT(*), COUNT(DISTINCT employer_id) FROM adjustment x JOIN d ON d.customer_id = x.employer_id
