-- Row count per existing source table.
SELECT 'employer' AS table_name, COUNT(*) AS rows FROM employer
UNION ALL
SELECT 'worker' AS table_name, COUNT(*) AS rows FROM worker
UNION ALL
SELECT 'address' AS table_name, COUNT(*) AS rows FROM address
UNION ALL
SELECT 'employment_period' AS table_name, COUNT(*) AS rows FROM employment_period
UNION ALL
SELECT 'service' AS table_name, COUNT(*) AS rows FROM service
UNION ALL
SELECT 'wsr' AS table_name, COUNT(*) AS rows FROM wsr
UNION ALL
SELECT 'invoice_line' AS table_name, COUNT(*) AS rows FROM invoice_line
UNION ALL
SELECT 'adjustment' AS table_name, COUNT(*) AS rows FROM adjustment
UNION ALL
SELECT 'visit_member' AS table_name, COUNT(*) AS rows FROM visit_member
UNION ALL
SELECT 'staff' AS table_name, COUNT(*) AS rows FROM staff
UNION ALL
SELECT 'code' AS table_name, COUNT(*) AS rows FROM code
UNION ALL
SELECT 'registry' AS table_name, COUNT(*) AS rows FROM registry
