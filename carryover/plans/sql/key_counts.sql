-- Rows, distinct and repeated keys per keyed table.
WITH k AS (
  SELECT 'employer' AS t, customer_id::VARCHAR AS k FROM employer
  UNION ALL SELECT 'worker', customer_id::VARCHAR FROM worker
  UNION ALL SELECT 'service', service_id::VARCHAR FROM service
  UNION ALL SELECT 'wsr', wsr_id::VARCHAR FROM wsr
  UNION ALL SELECT 'invoice_line', invoice_detail_id::VARCHAR FROM invoice_line
  UNION ALL SELECT 'registry', replace(australian_business_number, ' ', '') FROM registry),
g AS (SELECT t, k, COUNT(*) AS n FROM k GROUP BY t, k)
SELECT t AS table_name, SUM(n)::BIGINT AS rows, COUNT(k) AS distinct_keys,
       COUNT(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_keys
FROM g GROUP BY t
