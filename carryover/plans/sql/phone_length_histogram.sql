-- Ten most common lengths per worker phone column.
WITH l AS (
  SELECT 'telephone1_no' AS column_name, length(telephone1_no) AS len FROM worker WHERE telephone1_no IS NOT NULL
  UNION ALL SELECT 'telephone2_no', length(telephone2_no) FROM worker WHERE telephone2_no IS NOT NULL
  UNION ALL SELECT 'mobile_phone_no', length(mobile_phone_no) FROM worker WHERE mobile_phone_no IS NOT NULL),
c AS (SELECT column_name, len::INTEGER AS length, COUNT(*) AS values FROM l GROUP BY 1, 2)
SELECT column_name, length, values FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY values DESC, length ASC) AS r FROM c) WHERE r <= 10
