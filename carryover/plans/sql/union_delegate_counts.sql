-- Workers per union delegate code with its description.
WITH d AS (SELECT value, MAX(description) AS description FROM code WHERE lower(code_set_name) LIKE '%union%' GROUP BY value)
SELECT w.code, w.workers, d.description FROM (
  SELECT union_delegate_code AS code, COUNT(*) AS workers FROM worker
  WHERE union_delegate_code IS NOT NULL AND union_delegate_code <> '0' GROUP BY 1) w
LEFT JOIN d ON d.value = w.code
