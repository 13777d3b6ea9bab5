-- Non-numeric values of columns that must be numbers.
WITH l AS (
  SELECT 'postcode' AS column_name, postcode AS value FROM address
  UNION ALL SELECT 'language_code', language_code FROM worker
  UNION ALL SELECT 'title_code', title_code FROM worker
  UNION ALL SELECT 'gender_code', gender_code FROM worker)
SELECT column_name, value, COUNT(*) AS rows FROM l
WHERE value IS NOT NULL AND NOT regexp_full_match(regexp_replace(value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[0-9]+')
GROUP BY 1, 2
