-- Frequency, share and rank of employer type codes.
WITH c AS (SELECT employer_type_code, COUNT(*) AS employers FROM employer GROUP BY 1)
SELECT employer_type_code, employers, round(employers * 100.0 / (SELECT COUNT(*) FROM employer), 2) AS pct,
       (row_number() OVER (ORDER BY employers DESC, employer_type_code ASC NULLS LAST))::INTEGER AS rank
FROM c
