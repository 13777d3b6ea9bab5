-- Worker codes missing from their code sets.
SELECT 'language_code' AS column_name, language_code AS code, COUNT(*) AS rows FROM worker
WHERE language_code IS NOT NULL AND language_code NOT IN (SELECT value FROM code WHERE code_set_id = 357) GROUP BY 2
UNION ALL SELECT 'title_code', title_code, COUNT(*) FROM worker
WHERE title_code IS NOT NULL AND title_code NOT IN (SELECT value FROM code WHERE code_set_id = 24) GROUP BY 2
UNION ALL SELECT 'gender_code', gender_code, COUNT(*) FROM worker
WHERE gender_code IS NOT NULL AND gender_code NOT IN (SELECT value FROM code WHERE code_set_id = 11) GROUP BY 2
