-- Language, title and gender descriptions per worker.
WITH sets AS (SELECT lower(code_set_name) AS n, MIN(code_set_id) AS id FROM code
              WHERE lower(code_set_name) IN ('language', 'title', 'gender') GROUP BY 1),
lang AS (SELECT TRY_CAST(trim(value) AS BIGINT) AS v, MAX(description) AS d FROM code
         WHERE code_set_id = (SELECT id FROM sets WHERE n = 'language') AND TRY_CAST(trim(value) AS BIGINT) IS NOT NULL GROUP BY 1),
tit AS (SELECT value AS v, MAX(description) AS d FROM code WHERE code_set_id = (SELECT id FROM sets WHERE n = 'title') GROUP BY 1),
gen AS (SELECT value AS v, MAX(description) AS d FROM code WHERE code_set_id = (SELECT id FROM sets WHERE n = 'gender') GROUP BY 1)
SELECT w.customer_id, l.d AS language, t.d AS title, g.d AS gender FROM worker w
LEFT JOIN lang l ON l.v = TRY_CAST(trim(w.language_code) AS BIGINT)
LEFT JOIN tit t ON t.v = w.title_code LEFT JOIN gen g ON g.v = w.gender_code
