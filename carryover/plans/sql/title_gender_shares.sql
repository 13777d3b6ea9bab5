-- Share of workers per decoded title and gender.
WITH t AS (SELECT value, MAX(description) AS d FROM code WHERE code_set_id = 24 GROUP BY value),
g AS (SELECT value, MAX(description) AS d FROM code WHERE code_set_id = 11 GROUP BY value),
c AS (SELECT t.d AS title, g.d AS gender, COUNT(*) AS workers FROM worker w
      LEFT JOIN t ON t.value = w.title_code LEFT JOIN g ON g.value = w.gender_code GROUP BY 1, 2)
SELECT title, gender, workers, round(workers * 100.0 / (SELECT COUNT(*) FROM worker), 2) AS pct FROM c
