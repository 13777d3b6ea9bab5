-- Distinct service lines and workers per year.
SELECT (floor(period_end / 100))::INTEGER AS year, COUNT(*) AS lines, COUNT(DISTINCT worker) AS workers
FROM (SELECT DISTINCT * FROM service) GROUP BY 1
